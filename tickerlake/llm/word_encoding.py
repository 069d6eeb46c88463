"""Token ids of whole texts with a tokenizer that drops white space.

Such a tokenizer never joins what white space parts, so each run of other
characters is encoded once and looked up afterwards.  The ids are those that
the library gives for the whole text, special tokens included.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from tickerlake.llm.encoding import byte_letters

# Runs remembered by a worker, and the longest of them in bytes.
KNOWN_RUNS = 1_000_000
LONGEST_KNOWN = 64
# Latin letters followed by signs that never belong to a contraction.
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|]*)")


class WordEncoder(dict):
    """Ids by run of characters; a run that is missing is learned."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode(errors="replace")
        simple = SIMPLE.fullmatch(text)
        if simple and simple[2]:
            ids = self[simple[1].encode()] + self[simple[2].encode()]
        elif simple:
            found = self.model.tokenize(text.lower().encode().decode("latin-1").translate(self.letters))
            ids = np.array([t.id for t in found], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(run) <= LONGEST_KNOWN:
            self[run] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if len(self) > KNOWN_RUNS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer."""
    return WordEncoder(spec)
