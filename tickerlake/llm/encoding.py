"""Token ids of whole texts with a tokenizer file of the tokenizers library.

A byte-level tokenizer cuts a text before each single space and around each
single line break, whatever stands beside them.  Its words can therefore be
encoded once and looked up afterwards, which gives the same ids as encoding
the whole text in a fraction of the time.  Texts with runs of white space,
and tokenizers of other kinds, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Words remembered by a worker; beyond this it starts anew to bound its memory.
KNOWN_WORDS = 1_000_000
# A word of Latin letters, where its letters end in any case, and signs after it.
SIMPLE = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?#$%&*|]*)")
# Stands for the ids of what can't be cut off; joining it with bytes fails.
TOGETHER = 0


def byte_letters() -> dict[int, str]:
    """The letter that byte-level models use for each byte: printable bytes
    stand for themselves, the others follow from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Words(dict):
    """Ids by word; a word that is missing is learned."""

    def __init__(self, known: dict[str, bytes | int], learn: Callable[[str], bytes | int]):
        super().__init__(known)
        self.learn = learn

    def __missing__(self, word: str) -> bytes | int:
        ids = self[word] = self.learn(word)
        return ids


class Encoder:
    """Encodes texts as the library does, the strings of special tokens as
    these tokens."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        plain = parts["model"].get("type") == "BPE" and not parts["model"].get("dropout") and not parts.get("normalizer")
        self.by_word = plain and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self._forget()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _forget(self) -> None:
        # An empty word or a lone space shows that white space stands together.
        self.known = Words({"": TOGETHER, " ": TOGETHER, "\n": self._whole("\n")}, self._learn)

    def _learn(self, word: str) -> bytes | int:
        """The ids of a new word, of its letters and its signs apart."""
        simple = SIMPLE.fullmatch(word)
        if not simple:
            return TOGETHER if re.search(r"\s", word[1:] if word[0] == " " else word) else self._whole(word)
        if simple[2]:
            # Signs alone aren't simple, so they are encoded whole.
            return self.known[simple[1]] + self.known[simple[2]]
        found = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return np.array([t.id for t in found], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.by_word or "\0" in text or any(s in text for s in self.special):
            return self._whole(text)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except TypeError:
            return self._whole(text)


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(spec)


def read_spec(path: str | None = None) -> str:
    """The text of a tokenizer file, a few MB, which tasks get with their
    code, so executors need no file.  By default the byte-level tokenizer in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
