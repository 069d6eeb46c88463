"""Benchmark passages in documents, by SimHash of windows of an item's size.

A window of a document as long as a benchmark item gets a 64-bit SimHash of
its word shingles.  An index over blocks of bits finds every item whose
fingerprint lies within the radius: with one block more than bits may differ,
one block is equal.  The candidates are then compared exactly by the weighted
similarity of their shingles, the weight of a shingle being how often it
occurs.  Windows that share too few shingles with all items to reach the
threshold can't match and get no fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickerlake.llm.batches import keep, map_texts

# Bits that may differ.  Fingerprints of texts with a similarity of 0.8
# differ in 10 bits on average, and in more than 20 in one case of 4,000.
RADIUS = 20
# Words of the items that one pass over the documents looks for.
PASS_WORDS = 2_000_000
# Shingles of windows that are fingerprinted at a time, half a KB each.
WINDOW_SHINGLES = 1 << 16

_MIX = (np.random.RandomState(11).randint(1, 1 << 62, 16).astype(np.uint64) * np.uint64(2)) + np.uint64(1)
# ASCII signs count as white space.
_SIGNS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_BLOCKS = np.array_split(np.arange(64, dtype=np.uint64), RADIUS + 1)
_SHIFTS, _MASKS = np.array([b[0] for b in _BLOCKS]), np.array([(1 << len(b)) - 1 for b in _BLOCKS], np.uint64)


def runs(text: bytes, words: int) -> np.ndarray:
    """The hash of each run of ``words`` words, in order; case and ASCII signs don't count."""
    own = text.decode().lower().encode().translate(_SIGNS).split()
    n = max(len(own) - words + 1, 0)
    hashes, mixed = np.fromiter(map(xxh3_64_intdigest, own), np.uint64, len(own)), np.zeros(n, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashes[k : k + n]) * _MIX[k]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def simhash(hashes: np.ndarray) -> np.ndarray:
    """Fingerprints of rows of shingle hashes: bit by bit what most of them have."""
    bits = (hashes[..., None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    most = 2 * bits.sum(-2, dtype=np.int64) > hashes.shape[-1]
    return (most.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(-1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / (a | b).total()


class Items:
    """Benchmark items and the block index over their fingerprints."""

    def __init__(self, rows: list[tuple[int, bytes]], words: int, threshold: float):
        found = [(i, r) for i, t in rows if len(r := runs(t, words))]
        self.ids, self.runs, self.threshold = [i for i, _ in found], [r for _, r in found], threshold
        self.known = np.unique(np.concatenate([*self.runs, np.zeros(0, np.uint64)]))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.known & np.uint64(len(self.filter) - 1)).astype(np.int64)] = True
        self.sizes = sorted({len(r) for r in self.runs})
        self.prints = np.array([simhash(r) for r in self.runs], np.uint64)
        self.index: dict[tuple[int, int, int], list[int]] = {}
        for at, blocks in enumerate(self._blocks(self.prints)):
            for place in enumerate(blocks):
                self.index.setdefault((len(self.runs[at]), *place), []).append(at)

    @staticmethod
    def _blocks(prints: np.ndarray) -> list[list[int]]:
        return ((prints[:, None] >> _SHIFTS) & _MASKS).tolist()

    def matches(self, text: bytes, words: int) -> dict[int, float]:
        """The items that windows of ``text`` match, with the best similarity."""
        own, best = runs(text, words), {}
        at = np.flatnonzero(self.filter[(own & np.uint64(len(self.filter) - 1)).astype(np.int64)])
        if len(at):
            at = at[self.known[np.searchsorted(self.known, own[at]) % len(self.known)] == own[at]]
        if not len(at):
            return best
        hits = np.zeros(len(own) + 1, np.int64)
        hits[at + 1] = 1
        hits = hits.cumsum()
        for size in self.sizes:
            # At the end of a text, and in a short one, windows are cut off.
            starts = np.arange(max(len(own) - int(np.ceil(self.threshold * size)) + 1, 0))
            ends = np.minimum(starts + size, len(own))
            starts = starts[hits[ends] - hits[starts] >= self.threshold * size - 1e-9]
            if not len(starts):
                continue
            whole = starts[starts + size <= len(own)]
            step = max(WINDOW_SHINGLES // size, 1)
            prints = [simhash(own[whole[at : at + step, None] + np.arange(size)]) for at in range(0, len(whole), step)]
            prints = np.concatenate(prints + [simhash(own[start:])[None] for start in starts[len(whole) :]])
            for start, own_print, blocks in zip(starts, prints, self._blocks(prints)):
                near = {i for place in enumerate(blocks) for i in self.index.get((size, *place), ())}
                for i in near:
                    if np.bitwise_count(own_print ^ self.prints[i]) <= RADIUS:
                        alike = similarity(own[start : start + size], self.runs[i])
                        if alike >= self.threshold and alike > best.get(i, 0):
                            best[i] = alike
        return {self.ids[i]: alike for i, alike in best.items()}


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    """Items in groups of bounded size; one group at a time is on the driver."""
    rows, size = [], 0
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(item_id, F.col(text).cast("binary"))
    for item, data in items.toLocalIterator():
        rows.append((item, bytes(data)))
        size += len(data.split())
        if size >= PASS_WORDS:
            yield rows
            rows, size = [], 0
    yield rows


def contaminated(docs: DataFrame, benchmark: DataFrame, columns: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``columns`` of each row of ``docs`` and ``matches``, the items found in
    its whole text with the similarity of their best window.

    Documents without a match have an empty list, as have NULL and short
    texts.  Items without an id or text, or with fewer than ``words`` words,
    match nothing; repeated items match each.  Large benchmarks take several
    passes over the documents.
    """
    kind = "array<struct<item_id: long, similarity: double>>"
    passes = _passes(benchmark, item_id, item_text)
    rows, now = next(passes), docs.select(*columns, F.col(text).alias("_text_"), F.array().cast(kind).alias("_before"))
    while True:
        following = next(passes, None)
        items = docs.sparkSession.sparkContext.broadcast(Items(rows, words, threshold))

        def search(texts: list[bytes], items=items) -> list[pa.Array]:
            got = [[{"item_id": i, "similarity": s} for i, s in sorted(items.value.matches(t, words).items())] for t in texts]
            return [pa.array(got, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))]

        more = ["_text_"] if following is not None else []
        found = map_texts(now, [*columns, "_before", *more], "_text_", f"_found {kind}", search)
        now = found.select(*columns, *more, F.concat("_before", "_found").alias("_before"))
        if following is None:
            return now.withColumnRenamed("_before", "matches")
        rows, now = following, keep(now)
