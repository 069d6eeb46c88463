"""How far the sources of each language differ in the words they use.

The words of a language are dealt into blocks.  Within a block each source
has a segment tree over its counts by word id.  Trees are hash-consed: equal
subtrees are one node, whoever they belong to, so rare words, which most
sources lack, cost next to nothing.  Two trees are compared by walking them
together from the root; the memo of a walk prices each pair of nodes once,
however often the pair occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import find_library, keep

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Counts (words times sources) of a block.
BLOCK_COUNTS = 1 << 20
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
SCALE = 1000
NO_WORD = -1

# ASCII letters in lower case and all other characters stay, the rest parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def count_words(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``documents``
    that hold it; a term of NULL marks each group that occurs."""
    find_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for group, own in n.items():
                columns = [pa.array([part] * (len(own) + 1), pa.string()) for part in group]
                found = [pa.array([None, *own], pa.binary()), pa.array([0, *own.values()], pa.int64()), pa.array([0, *map(documents[group].__getitem__, own)], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *found], names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for *group, data in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2)):
                words = data.as_py().translate(_LETTERS).split()
                n.setdefault(tuple(group), Counter()).update(words)
                documents.setdefault(tuple(group), Counter()).update(set(words))
            if sum(map(len, n.values())) > HELD_WORDS:
                yield from counted()
                n, documents = {}, {}
        yield from counted()

    columns = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang, source)]
    data = docs.select(columns[0].alias("lang"), columns[1].alias("source"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("data"))
    parts = data.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


class Trees:
    """Segment trees over the rows of ``counts``, whose equal subtrees are
    one node.  ``levels`` holds the children of the nodes from the root down;
    the nodes of the last level are numbers of ``values``."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), NO_WORD, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        self.leaves, self.levels, nodes = nodes.reshape(padded.shape), [], nodes.reshape(padded.shape)
        while nodes.shape[1] > 1:
            pairs, shape = (nodes[:, ::2] << 32) | nodes[:, 1::2], (len(nodes), nodes.shape[1] // 2)
            different, nodes = np.unique(pairs, return_inverse=True)
            self.levels.insert(0, (different >> 32, different & 0xFFFFFFFF))
            nodes = nodes.reshape(shape)
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, shares: list[np.ndarray]) -> int:
        """The sum of prices over all words of the trees ``a`` and ``b``."""
        left, right, memo = self.roots[[a]], self.roots[[b]], []
        for first, second in self.levels:
            pairs = np.concatenate([(first[left] << 32) | first[right], (second[left] << 32) | second[right]])
            different, at = np.unique(pairs, return_inverse=True)
            memo.append(at)
            left, right = different >> 32, different & 0xFFFFFFFF
        prices = price(shares[a][left], shares[b][right])
        for at in reversed(memo):
            prices = prices[at[: len(at) // 2]] + prices[at[len(at) // 2 :]]
        return int(prices[0])


def share(counts: np.ndarray, total: int, words: int) -> np.ndarray:
    """One more than the smoothed share of each count in billionths, rounded
    down; 0 where there is no word.  Three steps of long division keep all
    numbers within 64 bits for totals up to 9 * 10^15."""
    whole, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * SCALE, max(total + 2 * words, 1))
        whole = whole * SCALE + digits
    return np.where(counts == NO_WORD, 0, whole + 1)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What two shares of a word add to the distance."""
    return (p - q) ** 2 // np.maximum(p + q, 1)


def compare_block(words: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of all pairs of sources within one block of a language, and
    for each source the words that stand out most against the language."""
    lang = groups["lang"][0].as_py()
    groups = groups.sort_by("source")
    sources, totals = groups["source"].to_pylist(), groups["total"].to_pylist()
    in_lang, kept = groups["in_lang"][0].as_py(), groups["kept"][0].as_py()
    words = words.sort_by([("n", "descending"), ("term", "ascending")])
    terms, found = words["term"].to_pylist(), words["counts"].combine_chunks()
    counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
    if len(terms):
        row = {source: i for i, source in enumerate(sources)}
        columns = np.repeat(np.arange(len(terms)), found.value_lengths().to_numpy())
        flat = found.flatten()
        counts[[row[s] for s in flat.field("source").to_pylist()], columns] = flat.field("n").to_numpy()
        counts[-1] = words["n"].to_numpy()
    trees = Trees(counts)
    shares = [share(trees.values, total, kept) for total in [*totals, in_lang]]
    rows = [(lang, a, "pair", b, trees.distance(i, j, shares)) for i, a in enumerate(sources) for j, b in enumerate(sources[:i])]
    order = np.argsort(np.argsort(np.array([t.encode() for t in terms], object))) if terms else np.zeros(0, np.int64)
    q = shares[-1][trees.leaves[-1, : len(terms)]]
    for i, a in enumerate(sources):
        p = shares[i][trees.leaves[i, : len(terms)]]
        out = np.flatnonzero((p > q) & (counts[i] > 0))
        worth = price(p[out], q[out])
        best = np.lexsort((order[out], -worth))[:TOP_TERMS]
        rows += [(lang, a, "term", terms[at], int(value)) for at, value in zip(out[best], worth[best])]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()])], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = LEAST_DOCUMENTS, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has the distance of each source to every other one of its
    language, part ``term`` the ten words that a source uses more than its
    language and that add most to the distance between them.  Words are runs
    of letters in lower case that at least ``least_documents`` documents of
    the language hold.  NULL languages, sources and texts count as empty
    ones; repeated rows count each; a language with a single source has no
    pairs; an empty table gives no rows.
    """
    counted = keep(count_words(docs, text, lang, source))
    held = F.collect_list(F.struct("source", "n")).alias("counts")  # at most one for each source
    words = counted.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), held)
    words = keep(words.where(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "n", "counts"))

    totals = words.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    languages = words.groupBy("lang").agg(F.sum("n").alias("in_lang"), F.count("*").alias("kept"))
    groups = counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = keep(groups.na.fill(0, ["total", "in_lang", "kept"]))
    blocks = words.count() * max(groups.count(), 1) // block_counts + 1
    block: Column = F.pmod(F.xxhash64("term"), F.lit(blocks).cast("long")).alias("block")
    copied = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    parts = words.select("*", block).groupBy("lang", "block").cogroup(copied.groupBy("lang", "block"))
    found = parts.applyInArrow(compare_block, "lang string, source string, part string, item string, value long")
    # A word is in one block; the distance of a pair adds up over blocks.
    sums = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    other = F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    same = F.struct("source", "item")
    both = sums.select("lang", "part", "value", F.explode(F.when(F.col("part") == "pair", F.array(same, other)).otherwise(F.array(same))).alias("s"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = both.select("lang", "s.source", "part", "s.item", "value").withColumn("rank", F.row_number().over(ranks))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
