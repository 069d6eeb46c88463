"""The documents that match each item of a query set best, ranked exactly.

A document's score for an item is an inner product: the weights its words
have in the document, summed over the words of the item.  Tasks keep their
documents in ball trees over these sparse vectors.  Every ball knows its
centroid and, for each group of words, how far its documents lie from it at
most.  This bounds the score of all documents inside from above, so whole
subtrees are passed over once ten better documents are known.  Leaves are
scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickerlake.llm.batches import find_library, keep, map_texts

TOP = 10
# Documents of a tree and of its leaves, and groups of words with a radius of their own.
TREE_DOCUMENTS = 2048
LEAF_DOCUMENTS = 32
GROUPS = 512
# Words of the items that one pass over the documents looks for.
PASS_WORDS = 100_000
# Room for rounding in the bounds, far above the error of doubles.
SLACK = 1e-9

# ASCII letters in lower case, digits and all other characters stay.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters and digits."""
    return text.translate(_WORDS).split()


class Best:
    """The ``top`` highest scores above 0 with their ids; of equal scores the
    smallest id comes first, NULL last."""

    def __init__(self, top: int):
        self.top, self.least, self.held = top, 1, []

    def add(self, score: int, own: object) -> None:
        # A NULL can't be compared with other ids, so 0 stands for it.
        insort(self.held, (-score, own is None, 0 if own is None else own))
        del self.held[self.top :]
        if len(self.held) == self.top:
            self.least = -self.held[-1][0]


class BallTree:
    """A balanced tree over documents given as sparse rows: ``sizes`` entries
    each, with ``terms`` and their whole ``weights``.  ``order`` lists the
    documents so that every ball is a range of them."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, leaf: int = LEAF_DOCUMENTS):
        self.depth = max(math.ceil(math.log2(len(sizes) / leaf)), 0)
        self.order = self._split(sizes, terms, weights)
        starts = (np.cumsum(sizes) - sizes)[self.order]
        sizes = sizes[self.order]
        self.starts = np.cumsum(sizes) - sizes
        entries = np.repeat(starts - self.starts, sizes) + np.arange(sizes.sum())
        self.known, self.terms = np.unique(terms[entries], return_inverse=True)
        self.weights = weights[entries]
        document = np.repeat(np.arange(len(sizes)), sizes)
        group = self.known[self.terms] % GROUPS
        values, n = self.weights.astype(float), len(self.known)
        squares = np.bincount(document * GROUPS + group, values**2, len(sizes) * GROUPS).reshape(-1, GROUPS)
        centroids, radii, self.edges = [], [], []
        for level in range(self.depth + 1):
            edges = np.linspace(0, len(sizes), (1 << level) + 1).astype(int)
            self.edges += zip(edges, edges[1:])
            ball = np.repeat(np.arange(1 << level), np.diff(edges))
            centre = np.bincount(ball[document] * n + self.terms, values, n << level).reshape(-1, n) / np.diff(edges)[:, None]
            own = np.array([np.bincount(self.known % GROUPS, c**2, GROUPS) for c in centre])[ball]
            shared = np.bincount(document * GROUPS + group, values * centre[ball[document], self.terms], len(sizes) * GROUPS).reshape(-1, GROUPS)
            away = np.maximum(squares + own - 2 * shared, 0) + SLACK * (squares + own)
            centroids.append(centre)
            radii.append(np.sqrt(np.maximum.reduceat(away, edges[:-1])))
        self.centroids, self.radii = np.concatenate(centroids), np.concatenate(radii)

    def _split(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Halve each ball along the line from its centre to its farthest
        document, as seen in a few random directions."""
        directions = np.random.RandomState(5).standard_normal((4096, 8)).astype(np.float32)
        seen = np.add.reduceat(weights.astype(np.float32)[:, None] * directions[terms % 4096], np.cumsum(sizes) - sizes)
        order = np.arange(len(sizes))
        for level in range(self.depth):
            edges = np.linspace(0, len(sizes), (1 << level) + 1).astype(int)
            for a, b, middle in zip(edges, edges[1:], np.linspace(0, len(sizes), (2 << level) + 1).astype(int)[1::2]):
                own = seen[order[a:b]] - seen[order[a:b]].mean(0)
                along = own @ own[(own**2).sum(1).argmax()]
                order[a:b] = order[a:b][np.argpartition(along, middle - a)]
        return order

    def search(self, terms: np.ndarray, repeats: np.ndarray, ids: list, best: Best) -> None:
        """Add to ``best`` the documents that belong there, from the most
        promising ball on; ``ids`` are those of the documents."""
        at = np.minimum(np.searchsorted(self.known, terms), len(self.known) - 1)
        found = self.known[at] == terms
        if not found.any():
            return
        at, repeats = at[found], repeats[found]
        lengths = np.sqrt(np.bincount(terms[found] % GROUPS, repeats.astype(float) ** 2, GROUPS))
        groups = np.flatnonzero(lengths)
        bounds = self.centroids[:, at] @ repeats.astype(float) + self.radii[:, groups] @ lengths[groups]
        bounds = (bounds * (1 + SLACK) + 1).tolist()
        query = np.zeros(len(self.known), np.int64)
        query[at] = repeats
        balls, leaves = [(-bounds[0], 0)], (1 << self.depth) - 1
        while balls and -balls[0][0] >= best.least:
            _, ball = heapq.heappop(balls)
            if ball < leaves:
                for child in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(balls, (-bounds[child], child))
                continue
            a, b = self.edges[ball]
            first, last = self.starts[a], self.starts[b] if b < len(self.starts) else len(self.terms)
            scores = np.add.reduceat(query[self.terms[first:last]] * self.weights[first:last], self.starts[a:b] - first)
            for row in np.flatnonzero(scores >= best.least):
                best.add(int(scores[row]), ids[self.order[a + row]])


def _passes(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The items with words, as many at a time as one pass looks for."""
    part, size = [], 0
    for own, data in items.select(F.col(f"`{item_id}`"), F.col(f"`{text}`").cast("binary")).where(F.col(f"`{text}`").isNotNull()).toLocalIterator():
        found = Counter(words(bytes(data)))
        if part and size + len(found) > PASS_WORDS:
            yield part
            part, size = [], 0
        if found:
            part.append((own, found))
            size += len(found)
    if part:
        yield part


def _search(docs: DataFrame, items: list[tuple], id_field: StructField, doc_id: str, text: str, top: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    vocabulary = {word: at for at, word in enumerate(sorted({w for _, found in items for w in found}))}
    number = context.broadcast(vocabulary)

    def count(texts: list[bytes]) -> list[pa.Array]:
        lengths, terms, counts = [], [], []
        for data in texts:
            own = words(data)
            found = Counter(map(number.value.get, own))
            found.pop(None, None)
            lengths.append(len(own)), terms.append(list(found)), counts.append(list(found.values()))
        return [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]

    vectors = keep(map_texts(docs, [doc_id], text, "n long, terms array<int>, counts array<long>", count))
    documents, length = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, holding in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    queries = [(np.array([vocabulary[w] for w in found]), np.array(list(found.values()))) for _, found in items]
    known = context.broadcast((weight, queries))
    names = ["item", "doc_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, queries = known.value
        best, kind = [Best(top) for _ in queries], None
        for part in (batch.slice(at, TREE_DOCUMENTS) for batch in batches for at in range(0, batch.num_rows, TREE_DOCUMENTS)):
            kind, ids = part.column(0).type, part.column(0).to_pylist()
            sizes, terms = part.column(2).value_lengths().to_numpy(), part.column(2).flatten().to_numpy().astype(np.int64)
            times = np.repeat(np.array([25 + 75 * n * documents // length for n in part.column(1).to_pylist()], np.int64), sizes)
            counts = part.column(3).flatten().to_numpy()
            tree = BallTree(sizes, terms, weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * times)))
            for own, (wanted, repeats) in zip(best, queries):
                tree.search(wanted, repeats, ids, own)
        if kind is not None:
            rows = [(at, None if null else own, -score) for at, found in enumerate(best) for score, null, own in found.held]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), kind, pa.int64()))], names=names)

    schema = StructType([StructField("item", IntegerType()), StructField("doc_id", docs.schema[doc_id].dataType), StructField("score", LongType())])
    found = vectors.where(F.size("terms") > 0).mapInArrow(search, schema)
    ranks = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    ids = docs.sparkSession.createDataFrame([(at, own) for at, (own, _) in enumerate(items)], StructType([StructField("item", IntegerType()), StructField("item_id", id_field.dataType)]))
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each row of ``items`` its ``top`` highest-scoring documents:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    The weight of a word falls with the share of documents that hold it, and
    its part in a document's score rises with its occurrences there, less so
    in long documents.  Only scores above 0 count; equal scores go by id, NULL
    last.  NULL and empty texts match nothing; repeated rows count each; an
    empty table on either side gives no rows.
    """
    find_library(docs.sparkSession)
    found = [_search(docs, part, items.schema[item_id], doc_id, text, top) for part in _passes(items, item_id, item_text)]
    if not found:
        kinds = items.schema[item_id].dataType.simpleString(), docs.schema[doc_id].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], "item_id %s, rank int, doc_id %s, score long" % kinds)
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]
