"""Groups of near-duplicate documents by b-bit MinHash and exact checks.

1. Documents with the same set of word shingles are combined.
2. The minima of many hash functions give keys for bands; all sets that
   share a key are compared with each other by the low bits of their minima,
   in blocks of bounded size.  Those that may be related form coarse clusters.
3. Inside a cluster, the similarity of all pairs of full sets is computed
   exactly, in blocks of bounded size; only a spanning forest of the links
   leaves a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickerlake.llm.batches import keep, map_texts
from tickerlake.llm.components import components

# Minima whose low bits estimate similarities.
MINIMA = 128
BANDS = 48
# Minima in a key at most; each minimum is part of one key only.
MOST_ROWS = 8
LOW_BITS = 4
# Similarity estimates this far below the threshold still count as related.
MARGIN = 0.25
# Limits of one block of a key or cluster; larger ones are compared block by block.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.RandomState(7)
_FACTORS = _RANDOM.randint(1, 1 << 62, BANDS * MOST_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _RANDOM.randint(1, 1 << 62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower
    case; of a shorter text its whole sequence, of an empty one nothing."""
    own = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, own), np.uint64, len(own))
    n = max(len(own) - words + 1, min(len(own), 1))
    mixed = np.full(n, min(len(own), words), np.uint64)
    for k in range(min(words, len(own))):
        mixed = (mixed ^ hashes[k : k + n]) * _MIX[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(hashes: np.ndarray, count: int) -> np.ndarray:
    """The least value of each of ``count`` hash functions over a set of shingles."""
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 256):
        np.minimum(least, (hashes[start : start + 256, None] * _FACTORS[:count]).min(0), out=least)
    return least >> np.uint64(24)


def band_rows(threshold: float) -> int:
    """Minima in a key, so that sets at the threshold miss all keys less than once in a million."""
    if threshold >= 1:
        return MOST_ROWS
    return min(MOST_ROWS, max(1, math.floor(math.log(1 - 1e-6 ** (1 / BANDS)) / math.log(threshold))))


def band_minima(threshold: float) -> np.ndarray:
    """For each band the numbers of the minima in its key."""
    rows = band_rows(threshold)
    return np.arange(BANDS * rows).reshape(BANDS, rows)


def _fingerprints(docs: DataFrame, doc_id: str, text: str, words: int, threshold: float) -> DataFrame:
    picks = band_minima(threshold)
    count = max(MINIMA, picks.size)
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)

    def run(texts: list[bytes]) -> list[pa.Array]:
        sizes, ids, bits, keys = [], [], [], []
        for t in texts:
            own = shingles(t, words)
            sizes.append(len(own))
            if not len(own):
                ids.append(None), bits.append(None), keys.append(None)
                continue
            ids.append(int(np.uint64(xxh3_64_intdigest(own.tobytes())).view(np.int64)))
            least = minima(own, count)
            low = (least[:MINIMA] & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, len(shifts)) << shifts
            bits.append(np.bitwise_or.reduce(low, 1).view(np.int64))
            mixed = np.arange(BANDS, dtype=np.uint64)
            for k in range(picks.shape[1]):
                mixed = (mixed ^ least[picks[:, k]]) * _MIX[k]
                mixed ^= mixed >> np.uint64(31)
            keys.append(mixed.view(np.int64))
        return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))]

    return map_texts(docs, [doc_id], text, "n_shingles long, set_id long, bits array<long>, bands array<long>", run)


def unequal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many minima differ in their low bits, for rows of packed bits."""
    bits = a ^ b
    for half in (1, 2):
        bits |= bits >> np.uint64(half)
    return np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(-1, dtype=np.int64)


def most_unequal(similarity: float) -> float:
    """How many minima of sets with this similarity differ in their low bits;
    different minima still agree in one of 2 ** LOW_BITS cases."""
    return MINIMA * (1 - similarity) * (1 - 2**-LOW_BITS)


def alike(bits: np.ndarray, start: np.ndarray, most: float) -> np.ndarray:
    """For each row of packed bits the first row of its component, linking
    rows of one group that differ in at most ``most`` minima.  ``start`` has
    the first row of each group."""
    size = np.diff(start, append=len(bits))
    root = np.repeat(start, size)
    near = unequal(bits, bits[root]) <= most
    # Where all are near the first row, nothing is left to compare.
    for first, n in zip(start, size):
        if n < 3 or near[first : first + n].all():
            continue
        left = np.arange(first, first + n)
        while len(left):
            one, left = left[0], left[1:]
            root[one], ahead = one, [one]
            while ahead and len(left):
                found = unequal(bits[left], bits[ahead.pop()]) <= most
                root[left[found]] = one
                ahead += left[found].tolist()
                left = left[~found]
        near[first : first + n] = True
    return np.where(near, root, np.arange(len(bits)))


def _related(sets: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that span all sets that share a key and whose
    similarity seems to be at least ``least``."""
    keys = sets.select("set_id", F.explode("bands").alias("band")).withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    keys = keys.select("set_id", "band", F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    # Every block meets every block of its key in one task.
    placed = keys.select("set_id", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(sets.select("set_id", "bits"), "set_id")
    grouped = placed.select("band", "i", "j", "set_id", "bits").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    most = most_unequal(least)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def forest(place: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            start = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(1)])
            root = alike(bits, start, most)
            far = root != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], names=["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            place = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(3)], 1)
            rows = place, batch.column(3).to_numpy(), batch.column(4).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
            # The last group may go on in the next batch.
            last = np.flatnonzero((place != place[-1]).any(1))
            cut = last[-1] + 1 if len(last) else 0
            if cut or held and (held[-1][0][-1] != place[0]).any():
                held.append(tuple(x[:cut] for x in rows))
                yield forest(*map(np.concatenate, zip(*held)))
                held = []
            held.append(tuple(x[cut:] for x in rows))
        if held:
            yield forest(*map(np.concatenate, zip(*held)))

    return grouped.mapInArrow(compare, "a long, b long").distinct()


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, linking sets whose
    intersection is at least ``percent`` of their union, exactly."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        here = np.zeros((n, width), np.float32)
        here[row[lo:hi], column[lo:hi] - start] = 1
        common += here @ here.T
    root = np.full(n, -1)
    for first in range(n):
        if root[first] < 0:
            root[first], ahead = first, [first]
            while ahead:
                one = ahead.pop()
                both = common[one].astype(np.int64)
                near = np.flatnonzero((100 * both >= percent * (sizes[one] + sizes - both)) & (root < 0))
                root[near] = first
                ahead += near.tolist()
    return root


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the intersection of their sets of shingles of
    ``words`` words is at least ``percent`` of the union.  ``component_id``
    is the smallest id that links reach, and that document is kept.  Empty
    and NULL texts are linked with nothing.  Repeated rows are copies; where
    they repeat an id, each is marked as kept.  A NULL id comes last.  An
    empty table gives no rows.
    """
    prints = keep(_fingerprints(docs, doc_id, text, words, percent / 100))
    sets = keep(
        prints.where("set_id is not null").groupBy("set_id")
        .agg(F.min(doc_id).alias("least_id"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    coarse = components(_related(sets, percent / 100 - MARGIN))

    members = coarse.union(coarse.select("root", "root").distinct()).toDF("set_id", "cluster")
    sized = keep(members.join(sets.select("set_id", "n", "least_id"), "set_id"))
    blocks = F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).cast("int")
    clusters = sized.groupBy("cluster").agg(blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # Every block meets every block of its cluster in one task.
    placed = sized.join(clusters, "cluster").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("set_id", "least_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = docs.select(F.col(doc_id).alias("least_id"), F.col(text).alias("text"))
    chosen = sized.select(F.col("least_id").alias("of"), F.col("set_id").alias("wanted"))
    found = texts.join(chosen, F.col("least_id").eqNullSafe(F.col("of")))

    def full(data: list[bytes]) -> list[pa.Array]:
        own = [shingles(t, words) for t in data]
        ids = [int(np.uint64(xxh3_64_intdigest(s.tobytes())).view(np.int64)) for s in own]
        return [pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in own], pa.binary())]

    whole = map_texts(found, ["wanted"], "text", "set_id long, hashes binary", full).where("set_id = wanted").drop("wanted")
    grouped = placed.drop("least_id").join(whole, "set_id").repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "set_id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, held = None, [], []

        def forest() -> pa.RecordBatch:
            root = links(held, percent)
            own = np.array(ids)
            far = root != np.arange(len(own))
            return pa.RecordBatch.from_arrays([pa.array(own[far]), pa.array(own[root[far]])], names=["a", "b"])

        for batch in batches:
            for place, set_id, hashes in zip(zip(*(batch.column(c).to_pylist() for c in range(3))), batch.column(3).to_pylist(), batch.column(4)):
                if place != now:
                    if len(ids) > 1:
                        yield forest()
                    now, ids, held = place, [], []
                if not ids or ids[-1] != set_id:
                    ids.append(set_id)
                    held.append(np.frombuffer(hashes.as_py(), np.uint64))
        if len(ids) > 1:
            yield forest()

    edges = grouped.select("cluster", "i", "j", "set_id", "hashes").mapInArrow(confirm, "a long, b long")
    linked = components(edges)
    rooted = linked.union(linked.select("root", "root").distinct()).toDF("set_id", "root").join(sets.select("set_id", "least_id"), "set_id")
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = sets.select("set_id", "least_id").join(rooted.select("set_id", "root").join(least, "root"), "set_id", "left")
    named = named.select(F.col("set_id").alias("of_set"), F.coalesce("component_id", "least_id").alias("component_id"))
    result = prints.join(named, F.col("set_id") == F.col("of_set"), "left").select(doc_id, "n_shingles", F.when(F.col("set_id").isNull(), F.col(doc_id)).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
