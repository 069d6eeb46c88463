"""Packing documents into training sequences of bounded length.

How many pieces there are of each length decides how well they pack, so the
plan is made from that histogram alone.  A configuration says which lengths
share a sequence.  The linear program over all configurations asks for the
fewest sequences that hold every piece.  It is solved by multiplicative
weights: each round a knapsack finds the configuration of the highest total
weight, which is used for a share of the sequences, and the lengths in it
lose weight by the share of their pieces that is now placed.  Configurations
are used whole numbers of times, first for many sequences at once, then for
ever fewer; what is left goes to the sequence where it fits best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.batches import find_library, keep, map_texts
from tickerlake.llm.word_encoding import word_encoder

SEQUENCE_TOKENS = 4096
END = 1
# Rounds for each number of copies, and lengths that a round looks at: those
# of the highest weight.
ROUNDS = 64
PRICED = 48


@dataclass
class Plan:
    """Where pieces go.  Each row of ``rows`` places the next ``count`` pieces
    of a ``length``: ``each`` of them in one sequence after another from
    ``first`` on, beginning at ``offset``."""

    capacity: int
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    rooms: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def copy(self) -> Plan:
        return Plan(self.capacity, list(self.rows), self.sequences, {room: list(held) for room, held in self.rooms.items()})

    def leave(self, room: int, first: int, count: int) -> None:
        """Remember ``count`` sequences with ``room`` tokens to spare."""
        if room and count:
            self.rooms.setdefault(room, []).append((first, count))

    def open(self, pattern: dict[int, int], count: int) -> None:
        """Fill ``count`` new sequences with the pieces of ``pattern``."""
        offset = 0
        for length, each in pattern.items():
            self.rows.append((length, count * each, each, self.sequences, offset))
            offset += length * each
        self.leave(self.capacity - offset, self.sequences, count)
        self.sequences += count

    def best_fit(self, left: np.ndarray) -> None:
        """Place the pieces ``left`` of each length, the longest first, where
        the least room remains."""
        free = np.zeros(self.capacity + 1, bool)
        free[[room for room, held in self.rooms.items() if held]] = True
        for length in np.flatnonzero(left)[::-1].tolist():
            count = int(left[length])
            while count and free[length:].any():
                room = length + int(free[length:].argmax())
                first, spare = self.rooms[room].pop()
                used = min(count, spare)
                self.rows.append((length, used, 1, first, self.capacity - room))
                self.leave(room, first + used, spare - used)
                self.leave(room - length, first, used)
                free[[room, room - length]] = bool(self.rooms[room]), room > length
                count -= used
            most = self.capacity // length
            for each, sequences in ((most, count // most), (count % most, 1)):
                if each and sequences:
                    self.open({length: each}, sequences)
                    free[self.capacity - each * length] = each * length < self.capacity


def best_pattern(lengths: np.ndarray, values: np.ndarray, most: np.ndarray, capacity: int) -> dict[int, int]:
    """The configuration of the highest total value that fits, with at most
    ``most`` pieces of each length: a knapsack over the tokens used."""
    best, steps = np.zeros(capacity + 1), []
    for length, value, limit in zip(lengths.tolist(), values.tolist(), np.minimum(most, capacity // lengths).tolist()):
        group = 1
        while limit:
            # Groups of 1, 2, 4, ... pieces make up every number to the limit.
            n = min(group, limit)
            limit, group = limit - n, 2 * group
            if n * length > capacity:
                break
            added = best[: -n * length] + n * value
            better = added > best[n * length :]
            steps.append((length, n, better))
            best[n * length :] = np.maximum(added, best[n * length :])
    pattern, room = {}, capacity
    for length, n, better in reversed(steps):
        if room >= n * length and better[room - n * length]:
            pattern[length] = pattern.get(length, 0) + n
            room -= n * length
    return pattern


def make_plan(counts: np.ndarray, seed: int = 0) -> Plan:
    """A plan for ``counts[i]`` pieces of each length i up to the capacity,
    which is the last index."""
    capacity = len(counts) - 1
    left, weight = counts.astype(np.int64), np.zeros(len(counts))
    order = np.random.RandomState(seed).permutation(len(counts))
    plan, best = Plan(capacity), None
    if left[capacity]:
        plan.open({capacity: 1}, int(left[capacity]))
        left[capacity] = 0
    copies = max(int(-(-(left * np.arange(len(left))).sum() // capacity)) // ROUNDS, 1)
    while copies:
        for _ in range(ROUNDS):
            able = np.flatnonzero(left >= copies)
            if not len(able):
                break
            priced = able[np.lexsort((order[able], -weight[able]))[:PRICED]]
            values = priced * np.exp(weight[priced] - weight[priced].max())
            pattern = best_pattern(priced, values, left[priced] // copies, capacity)
            lengths, each = np.array(list(pattern)), np.array(list(pattern.values()))
            if len(able) > PRICED // 2 and (lengths * each).sum() < capacity:
                # Other lengths may fill a sequence whole, so they go first.
                weight[priced] -= copies / counts[priced]
                continue
            plan.open(pattern, copies)
            left[lengths] -= copies * each
            weight[lengths] -= copies * each / counts[lengths]
        # How far to round down is settled by the outcome.
        whole = plan.copy()
        whole.best_fit(left)
        if best is None or whole.sequences <= best.sequences:
            best = whole
        copies //= 2
    return best


def pack_documents(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, end: int = END, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of each document: ``doc_id``, ``piece``,
    ``start`` (its document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place in that sequence.

    A document is the ids of its whole text and the id ``end``.  Only longer
    ones than ``capacity`` are cut, into pieces of that length and a rest.
    NULL texts count as empty and have the end id alone; repeated rows and ids
    count each; an empty table gives no rows.
    """
    find_library(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    code, last = context.broadcast(spec), np.array([end], "<u4").tobytes()

    def encode(texts: list[bytes]) -> list[pa.Array]:
        own = [word_encoder(code.value).encode(t) + last for t in texts]
        sums = [[zlib.crc32(ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)] for ids in own]
        return [pa.array([len(ids) // 4 for ids in own], pa.int64()), pa.array(sums, pa.list_(pa.int64()))]

    whole = map_texts(docs, [doc_id], text, "n_tokens long, sums array<long>", encode)
    start = (F.col("piece") * F.lit(capacity).cast("long")).alias("start")
    pieces = whole.select(F.col(doc_id), "n_tokens", F.posexplode("sums").alias("piece", "ids_crc32"))
    pieces = keep(pieces.select(doc_id, "piece", start, F.least(F.lit(capacity), F.col("n_tokens") - start).alias("length"), "ids_crc32"))

    # At most one row for each length up to the capacity.
    histogram = pieces.groupBy("length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.collect():
        counts[length] = count
    plan = np.array(sorted(make_plan(counts).rows, key=lambda row: row[0]), np.int64).reshape(-1, 5)
    before = np.cumsum(plan[:, 1]) - plan[:, 1]
    ahead = np.cumsum(counts) - counts
    placed = context.broadcast((plan, before, ahead))

    # Number the pieces of each length.  Lengths are dealt into about as many
    # parts as each part has pieces, so that a frequent one is no single task.
    parts = F.ceil(F.sqrt(F.col("count"))).cast("long")
    dealt = pieces.join(F.broadcast(histogram), "length").withColumn("_part", F.pmod(F.xxhash64(doc_id, "piece", "ids_crc32"), parts)).drop("count")
    sizes = dealt.groupBy("length", "_part").count()
    sizes = sizes.select("length", "_part", (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(doc_id, "piece", "ids_crc32")) - 1
    numbered = dealt.withColumn("_within", within).join(sizes, ["length", "_part"])
    schema = StructType([docs.schema[doc_id], *StructType.fromDDL("piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, before, ahead = placed.value
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = ahead[length] + number
            row = np.searchsorted(before, at, "right") - 1
            _, _, each, first, offset = plan[row].T
            k = at - before[row]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(first + k // each), pa.array(offset + k % each * length)], names=schema.names)

    rows = numbered.select(doc_id, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", (F.col("_before") + F.col("_within")).cast("long"))
    return rows.mapInArrow(place, schema)
