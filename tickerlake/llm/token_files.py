"""Token files with directly addressable codes.

A segment holds the ids of whole documents.  Each id is cut into chunks of
eight bits: the first level has the lowest chunk of every id, the next level
the second chunk of those ids that go on, and so on.  A bitmap for each level
says which ids go on, and a rank directory counts its bits up to each block,
so any token is found by one lookup a level, without decoding what stands
before it.  Segments are rows of Parquet files, which Spark reads and writes
in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.batches import find_library
from tickerlake.llm.encoding import encoder

# A segment ends with the document that reaches this many tokens.
SEGMENT_TOKENS = 1 << 18
# Bytes of bitmap between two entries of a rank directory.
RANK_BYTES = 64

Level = tuple[bytes, bytes, bytes]
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def pack(ids: np.ndarray) -> list[Level]:
    """The levels of a sequence of ids: chunks, continuation bitmap, ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BYTES), dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
        ranks = np.cumsum(blocks, dtype=np.uint32) - blocks
        levels.append((rest.astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.astype("<u4").tobytes()))
        rest = rest[more] >> 8
    return levels


def _rank(level: Level, at: int) -> int:
    """How many ids before position ``at`` go on."""
    block = at // 8 // RANK_BYTES
    ranks = np.frombuffer(level[2], "<u4")
    if block >= len(ranks):
        block = len(ranks) - 1
    if block < 0:
        return 0
    bits = np.frombuffer(level[1], np.uint8, (at + 7) // 8 - block * RANK_BYTES, block * RANK_BYTES)
    return int(ranks[block]) + int(np.unpackbits(bits, bitorder="little")[: at - 8 * RANK_BYTES * block].sum())


def tokens(levels: list[Level], start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` (exclusive) of a segment."""
    chunks, more, _ = levels[0]
    ids = np.frombuffer(chunks, np.uint8, stop - start, start).astype(np.uint32)
    if len(levels) > 1 and stop > start:
        first = start // 8
        bits = np.unpackbits(np.frombuffer(more, np.uint8, (stop + 7) // 8 - first, first), bitorder="little")[start - 8 * first :][: stop - start]
        below = _rank(levels[0], start)
        ids[bits == 1] |= tokens(levels[1:], below, below + int(bits.sum())) << 8
    return ids


def write_token_files(docs: DataFrame, folder: str, spec: str, doc_id: str = "doc_id", text: str = "text", end: int = 0) -> None:
    """Write the ids of all whole texts to ``folder``, in ascending order of
    ``doc_id`` (NULL last), with id ``end`` after each document.

    A NULL text is empty and has only the end id.  Rows that repeat an id
    follow each other in an order that depends on their texts alone.  An
    empty table gives files without segments.
    """
    find_library(docs.sparkSession)
    code = docs.sparkSession.sparkContext.broadcast(spec)
    id_field = docs.schema[doc_id]
    schema = StructType.fromDDL("part int, segment int, n_tokens long, ids array<%s>, ends array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>" % id_field.dataType.simpleString())
    data = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data")).withColumn("tie", F.xxhash64("data"))
    order = [F.col("id").asc_nulls_last(), F.col("tie").asc()]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(code.value).encode, TaskContext.get().partitionId(), 0
        last = np.array([end], "<u4").tobytes()
        ids, ends, held, size, kind = [], [], [], 0, None

        def segment() -> pa.RecordBatch:
            levels = [dict(zip(("chunks", "more", "ranks"), level)) for level in pack(np.frombuffer(b"".join(held), "<u4"))]
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size], pa.int64()), pa.array([ids], pa.list_(kind)), pa.array([ends], pa.list_(pa.int64())), pa.array([levels], pa.list_(_LEVEL))]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for own, text_bytes in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode(text_bytes.as_py().decode()) + last
                size += len(found) // 4
                ids.append(own), ends.append(size), held.append(found)
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    ids, ends, held, size, number = [], [], [], 0, number + 1
        if ids:
            yield segment()

    data.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(segments, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the end id, and ``ids_crc32``,
    the checksum of its ids as little-endian unsigned 32-bit integers."""
    find_library(spark)
    files = spark.read.parquet(folder)
    id_type = files.schema["ids"].dataType.elementType.simpleString()
    schema = StructType.fromDDL(f"part int, segment int, doc_id {id_type}, offset long, n_tokens long, ids_crc32 long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, segment, ids, ends, levels = (batch.column(c)[at] for c in range(5))
                stops = np.array(ends.as_py(), np.int64)
                starts = np.concatenate([[0], stops[:-1]])
                own = [tuple(level.values()) for level in levels.as_py()]
                sums = [zlib.crc32(tokens(own, int(a), int(b)).astype("<u4")) for a, b in zip(starts, stops)]
                n = len(stops)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * n, pa.int32()), pa.array([segment.as_py()] * n, pa.int32()), ids.values, pa.array(starts), pa.array(stops - starts), pa.array(sums, pa.int64())], names=schema.names)

    rows = files.select("part", "segment", "ids", "ends", "levels").mapInArrow(documents, schema)
    # Running sums over the segments of each file part, and over the parts.
    segments, segment = files.select("part", "segment", "n_tokens"), Window.partitionBy("part").orderBy("segment")
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("_all"))
    parts = parts.select("part", (F.sum("_all").over(Window.orderBy("part")) - F.col("_all")).alias("_before"))
    starts = segments.withColumn("_within", F.sum("n_tokens").over(segment) - F.col("n_tokens")).drop("n_tokens").join(parts, "part")
    start = F.col("_before") + F.col("_within") + F.col("offset")
    return rows.join(starts, ["part", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
