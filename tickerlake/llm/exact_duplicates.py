"""Documents whose texts are equal but for white space, found with an
extendible-hash index.

The index maps the leading bits of a text's hash to buckets.  Its directory
doubles until no bucket exceeds its size, so a bucket is a range of keys.
One task owns a range: it reads the texts sent there in key order, chains
those that share a key, tells them apart by their bytes and writes one slot
for each different text to the index files in the shared folder.  Copies in
the same batch of rows are combined before they travel, so a text with very
many copies sends few rows to its owner.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.batches import keep, map_texts, shared_folder

WHITE_SPACE = b" \t\n\v\f\r"
# Bits of the finest directory; its 65,536 sizes are all that the driver sees.
DEPTH = 16
BUCKET_BYTES = 64 << 20


def directory(sizes: np.ndarray, most: int) -> np.ndarray:
    """The bucket of each finest cell, numbered by its first cell.

    Starts with one bucket for all and doubles while a bucket holds more
    than ``most`` bytes; only such buckets are split.
    """
    buckets, width = np.zeros(len(sizes), np.int32), len(sizes)
    while width > 1:
        held = np.add.reduceat(sizes, np.arange(0, len(sizes), width))
        full = np.flatnonzero((held > most) & (buckets[::width] == np.arange(0, len(sizes), width)))
        if not len(full):
            break
        width //= 2
        for start in full * 2 * width:
            buckets[start + width : start + 2 * width] = start + width
    return buckets


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are compared without spaces, tabs and line breaks; NULL counts as
    empty, and all empty texts are copies of each other.  Of equal texts the
    row with the most code points stays, then the one with the smallest id
    (NULL last).  Rows that repeat an id are counted each; a repeated row
    of the document that stays is marked as kept as well.  An empty table
    gives no rows.  ``key_bits`` shortens the keys, which lengthens the chains.
    """
    mask = (1 << 64) - (1 << (64 - key_bits))

    def digest(texts: list[bytes]) -> list[pa.Array]:
        bare = [t.translate(None, WHITE_SPACE) for t in texts]
        hashes = [hashlib.sha256(t).digest() for t in bare]
        keys = (np.frombuffer(b"".join(h[:8] for h in hashes), ">u8") & np.uint64(mask)).astype(np.uint64).view(np.int64)
        return [pa.array([len(t.decode()) for t in texts], pa.int64()), pa.array(keys), pa.array(hashes, pa.binary()), pa.array([len(t) for t in bare], pa.int64())]

    rows = keep(map_texts(docs, [doc_id], text, "points long, key long, sha binary, size long", digest))
    cell = F.shiftrightunsigned("key", 64 - DEPTH)
    texts = rows.groupBy("key", "sha").agg(F.max("size").alias("size"))
    sizes = np.zeros(1 << DEPTH, np.int64)
    for at, size in texts.groupBy(cell.alias("cell")).agg(F.sum("size")).collect():
        sizes[at] = size
    of_cell = docs.sparkSession.sparkContext.broadcast(directory(sizes, bucket_bytes))
    id_type = docs.schema[doc_id].dataType.simpleString()
    fields = f"bucket int, key long, sha binary, copies long, points long, id {id_type}, bare binary"
    schema = StructType.fromDDL(fields)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different text of a batch: what is known of its copies."""
        for batch in batches:
            found: dict[bytes, list] = {}
            for own, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                bare = data.translate(None, WHITE_SPACE)
                best = (-len(data.decode()), own is None, own)
                slot = found.setdefault(bare, [0, best])
                slot[0] += 1
                slot[1] = min(slot[1], best)
            hashes = [hashlib.sha256(t).digest() for t in found]
            keys = np.frombuffer(b"".join(h[:8] for h in hashes), ">u8") & np.uint64(mask)
            buckets = of_cell.value[(keys >> np.uint64(64 - DEPTH)).astype(np.int64)]
            columns = [buckets, keys.astype(np.uint64).view(np.int64), hashes, [s[0] for s in found.values()], [-s[1][0] for s in found.values()], [s[1][2] for s in found.values()], list(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    id_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), id_arrow, pa.binary()]

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots of the owned buckets; only the chain of one key is held."""
        now, chain = None, {}
        for batch in batches:
            done: list[tuple] = []
            for row in batch.to_pylist():
                if row["key"] != now:
                    done += chain.values()
                    now, chain = row["key"], {}
                best = (-row["points"], row["id"] is None, row["id"])
                held = chain.get(row["bare"])  # equal bytes, not only equal hashes
                chain[row["bare"]] = (row["bucket"], now, row["sha"], row["copies"] + (held[3] if held else 0), min(best, held[4]) if held else best)
            if done:
                yield slots(done)
        if chain:
            yield slots(list(chain.values()))

    def slots(done: list[tuple]) -> pa.RecordBatch:
        columns = [[d[0] for d in done], [d[1] for d in done], [d[2] for d in done], [d[3] for d in done], [-d[4][0] for d in done], [d[4][2] for d in done]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names[:-1])

    whole = docs.select(F.col(doc_id), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))
    sent = whole.mapInArrow(entries, schema).repartition("bucket").sortWithinPartitions("bucket", "key")
    index = f"{shared_folder(docs.sparkSession)}/text-index-{uuid.uuid4().hex}"
    sent.mapInArrow(own, StructType(schema.fields[:-1])).write.parquet(index)
    slot = docs.sparkSession.read.schema(StructType(schema.fields[:-1])).parquet(index)
    kept = F.col(f"r.{doc_id}").eqNullSafe(F.col("s.id")) & (F.col("r.points") == F.col("s.points"))
    return rows.alias("r").join(slot.alias("s"), (F.col("r.key") == F.col("s.key")) & (F.col("r.sha") == F.col("s.sha"))).select(
        F.col(f"r.{doc_id}"), F.col("s.id").alias("keep_id"), F.col("copies").alias("group_size"), kept.alias("kept"), F.lower(F.hex("r.sha")).alias("text_sha256")
    )
