"""From raw documents to a training mix: quality filter, near-duplicate
removal, benchmark decontamination, source mixing and token files.

Every stage takes the documents that the one before it kept and returns them
with the columns they had, except the last, which lists the token files'
documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.batches import shared_folder
from tickerlake.llm.decontamination import contaminated
from tickerlake.llm.encoding import read_spec
from tickerlake.llm.mixing import mix_sources
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.quality import fit_quality, quality_scores
from tickerlake.llm.queries import GOOD, held_out
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.sources.tables import read_table


def _packed(docs: DataFrame, **more: Column) -> DataFrame:
    """Documents with all their columns in ``_row``, so that no name clashes,
    beside ``_text`` and ``more`` columns made from them."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    return docs.select(row, F.col("text").alias("_text"), *[c.alias(name) for name, c in more.items()])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    NULL and empty texts are scored like others; repeated rows get the same
    score; an empty table stays empty."""
    trees = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality_scores(_packed(docs), trees, ["_row"], "_text").where(F.col("score") >= GOOD).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id.

    A document is an id with its text: different texts under one id are
    different documents, and so are texts without an id.  Rows that repeat
    both are one document.  Of NULL and empty texts, which resemble nothing,
    one for each id stays."""
    text = F.coalesce("text", F.lit(""))
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(text).alias("hash"), F.length(text).alias("length"))
    keyed = _packed(docs, _own=own)
    kept = near_duplicates(keyed, "_own", "_text").where("kept").select("_own").distinct()
    return keyed.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).select("_row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    NULL and empty texts hold none; repeated rows share their fate; an empty
    table stays empty, and without items all documents stay."""
    found = contaminated(_packed(docs), read_table(spark, data_dir, "benchmark"), ["_row"], "_text")
    return found.where(F.size("matches") == 0).select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights;
    a document of which the mix takes a part counts as whole from a half on.

    NULL and empty texts have no words, so the mix doesn't take them.  Rows
    that share an id are repeated alike.  An empty table stays empty."""
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    shares = mix_sources(docs).select(F.col("doc_id").alias("_id"), times.alias("_times")).where("_times > 0").groupBy("_id").agg(F.max("_times").alias("_times"))
    rows = _packed(docs, _own=F.col("doc_id")).join(shares, F.col("_own").eqNullSafe(F.col("_id")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and list the documents in them.

    NULL and empty texts have an end id alone; repeated rows are written each;
    an empty table gives files without documents."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, folder, read_spec())
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn; what each returns is written to the shared folder
    and read again by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
