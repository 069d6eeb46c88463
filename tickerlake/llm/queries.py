"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.batches import shared_folder
from tickerlake.llm.decontamination import contaminated
from tickerlake.llm.divergence import source_divergence
from tickerlake.llm.encoding import read_spec
from tickerlake.llm.exact_duplicates import exact_duplicates
from tickerlake.llm.mixing import mix_sources
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.pseudonyms import pseudonymise
from tickerlake.llm.quality import fit_quality, quality_scores
from tickerlake.llm.search import best_documents
from tickerlake.llm.token_counts import token_counts
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.url_filter import url_verdicts
from tickerlake.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# A document counts as good from this score on.
GOOD = 0.3
# Of five parts of the documents, by checksum of the id, one is never learned from.
PARTS = 5


def held_out() -> F.Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % PARTS == 0, F.lit(False))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and text length: token totals at that context limit."""
    return token_counts(read_table(spark, data_dir, "documents"), read_spec())


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    trees = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scores = quality_scores(docs, trees, ["doc_id"])
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with these items."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.where(F.size("matches") > 0)


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of each page, by rule or by language model."""
    return url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one of its copies that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list what the files hold."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), folder, read_spec())
    return read_token_files(spark, folder)


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the session's setting ``spark.tickerlake.pseudonymKey``.
    Without it each run draws a key that nobody keeps: values stay linked
    within its result, but not with other results."""
    return pseudonymise(read_table(spark, data_dir, "documents"), spark.conf.get("spark.tickerlake.pseudonymKey", None) or secrets.token_hex(32))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_documents(read_table(spark, data_dir, "documents"), spec)
