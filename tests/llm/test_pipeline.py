"""The stages of the corpus pipeline on a small table."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, run
from tickerlake.sources.tables import read_table


def test_every_stage_keeps_the_columns_and_the_last_lists_the_files(spark, odd, sf001):
    for data in (odd, sf001):
        docs = read_table(spark, data, "documents")
        size = docs.count()
        for name, stage in STAGES[:-1]:
            kept = stage(spark, docs, data).checkpoint()
            assert kept.columns == docs.columns, name
            if name != "source mixing":
                assert 0 < kept.count() <= docs.count(), name
            docs = kept
        listed = STAGES[-1][1](spark, docs, data)
        assert listed.count() == docs.count() and size >= 0.5 * docs.select("doc_id").distinct().count()


def test_run(spark, sf0001):
    assert run(spark, sf0001).count() > 0


def test_no_document_is_lost(spark):
    """Two texts under one id, and a near copy of the second under another."""
    a, b = (" ".join(f"{word}{n}" for n in range(60)) for word in ("left", "right"))
    rows = [(1, a, "x"), (1, b, "x"), (2, b + " more", "y"), (None, a, "z"), (None, "something else entirely and on its own", "z"), (3, None, "z"), (3, "", "z"), (1, a, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").na.fill("").collect()), key=str) == sorted([(1, a), (1, b), (None, rows[4][1]), (3, "")], key=str)


def test_stages_take_empty_tables_and_clashing_names(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").withColumns({name: F.lit("extra") for name in ("_row", "_text", "score", "matches", "size", "kept", "_id")})
    for name, stage in STAGES:
        for part in (docs, docs.limit(0)):
            out = stage(spark, part, sf0001)
            assert name == "token files" or out.columns == docs.columns, name
            assert (out.count() > 0) == (part is docs), name
