"""Loads of many rounds, and what refreshes send between tasks."""

import json
from datetime import datetime

import pytest

from tickerlake.operators.fingerprints import count_differences, differing_keys
from tickerlake.operators.upsert import replace_histories
from tickerlake.sources.store import TableStore

AT = "2027-01-06 00:00:00"


def jobs(spark, group, action):
    """The result of ``action`` and the stages of each job that it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return result, [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(group)]


def test_tables_in_buckets_are_written_where_their_rows_are(spark):
    store = TableStore.fresh(spark, "no-shuffle")
    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS ticker")
    out, stages = jobs(spark, "no-shuffle", lambda: store.overwrite_bucketed("t", rows))
    assert stages == [1] and out.distinct().count() == 1000


def test_a_load_does_not_move_the_stored_histories(spark):
    rows = spark.range(100).selectExpr("CAST(id AS STRING) AS ticker", "id AS value").checkpoint()
    new = rows.where("value < 3").checkpoint()
    replaced = replace_histories(rows, new)
    assert "SortMergeJoin" not in replaced._jdf.queryExecution().executedPlan().toString()
    assert replaced.count() == 100


def test_differences_count_repeats_and_places_of_nulls(spark):
    schema = "ticker STRING, a STRING, b STRING"
    one = spark.createDataFrame([("A", "x", None), ("B", "x", "y"), ("B", "x", "y"), ("C", "x", "y"), (None, "x", "y")], schema)
    other = spark.createDataFrame([("A", None, "x"), ("B", "x", "y"), ("C", "x", "y"), (None, "x", "z")], schema)
    assert {r.ticker for r in differing_keys(one, other, "ticker").collect()} == {"A", "B", None}
    assert count_differences(one, other, "ticker") == 5
    assert count_differences(one, one, "ticker") == 0
