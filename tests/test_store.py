"""The table store: new columns, versions, undo, clean-up and session settings."""

import os

import pytest
from pyspark.sql import functions as F

from tickerlake.plans import silver
from tickerlake.schemas import NEWER_FIELDS
from tickerlake.sources.store import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def values(spark, *found):
    return spark.createDataFrame([(t, label, day, value) for t, day, label, value in found], "ticker STRING, value_type STRING, variable STRING, value STRING")


def test_bars_take_up_new_fields_and_keep_them(spark):
    store = TableStore.fresh(spark, "growth", catalog=True, buckets=1)
    old = values(spark, *[(t, f"2024-01-0{d}", "4. close", "1") for t in "AB" for d in (1, 2)])
    silver.refresh_bars(store, old, "growth.bars")
    new = values(
        spark, ("A", "2024-01-02", "4. close", "1"), ("A", "2024-01-03", "4. close", "2"), ("A", "2024-01-03", "7. dividend amount", "0"),
        ("A", "2024-01-03", "8. split coefficient", "1.50005"), ("A", "2024-01-03", "8. split coefficient", "n/a"),
    )
    for _ in range(2):
        grown = silver.refresh_bars(store, new, "growth.bars", more=NEWER_FIELDS)
        assert [tuple(map(str, r)) for r in grown.select("ticker", "stock_date", *NEWER_FIELDS.values()).orderBy("ticker", "stock_date").collect()] == [
            ("A", "2024-01-02", "None", "None"), ("A", "2024-01-03", "0.0000", "1.5001"), ("B", "2024-01-02", "None", "None")
        ]
    # A load without these fields, for another ticker of the same bucket.
    later = silver.refresh_bars(store, values(spark, *[("C", f"2024-01-0{d}", "4. close", "1") for d in (1, 2)]), "growth.bars")
    assert rows(later.where("ticker != 'C'")) == rows(grown) and rows(spark.table("growth.bars")) == rows(later)
    with pytest.raises(ValueError, match="another type"):
        store.replace_buckets("growth.bars", later.withColumn("close", F.lit("text")), [0])


def test_undo_puts_all_tables_back(spark):
    store = TableStore.fresh(spark, "undo", catalog=True, buckets=4)
    data = spark.createDataFrame([(t, 1) for t in "ABCDEFG"], "ticker STRING, n INT")
    store.overwrite_bucketed("undotest.a", data)
    store.overwrite("undotest.b", data)
    store.mark("load")
    for _ in range(2):
        store.replace_buckets("undotest.a", data.where("false"), [0, 1, 2])
        store.overwrite("undotest.b", data.withColumn("more", F.lit(1)))
        store.overwrite("undotest.c", data)
        store.mark("load")  # of the same load started again: changes nothing
        store.undo("load")
        again = TableStore(spark, store.root, catalog=True)
        again.undo("load")
        for name in ("undotest.a", "undotest.b"):
            assert rows(again.read(name)) == rows(spark.table(name)) == rows(data)
        assert spark.table("undotest.c").isEmpty()


def test_clean_up_keeps_what_later_versions_use(spark):
    store = TableStore.fresh(spark, "clean-up", buckets=4)
    data = spark.createDataFrame([(t, 0) for t in "ABCDEFGHIJ"], "ticker STRING, n INT")
    store.overwrite_bucketed("x.t", data)
    for n in range(1, 5):
        touched = data.where("ticker = 'A'")
        store.upsert_touched("x.t", touched, lambda current, n=n: current.withColumn("n", F.when(F.col("ticker") == "A", n).otherwise(F.col("n"))))
    wanted = {v: rows(store.read("x.t", version=v)) for v in (3, 4, 5)}
    TableStore(spark, store.root).clean_up("x.t")  # didn't write these folders
    assert store.versions("x.t") == [1, 2, 3, 4, 5]
    folder = store.root.removeprefix("file:") + "/x/t"
    size = sum(len(files) for _, _, files in os.walk(folder))
    for _ in range(2):
        store.clean_up("x.t")
        assert store.versions("x.t") == [3, 4, 5]
        assert {v: rows(store.read("x.t", version=v)) for v in (3, 4, 5)} == wanted
    assert sum(len(files) for _, _, files in os.walk(folder)) < size


@pytest.mark.parametrize("setting", ["spark.sql.runSQLOnFiles", "spark.sql.hive.manageFilesourcePartitions"])
def test_tables_open_by_name_under_other_settings(spark, setting):
    store = TableStore.fresh(spark, "settings", buckets=4)
    data = spark.createDataFrame([(t, 1) for t in "ABCDEFG"], "ticker STRING, n INT")
    store.overwrite_bucketed("settingstest.t", data)
    store.append_once("settingstest.t", data, "batch-1")
    session = spark.newSession()
    session.conf.set(setting, "false")
    TableStore(session, store.root, catalog=True).open_catalog()
    assert rows(session.table("settingstest.t")) == rows(data.union(data))
