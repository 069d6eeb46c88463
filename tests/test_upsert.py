"""Keyed upserts on tables without MERGE."""

import pytest

from tickerlake.operators.upsert import ConflictingKeysError, replace_histories, upsert
from tickerlake.plans.silver import upsert_bars
from tickerlake.jobs.stages import stored_tables
from tickerlake.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k STRING, v INT")
    source = spark.createDataFrame([("B", 20), ("C", 30)], "k STRING, v INT")
    once = upsert(target, source, ["k"])
    assert rows(once) == [("A", 1), ("B", 20), ("C", 30)]
    assert rows(upsert(once, source, ["k"])) == rows(once)


def test_null_keys_insert_again(spark):
    target = spark.createDataFrame([(None, 1)], "k STRING, v INT")
    source = spark.createDataFrame([(None, 1)], "k STRING, v INT")
    assert len(rows(upsert(target, source, ["k"]))) == 2


def test_conflicting_source_is_rejected_and_target_untouched(spark):
    store = TableStore.fresh(spark, "test_upsert")
    bars = spark.createDataFrame(
        [("A", "2023-01-02", 1, 1, 1, 1, 1)],
        "ticker STRING, stock_date STRING, open INT, close INT, high INT, low INT, volume INT",
    ).selectExpr("ticker", "CAST(stock_date AS DATE) stock_date",
                 *[f"CAST({c} AS DECIMAL(20,2)) {c}" for c in ("open", "close", "high", "low", "volume")])
    store.overwrite("silver.daily_bars", bars)
    before = store.location("silver.daily_bars")
    bad = bars.unionByName(bars.selectExpr("ticker", "stock_date", "open", "CAST(close + 1 AS DECIMAL(20,2)) close",
                                           "high", "low", "volume"))
    with pytest.raises(ConflictingKeysError):
        upsert_bars(store, bad)
    assert store.location("silver.daily_bars") == before
    assert rows(store.read("silver.daily_bars")) == rows(bars)
    # Exact repeats are not a conflict.
    assert store.read("silver.daily_bars").count() == 1
    assert upsert_bars(store, bars.unionByName(bars)).count() == 1


def test_replace_histories_drops_old_rows_of_reloaded_keys(spark):
    target = spark.createDataFrame([("A", "d1"), ("A", "d2"), ("B", "d1"), ("B", "d1")], "ticker STRING, v STRING")
    source = spark.createDataFrame([("A", "d3")], "ticker STRING, v STRING")
    assert rows(replace_histories(target, source)) == [("A", "d3"), ("B", "d1"), ("B", "d1")]


def test_bucket_replacement_touches_only_given_buckets(spark):
    from pyspark.sql import functions as F

    from tickerlake.sources.store import ticker_bucket

    store = TableStore.fresh(spark, "test-buckets")
    rows_in = spark.createDataFrame([(f"T{i}", i) for i in range(40)], "ticker STRING, v INT")
    store.overwrite_bucketed("gold.t", rows_in)
    one = rows_in.where(F.col("ticker") == "T3")
    buckets = store.touched_buckets("gold.t", one)
    same_bucket = rows_in.where(ticker_bucket("ticker", store.buckets).isin(buckets))
    new = same_bucket.withColumn("v", F.when(F.col("ticker") == "T3", F.lit(-1)).otherwise(F.col("v")))
    out = store.replace_buckets("gold.t", new, buckets)
    want = rows_in.withColumn("v", F.when(F.col("ticker") == "T3", F.lit(-1)).otherwise(F.col("v")))
    assert rows(out) == rows(want)
    out = store.replace_buckets("gold.t", same_bucket.where("false"), buckets)
    assert rows(out) == rows(want.join(same_bucket.select("ticker"), "ticker", "left_anti"))


def test_a_new_store_finds_registered_tables(spark):
    store = TableStore.fresh(spark, "test-attach", catalog=True)
    df = spark.createDataFrame([("A", 1)], "ticker STRING, v INT")
    store.overwrite_bucketed("attachtest.t", df)
    again = TableStore(spark, store.root, catalog=True)
    assert again.exists("attachtest.t")
    assert rows(again.read("attachtest.t")) == [("A", 1)]


def test_a_table_keeps_its_own_number_of_buckets(spark):
    store = TableStore.fresh(spark, "test-count", catalog=True, buckets=128)
    data = spark.createDataFrame([(f"T{i}", i) for i in range(500)], "ticker STRING, v INT")
    store.overwrite_bucketed("counttest.t", data)
    before = store.read("counttest.t")
    other = TableStore(spark, store.root, catalog=True)
    new = spark.createDataFrame([("new", -1)], "ticker STRING, v INT")
    for _ in range(2):
        other.upsert_touched("counttest.t", new, lambda current: replace_histories(current, new))
        want = sorted([*rows(data), ("new", -1)])
        assert rows(other.read("counttest.t")) == want == rows(spark.table("counttest.t"))
    assert rows(before) == rows(data)


def test_a_stop_before_the_switch_leaves_the_old_rows(spark, monkeypatch):
    store = TableStore.fresh(spark, "test-stop")
    data = spark.createDataFrame([("A", 1), ("B", 2)], "ticker STRING, v INT")
    store.overwrite_bucketed("gold.t", data)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_switch", stop)
        with pytest.raises(RuntimeError):
            store.upsert_touched("gold.t", data, lambda current: current.where("false"))
    assert rows(store.read("gold.t")) == rows(data)


def test_empty_tables_can_be_written_and_read(spark):
    store = TableStore.fresh(spark, "test-empty", catalog=True)
    nothing = spark.createDataFrame([], "ticker STRING, v DECIMAL(20,2)")
    for name, write in (("emptytest.a", store.overwrite), ("emptytest.b", store.overwrite_bucketed)):
        write(name, nothing)
        assert rows(store.read(name)) == rows(spark.table(name)) == []
        assert store.read(name).schema == nothing.schema
    store.append_once("emptytest.b", spark.createDataFrame([("A", None)], nothing.schema), "one")
    store.append_once("emptytest.b", spark.createDataFrame([("A", None)], nothing.schema), "one")
    assert rows(spark.table("emptytest.b")) == [("A", None)]


def test_stores_with_other_roots_stay_apart(spark):
    first = TableStore.fresh(spark, "test-apart", catalog=True)
    first.overwrite_bucketed("aparttest.t", spark.createDataFrame([("A", 1)], "ticker STRING, v INT"))
    other = TableStore.fresh(spark, "test-apart", catalog=True)
    assert not other.exists("aparttest.t")


def test_a_new_session_opens_all_tables_by_name(spark):
    store = TableStore.fresh(spark, "opened", buckets=4)
    rows = spark.createDataFrame([("A", 1), ("A", 1), (None, 2)], "ticker STRING, n INT")
    store.overwrite_bucketed("opened.placed", rows)
    store.overwrite_bucketed("opened.nothing", rows.limit(0))
    store.overwrite("opened.other", rows.select("n"))
    for _ in range(2):
        got = {tuple(r) for r in stored_tables(spark.newSession(), store.root).collect()}
        assert got == {("opened.placed", 3, 1), ("opened.nothing", 0, 0), ("opened.other", 3, None)}


def test_tables_of_the_catalog_are_not_replaced(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA owned LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE owned.prices USING parquet AS SELECT 1 AS n")
    with pytest.raises(ValueError):
        TableStore.fresh(spark, "owned", catalog=True).overwrite("owned.prices", spark.range(3))
    assert spark.table("owned.prices").count() == 1
