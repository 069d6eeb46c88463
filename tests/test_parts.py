"""Large tables are dealt out by rows and their rows move once."""

from pyspark.sql import functions as F

from tickerlake.operators.parts import parts_of
from tickerlake.operators.quality import raw_quality_report
from tickerlake.operators.refine import bars_with_new
from tickerlake.schemas import VALUE_COLUMNS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


DAYS = 25_000


def raw_rows(spark):
    texts = [F.concat(F.lit("T"), F.col("id") % 9), F.when(F.col("id") >= 0, "4. close").otherwise("5. volume"), F.date_add(F.lit("2020-01-01"), (F.col("id") / 9).cast("int")), F.col("id")]
    return spark.range(9 * DAYS).select(*[c.cast("string").alias(name) for c, name in zip(texts, ("ticker", "value_type", "variable", "value"))]).select(*VALUE_COLUMNS)


def test_parts_grow_with_the_rows(spark):
    assert [parts_of(spark.range(n), 1000) for n in (0, 100, 100_000, 200_000)] == [1, 1, 101, 201]


def test_quality_report_moves_raw_rows_once(spark):
    assert plan(raw_quality_report(raw_rows(spark))).count("Exchange") == 2


def test_new_bars_are_matched_where_they_are_made(spark):
    raw = raw_rows(spark)
    none = spark.createDataFrame([], "ticker STRING, stock_date DATE, open DECIMAL(20,2), close DECIMAL(20,2), high DECIMAL(20,2), low DECIMAL(20,2), volume DECIMAL(20,2)")
    bars = bars_with_new(none, raw)
    assert bars.count() == 9 * (DAYS - 1)
    again = bars_with_new(bars.withColumn("close", F.lit(0).cast("decimal(20,2)")), raw)
    assert again.exceptAll(bars).isEmpty() and again.count() == 9 * (DAYS - 1)
    stored = spark.createDataFrame([(None, None), ("T1", None), ("T1", 1)], "ticker STRING, n INT").selectExpr("ticker", "date_add('2020-01-01', n) AS stock_date", "CAST(7 AS DECIMAL(20,2)) AS close")
    merged = bars_with_new(stored, raw)
    assert merged.where("close = 7 AND stock_date IS NULL").count() == 2 and merged.count() == 9 * (DAYS - 1) + 2
    assert "Join" not in plan(merged) and plan(merged).count("Exchange") == 2
