"""Parsing of raw text, safe ratios and reply parsing."""

from decimal import Decimal

from pyspark.sql import functions as F

from tickerlake.functions import decimal_mean, iso_date, plain_decimal, safe_ratio
from tickerlake.sources.payloads import parse_replies, reply_outcome


def test_plain_decimal(spark):
    texts = ["1.0050", "0.0040", "NaN", "x", "", "-", "n/a", "19,5585", " 86.6470 ", "12", None, "1e5"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(plain_decimal("t")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), None, None, None, None, None, None, Decimal("86.65"),
                   Decimal("12.00"), None, None]


def test_iso_date(spark):
    texts = ["2023-02-30", "2023/01/05", "2023-1-05", " 2023-01-05", "2023-01-05", "20230-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert [g.isoformat() if g else None for g in got] == [None, None, None, None, "2023-01-05", None]


def test_ratios_never_fail(spark):
    df = spark.createDataFrame([(Decimal("0"), Decimal("5")), (None, Decimal("1")), (Decimal("2"), Decimal("3"))],
                               "a DECIMAL(20,2), b DECIMAL(20,2)")
    got = [r[0] for r in df.select(safe_ratio("b", "a")).collect()]
    assert got == [None, None, 1.5]


def test_decimal_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 8), (Decimal("1.00"), 3), (Decimal("5"), 0)], "s DECIMAL(30,2), n LONG")
    got = [r[0] for r in df.select(decimal_mean("s", "n")).collect()]
    assert got == [Decimal("0.001250"), Decimal("0.333333"), None]


def test_reply_outcomes(spark):
    # Reply bodies made up for the test: a notice, an HTML page, a truncated
    # reply, a series without metadata and a transport failure.
    rows = [
        (1, "A", '{"Note": "slow down"}'),
        (2, "B", "<html>busy</html>"),
        (3, "C", '{"Meta Data": {"2. Symbol": "C"}, "Time Series (Daily)": {"2023-01-0'),
        (4, "D", '{"Time Series (Daily)": {"2023-01-02": {"4. close": "1"}}}'),
        (5, "E", None),
        (6, "F", '{"Meta Data": {"2. Symbol": "F"}, "Time Series (Daily)": {}}'),
        (7, "G", "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "fetch_id LONG, ticker STRING, body STRING")
    got = {r.ticker: r.o for r in parse_replies(df).select("ticker", reply_outcome().alias("o")).collect()}
    assert got == {"A": "notice", "B": "unparsable", "C": "unparsable", "D": "partial", "E": "transport_error",
                   "F": "complete", "G": "unparsable"}


def test_melt_dates_keeps_empty_cells(spark):
    from tickerlake.operators.reshape import melt_dates

    # A made-up wide matrix: one row per ticker and field, one column per date.
    wide = spark.createDataFrame(
        [("AAA", "4. close", "10.0", None), ("BBB", "4. close", None, "20.0")],
        "ticker STRING, value_type STRING, `2023-01-02` STRING, `2023-01-03` STRING",
    )
    got = sorted(tuple(r) for r in melt_dates(wide, ["ticker", "value_type"]).collect())
    assert got == [("AAA", "4. close", "2023-01-02", "10.0"), ("AAA", "4. close", "2023-01-03", None),
                   ("BBB", "4. close", "2023-01-02", None), ("BBB", "4. close", "2023-01-03", "20.0")]


def test_decimal_mean_of_very_large_groups(spark):
    from decimal import Decimal

    row = spark.sql("SELECT CAST(20000000000.01 AS DECIMAL(30,2)) s, 20000000000L n, CAST(-0.01 AS DECIMAL(30,2)) t")
    assert list(row.select(decimal_mean("s", "n"), decimal_mean("t", F.lit(20000))).first()) == [Decimal("1.000000"), Decimal("-0.000001")]


def test_only_whole_json_objects_count(spark):
    from tickerlake.sources.payloads import parse_replies, reply_outcome

    bodies = {'{"a": 1} more': "unparsable", '{"a": 1} {"b": 2}': "unparsable", '{"a": 1}, {"b": 2}': "unparsable", '{"a": ': "unparsable", "[1]": "unparsable", "": "unparsable",
              '{"Meta Data": "text"}': "notice", ' {"Meta Data": {"2. Symbol": "A"}} ': "partial", None: "transport_error"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body STRING")
    assert {r.body: r.o for r in parse_replies(rows).select("body", reply_outcome().alias("o")).collect()} == bodies


def test_quotes_and_line_breaks_stay_in_their_field(spark, tmp_path):
    from tickerlake.sources.delimited import read_delimited

    # An invented listing file.
    (tmp_path / "list.csv").write_text('symbol,name,exchange,asset_type,ipo_date,delisting_date,status\nAB,"Foo ""Bar"" Inc, Ltd",NYSE,Stock,2001-01-01,null,Active\nCD,"Two\nlines",BATS,ETF,,null,Active\n')
    assert [tuple(r)[:4] for r in read_delimited(spark, str(tmp_path / "list.csv")).collect()] == [("AB", 'Foo "Bar" Inc, Ltd', "NYSE", "Stock"), ("CD", "Two\nlines", "BATS", "ETF")]


def test_tickers_without_readable_values_are_reconciled(spark):
    from tickerlake.operators.refine import reconcile_bars

    bars = spark.sql("SELECT 'A' ticker, DATE '2024-01-02' stock_date, 1 open, 1 close, 1 high, 1 low, 1 volume")
    raw = spark.sql("SELECT 'A' ticker")
    assert [tuple(r)[::2] for r in reconcile_bars(bars, bars.limit(0), raw).collect()] == [("A", "only_old")]
