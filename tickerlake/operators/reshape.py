"""Reshaping: replies to long rows, long rows to typed bars, wide to long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.json_sections import has_repeated_keys, last_wins_entries
from tickerlake.functions.parsing import iso_date, plain_decimal
from tickerlake.schemas import BAR_FIELDS, FACTOR_TYPE, META_FIELDS, META_SECTION, SERIES_SECTION


def explode_series(parsed: DataFrame, keep: tuple[str, ...] = ("fetch_id", "ticker")) -> DataFrame:
    """One row per date key and field label of each reply's daily series:
    ``variable`` (date key as written), ``value_type`` (label as written) and
    ``value`` (text as written, JSON null as NULL).  A key repeated inside
    one JSON object counts once, at its last occurrence.  Replies without a
    series give no rows.

    A series rarely repeats a date key, so replies without repeats are
    exploded as they are; only the rows of replies with repeats go through
    an aggregate that keeps each date's last occurrence.
    """
    series = F.col("_reply")[SERIES_SECTION]
    flagged = parsed.select(*keep, series.alias("_s")).withColumn("_dup", has_repeated_keys("_s"))
    days = flagged.select(*keep, "_dup", F.posexplode("_s").alias("_pos", "variable", "_fields"))
    clean = days.where(~F.col("_dup")).drop("_dup", "_pos")
    repeated = (
        days.where(F.col("_dup"))
        .groupBy(*keep, "variable")
        .agg(F.max_by("_fields", "_pos").alias("_fields"))
    )
    days = clean.unionByName(repeated)
    fields = days.select(*keep, "variable", F.explode(last_wins_entries("_fields")).alias("_f"))
    return fields.select(
        *keep,
        "variable",
        F.col("_f")["key"].alias("value_type"),
        F.col("_f")["value"].alias("value"),
    )


def flatten_metadata(parsed: DataFrame, keep: tuple[str, ...] = ("fetch_id", "ticker")) -> DataFrame:
    """The five metadata fields of each reply as named text columns (NULL
    when a key or the whole section is absent).  A repeated key counts at its
    last occurrence."""
    found = parsed.select(*keep, F.map_from_entries(last_wins_entries(F.col("_reply")[META_SECTION])).alias("_meta"))
    return found.select(*keep, *[F.col("_meta")[key].alias(col) for key, col in META_FIELDS.items()])


def align_dates(long: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Give every (ticker, value_type) of a load batch a row for every date
    present anywhere in the batch, with a NULL value where the ticker has
    none.  Existing rows are kept as they are (distinct).

    The output is the batch's grid itself: pairs x dates of one batch, both
    bounded by the batch size and the trading calendar.  ``batch_col``
    names the batch of each row; without it all rows form one batch.
    """
    rows = long.distinct()
    key = batch_col or "_batch"
    if batch_col is None:
        rows = rows.withColumn(key, F.lit(0))
    pairs = rows.select(key, "ticker", "value_type").distinct()
    # One row for each batch with its dates, small enough to be sent to all tasks,
    # so that a batch's pairs needn't meet in one.
    dates = rows.groupBy(key).agg(F.collect_set("variable").alias("_dates"))
    grid = pairs.join(dates, key).select(key, "ticker", "value_type", F.explode("_dates").alias("variable"))
    out = grid.join(rows, [key, "ticker", "value_type", "variable"], "left")
    out = out.select(*(([batch_col] if batch_col else []) + ["ticker", "value_type", "variable", "value"]))
    return out


def melt_dates(wide: DataFrame, ids: list[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """Turn one column per date into long rows (ids, variable, value),
    keeping empty cells as NULL values.

    The date columns are packed into one array of (date, value) structs and
    exploded, one generator for any number of columns.
    """
    dates = [c for c in wide.columns if c not in ids]
    cells = F.array(*[F.struct(F.lit(d).alias("k"), F.col(f"`{d}`").cast("string").alias("v")) for d in dates])
    out = wide.select(*ids, F.explode(cells).alias("_c"))
    return out.select(*ids, F.col("_c")["k"].alias(variable), F.col("_c")["v"].alias(value))


def pivot_bars(long: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """Spread raw long rows into one typed bar per ticker and valid date.

    ``variable`` must be an ISO date (other rows are ignored); values are
    trimmed plain decimals rounded half up to 2 places, other text NULL.
    Each measure is the numeric maximum among the rows of its label, so
    repeated and revised rows resolve to the largest value.  ``_values``
    counts the rows with non-NULL value text of any label, which marks the
    observed days.  ``more`` names further columns by field label, which are
    typed the same way with 4 places.  The conditional maxima need one
    shuffle, unlike a pivot.
    """
    typed = long.select(
        "ticker",
        iso_date("variable").alias("stock_date"),
        "value_type",
        "value",
        plain_decimal("value").alias("_v"),
        plain_decimal("value", FACTOR_TYPE).alias("_factor"),
    ).where(F.col("stock_date").isNotNull())
    return typed.groupBy("ticker", "stock_date").agg(
        *[F.max(F.when(F.col("value_type") == label, F.col("_v"))).alias(col) for label, col in BAR_FIELDS.items()],
        *[F.max(F.when(F.col("value_type") == label, F.col("_factor"))).alias(col) for label, col in (more or {}).items()],
        F.count("value").alias("_values"),
    )
