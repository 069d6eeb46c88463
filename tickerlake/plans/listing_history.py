"""How the listing changed over time: each symbol's name, exchange, type and
status with the days between which they held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.store import TableStore, materialize

HISTORY_TABLE = "silver.listing_history"
TRACKED = ("name", "exchange", "asset_type", "status")
HISTORY_COLUMNS = ("symbol", *TRACKED, "valid_from", "valid_to")


def _same(a: str, b: str) -> Column:
    """Whether all tracked values are equal, NULL to NULL."""
    return F.struct(*[F.col(f"{a}.{c}") for c in TRACKED]).eqNullSafe(F.struct(*[F.col(f"{b}.{c}") for c in TRACKED]))


def history_of_files(files: DataFrame) -> DataFrame:
    """The history that listing files leave: one row for each symbol and
    unbroken run of files with the same values.  ``files`` has ``file_day``,
    ``symbol`` (once a file) and the tracked columns."""
    # One row for each file.
    days = files.select("file_day").distinct()
    order = Window.orderBy("file_day")
    days = days.select("file_day", F.lead("file_day").over(order).alias("_next"), F.row_number().over(order).alias("_number"))
    values = F.struct(*TRACKED)
    own = Window.partitionBy("symbol").orderBy("_number")
    rows = files.join(F.broadcast(days), "file_day").withColumn("_values", values)
    goes_on = (F.lag("_number").over(own) == F.col("_number") - 1) & F.lag("_values").over(own).eqNullSafe(F.col("_values"))
    rows = rows.withColumn("_first", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = rows.withColumn("_run", F.sum("_first").over(own)).groupBy("symbol", *TRACKED, "_run")
    last = F.max_by("_next", "_number")
    return runs.agg(F.min("file_day").alias("valid_from"), last.alias("valid_to")).select(*HISTORY_COLUMNS)


def apply_listing(store: TableStore, listing: DataFrame, day: str, table: str = HISTORY_TABLE) -> DataFrame:
    """Add the listing file of ``day`` (``symbol``, once each, and the tracked
    columns) to the stored history and return it.

    Symbols with new values, and those that are gone, end on that day; new
    values begin on it.  Applying the last file again changes nothing."""
    at = F.lit(day).cast("date")
    new = listing.select("symbol", *TRACKED)
    begin = new.withColumns({"valid_from": at, "valid_to": F.lit(None).cast("date")})
    if not store.exists(table):
        return store.overwrite(table, begin.select(*HISTORY_COLUMNS))
    history = store.read(table)
    pairs = history.where("valid_to IS NULL").alias("h").join(new.alias("n"), F.col("h.symbol") == F.col("n.symbol"), "full")
    state = materialize(pairs.select(F.coalesce("h.symbol", "n.symbol").alias("symbol"), F.col("n.symbol").isNotNull().alias("_listed"), (F.col("h.symbol").isNotNull() & F.col("n.symbol").isNotNull() & _same("h", "n")).alias("_same")))
    if state.where("NOT _same").isEmpty():
        return history
    ended = state.where("NOT _same").select("symbol").withColumn("_ended", F.lit(True))
    closes = F.col("_ended") & F.col("valid_to").isNull()
    kept = history.join(ended, "symbol", "left").withColumn("valid_to", F.when(closes, at).otherwise(F.col("valid_to")))
    fresh = begin.join(state.where("_listed AND NOT _same"), "symbol", "left_semi")
    return store.overwrite(table, kept.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS)))
