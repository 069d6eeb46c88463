"""Jobs that run the load and refresh stages over the project's tables.

Each job builds its tables in a fresh store under the session's shared work
root, starting from the tables in ``data_dir`` as the current state, and
returns the table it is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs.inputs import Tables
from tickerlake.operators.refine import bars_from_long, first_observed_dates
from tickerlake.operators.reshape import align_dates, melt_dates, pivot_bars
from tickerlake.operators.upsert import replace_histories, upsert
from tickerlake.plans import bronze, gold, silver
from tickerlake.schemas import BAR_COLUMNS, NEWER_FIELDS
from tickerlake.sources.series import write_series
from tickerlake.sources.store import TableStore, materialize


# The loads that finished daily refreshes have covered: ticker and load time.
FINISHED_TABLE = "gold.refreshed_loads"


def _store(spark: SparkSession, t: Tables, job: str, *tables: tuple[str, str]) -> TableStore:
    store = TableStore.fresh(spark, job, catalog=True)
    for name, source in tables:
        store.seed(name, t.path(source))
    return store


def run_bronze_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the watch list into both raw tables; returns the raw
    long rows."""
    t = Tables(spark, data_dir)
    store = TableStore.fresh(spark, "bronze_bootstrap", catalog=True)
    return bronze.bronze_bootstrap(store, t.listing(), t.payloads()).values


def run_bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next batch of 20 unattempted symbols into the raw tables; returns the
    raw long rows."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "bronze_incremental",
                   (bronze.VALUES_TABLE, "ticker_values"), (bronze.METADATA_TABLE, "ticker_metadata"))
    load, _ = bronze.bronze_incremental(store, t.listing(), t.payloads())
    return load.values


def run_incremental_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental loads until every listed symbol was tried; returns the
    final raw metadata."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "incremental_until_drained",
                   (bronze.VALUES_TABLE, "ticker_values"), (bronze.METADATA_TABLE, "ticker_metadata"))
    load, _ = bronze.incremental_until_drained(store, t.listing(), t.payloads())
    return load.metadata


def run_history_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched ticker's raw history replaced by its latest usable
    reply."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "history_replace", (bronze.VALUES_TABLE, "ticker_values"))
    new = replace_histories(store.read(bronze.VALUES_TABLE), bronze.latest_usable_histories(t.payloads()))
    return store.overwrite(bronze.VALUES_TABLE, new)


def run_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata of each fetched ticker's latest reply upserted by ticker."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "metadata_upsert", (bronze.METADATA_TABLE, "ticker_metadata"))
    payloads = t.payloads()
    source = bronze.metadata_from_latest(payloads, bronze.default_load_time(payloads))
    return store.overwrite(bronze.METADATA_TABLE, upsert(store.read(bronze.METADATA_TABLE), source, ["ticker"]))


def run_long_rows_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long rows spread into one typed bar per ticker and day."""
    return pivot_bars(Tables(spark, data_dir).values()).select(*BAR_COLUMNS)


def run_first_observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's earliest date with any raw value."""
    return first_observed_dates(Tables(spark, data_dir).values())


def run_leading_dates_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars after each ticker's first observed day."""
    return bars_from_long(Tables(spark, data_dir).values())


def run_batch_dates_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker and field given a row for every date of the batch (all
    raw rows as one batch)."""
    return align_dates(Tables(spark, data_dir).values())


def run_wide_dates_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix of a load, one column ``d_YYYY_MM_DD`` for each day,
    as raw long rows; empty cells stay as NULL values."""
    long = melt_dates(Tables(spark, data_dir).read("wide_values"), ["ticker", "value_type"])
    day = F.translate(F.substring("variable", 3, 10), "_", "-")
    return long.select("ticker", "value_type", day.alias("variable"), "value")


def run_silver_values_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from the raw long rows upserted into the bars table."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "silver_values_refresh", (silver.BARS_TABLE, "daily_bars"))
    return silver.refresh_bars(store, t.values())


def run_bars_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh of the bars table that takes up dividends and split
    coefficients, which the stored table lacks."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "bars_new_fields", (silver.BARS_TABLE, "daily_bars"))
    return silver.refresh_bars(store, t.values(), more=NEWER_FIELDS)


def run_silver_metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata enriched from the listing, upserted into the ticker
    dimension (created on this first run)."""
    t = Tables(spark, data_dir)
    store = TableStore.fresh(spark, "silver_metadata_refresh", catalog=True)
    return silver.refresh_dimension(store, t.metadata(), t.listing())


def run_gold_values_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table built from the bars (created on this first run)."""
    t = Tables(spark, data_dir)
    store = TableStore.fresh(spark, "gold_values_refresh", catalog=True)
    return gold.refresh_gold(store, t.bars(), t.listing(), t.metadata())


def run_changed_tickers_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bars from the raw rows, then rewrite the indicator rows of the
    tickers whose bars changed."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "changed_tickers_gold_refresh", (silver.BARS_TABLE, "daily_bars"))
    old_bars = store.read(silver.BARS_TABLE)
    gold.refresh_gold(store, old_bars, t.listing(), t.metadata())
    new_bars = silver.refresh_bars(store, t.values())
    return gold.refresh_gold_for_changed(store, old_bars, new_bars, t.listing(), t.metadata())


def run_gold_incremental_after_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw histories of the fetched tickers, then their bars and
    indicator rows; returns the indicator table."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "gold_after_load", (bronze.VALUES_TABLE, "ticker_values"), (silver.BARS_TABLE, "daily_bars"))
    gold.refresh_gold(store, t.bars(), t.listing(), t.metadata())
    new = materialize(bronze.latest_usable_histories(t.payloads()))
    store.upsert_touched(bronze.VALUES_TABLE, new.select("ticker").distinct(), lambda current: replace_histories(current, new))
    return gold.refresh_loaded(store, new, t.listing())


def run_rebuild_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tables built anew from the landed replies alone; returns the
    indicator table."""
    t = Tables(spark, data_dir)
    store = TableStore.fresh(spark, "rebuild_from_replies", catalog=True)
    load = bronze.rebuild_bronze(store, t.payloads())
    bars = silver.refresh_bars(store, load.values)
    silver.refresh_dimension(store, load.metadata, t.listing())
    return gold.refresh_gold(store, bars, t.listing(), load.metadata)


def run_daily_refresh_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled refresh: next raw batch, bars, ticker dimension and
    indicators, in order; returns the indicator table."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "daily_refresh",
                   (bronze.VALUES_TABLE, "ticker_values"), (bronze.METADATA_TABLE, "ticker_metadata"),
                   (silver.BARS_TABLE, "daily_bars"))
    return daily_refresh(store, t.listing(), t.payloads())


def daily_refresh(store: TableStore, listing: DataFrame, payloads: DataFrame, loaded_at=None, n: int = 20) -> DataFrame:
    """Run the stages in dependency order from one call.  Every stage
    derives its table from the tables before it, so a run stopped at any
    stage and started again with the same load time converges.

    The first run refreshes everything.  Later ones touch only the tickers
    loaded since the last run that finished, and write only their buckets.
    """
    load, _ = bronze.bronze_incremental(store, listing, payloads, loaded_at, n)
    silver.refresh_dimension(store, load.metadata, listing)
    if not store.exists(FINISHED_TABLE):
        out = gold.refresh_gold(store, silver.refresh_bars(store, load.values), listing, load.metadata)
    else:
        loaded = materialize(load.metadata.join(store.read(FINISHED_TABLE), ["ticker", "loaded_at"], "left_anti").select("ticker").distinct())
        touched = store.read(bronze.VALUES_TABLE, store.touched_buckets(bronze.VALUES_TABLE, loaded))
        out = gold.refresh_loaded(store, touched.join(loaded, "ticker", "left_semi"), listing)
    store.overwrite(FINISHED_TABLE, load.metadata.select("ticker", "loaded_at"))
    return out


def run_bars_raw_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing bars against the bars the raw rows now give, per ticker
    present in both."""
    t = Tables(spark, data_dir)
    from tickerlake.operators.refine import reconcile_bars

    return reconcile_bars(t.bars(), bars_from_long(t.values()), t.values())


def stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Show every ``layer.table`` under ``root`` in the session's catalog and
    count it there by name: ``table_name``, ``row_count`` and ``tickers``
    (NULL for a table without tickers)."""
    counts = spark.createDataFrame([], "table_name STRING, row_count LONG, tickers LONG")
    for name in TableStore(spark, root, catalog=True).open_catalog():
        table = spark.table(name)
        tickers = F.count_distinct("ticker") if "ticker" in table.columns else F.lit(None).cast("long")
        counts = counts.union(table.agg(F.lit(name), F.count("*"), tickers))
    return counts


def stored_versions(store: TableStore, name: str) -> DataFrame:
    """Each version of table ``name`` that can be read, with its
    ``row_count`` and distinct ``tickers``."""
    counts = store.spark.createDataFrame([], "version INT, row_count LONG, tickers LONG")
    for version in store.versions(name):
        counts = counts.union(store.read(name, version=version).agg(F.lit(version), F.count("*"), F.count_distinct("ticker")))
    return counts


def run_bucketed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator rows of all bars, from a table laid out for windows."""
    t, store = Tables(spark, data_dir), TableStore.fresh(spark, "bucketed_indicators")
    bars = write_series(t.bars(), f"bars_{store.root.rpartition('-')[2]}", f"{store.root}/bars")
    return gold.gold_values(bars, t.listing(), t.metadata())
