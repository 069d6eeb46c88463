"""Tables laid out for per-ticker windows: bucketed and sorted by Spark.

Each bucket holds whole tickers in order of their days, and the catalog knows
it.  Moving averages, returns and other windows over a ticker then run where
the rows are: such a table is shuffled once, when it is written, and not again
by each job that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.sources.store import TICKER_BUCKETS

SERIES_SCHEMA = "stored_series"


def write_series(rows: DataFrame, name: str, path: str, buckets: int = TICKER_BUCKETS, key: str = "ticker", order: str = "stock_date") -> DataFrame:
    """Write ``rows`` to ``path`` as the catalog's table ``name`` and return it.

    Choose ``buckets`` so that a bucket fits a task: a few for each core at
    least, thousands at 100 TB."""
    spark = rows.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{SERIES_SCHEMA}`")
    table = f"`{SERIES_SCHEMA}`.`{name}`"
    placed = rows.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key, order)
    placed.option("path", path).saveAsTable(table)
    return spark.table(table)
