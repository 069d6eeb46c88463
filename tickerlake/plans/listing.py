"""Loading the exchange listing file into the listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.delimited import read_delimited
from tickerlake.sources.store import TableStore

LISTING_TABLE = "default.ticker_listing"
QUARANTINE_TABLE = "default.ticker_listing_quarantine"


def load_listing(store: TableStore, uri: str, sep: str = ",", options: dict | None = None) -> DataFrame:
    """Read the headered listing file as declared text columns and overwrite
    the listing table with its distinct lines that have a symbol.

    Values are kept exactly as written (no trimming or case change; the
    text ``null`` stays text).  Lines without a symbol go to a quarantine
    table.  Loading the same file again gives the same table.
    """
    lines = read_delimited(store.spark, uri, sep=sep, options=options)
    store.overwrite(QUARANTINE_TABLE, lines.where(F.col("symbol").isNull()))
    return store.overwrite(LISTING_TABLE, lines.where(F.col("symbol").isNotNull()).distinct())
