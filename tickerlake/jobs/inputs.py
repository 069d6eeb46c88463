"""Access to the project's tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources.tables import read_table, table_path


class Tables:
    """The project's tables stored as Parquet in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def listing(self) -> DataFrame:
        return self.read("ticker_listing")

    def payloads(self) -> DataFrame:
        return self.read("price_payloads")

    def values(self) -> DataFrame:
        return self.read("ticker_values")

    def metadata(self) -> DataFrame:
        return self.read("ticker_metadata")

    def bars(self) -> DataFrame:
        return self.read("daily_bars")

    def splits(self) -> DataFrame:
        return self.read("stock_splits")
