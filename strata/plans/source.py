"""The raw retail tables of one landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.operators.conform import StarDimensions
from strata.sources.raw import read_table


@dataclass(frozen=True)
class RetailSource:
    """Raw tables read from ``folder`` (``<name>.parquet`` or ``<name>.csv``)
    with their declared schemas. Each accessor returns a fresh lazy DataFrame."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    def base_lines(self) -> DataFrame:
        """The base extract of the fact, correction files included."""
        return self.table("order_lines")

    def daily_lines(self) -> DataFrame:
        """Lines of the daily files that arrive after the base extract."""
        return self.table("order_line_batches")

    def dimensions(self) -> StarDimensions:
        return StarDimensions(
            customers=self.table("customer_accounts"),
            products=self.table("product_catalog"),
            locations=self.table("store_locations"),
        )
