"""Access to the tables in a data directory, prepared for reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutlake.functions.parsing import normalise_symbol
from payoutlake.layers.silver import build_silver, payments
from payoutlake.sources.inputs import LANDING, NEXT_DELIVERY, read_input
from payoutlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.path, name)

    def landed(self) -> DataFrame:
        """Read the landing table."""
        return self.table(LANDING)

    def delivery(self) -> DataFrame:
        """Read the incremental rows to be appended to the landing table before the next run."""
        return self.table(NEXT_DELIVERY)

    def landed_with_delivery(self) -> DataFrame:
        """Return the union of the landing table and the next delivery."""
        return self.landed().unionByName(self.delivery())

    def silver(self) -> DataFrame:
        """Read the silver table if it exists in this directory, otherwise build it from the landing table."""
        silver_table = Warehouse(self.spark, self.path, read_only=True).silver
        return (
            silver_table.read()
            if silver_table.exists()
            else build_silver(self.landed())
        )

    def payments(self) -> DataFrame:
        """Return the complete, unflagged silver rows."""
        return payments(self.silver())

    def securities(self) -> DataFrame:
        """Read the securities table, which has one row per ticker."""
        return self.table("securities")

    def closes(self) -> DataFrame:
        """Return the positive closing prices, one per symbol and day."""
        return self.table("close_prices").filter("close_price > 0").distinct()

    def trades(self) -> DataFrame:
        """Return imported trades with a non-null symbol, normalised as in silver. Trades are not deduplicated."""
        trades_df = self.table("portfolio_trades").filter("symbol is not null")
        return trades_df.withColumn("symbol", normalise_symbol(F.col("symbol")))
