"""Names and storage layouts of the warehouse tables."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from payoutlake.sources.folder import Folder
from payoutlake.sources.scratch import create_scratch_folder
from payoutlake.sources.table import Table

BRONZE = "bronze_dividends"
SILVER = "silver_dividends"
YIELD_HISTORY = "gold_yield_history"
DIVIDEND_GROWTH = "gold_dividend_growth"
PAYOUT_CALENDAR = "gold_payout_calendar"
GOLD_TABLES = (YIELD_HISTORY, DIVIDEND_GROWTH, PAYOUT_CALENDAR)

SYMBOL_PAGES = "symbol_pages"

# Tables maintained by the streaming jobs.
LANDED_MESSAGES = "landed_messages"
DEAD_LETTERS = "dead_letters"
INGEST_WINDOWS = "ingest_windows"
BATCH_SESSIONS = "batch_sessions"
SOURCE_CONFIRMATIONS = "source_confirmations"
RESTATEMENT_ALERTS = "restatement_alerts"
ANNOUNCEMENTS = "announcements"
HOLDER_NOTICES = "holder_notices"
NEXT_PAYMENTS = "next_payments"

_SYMBOL_SORTED_LAYOUT = {
    "sort_by": ("symbol", "ex_date"),
    "rebalance": False,
    "is_derived": True,
}

# Per-table storage options. The default is unpartitioned Parquet.
LAYOUTS = {
    BRONZE: {"partition_by": "_ingested_date"},
    SILVER: {"partition_by": "ex_year"},
    **dict.fromkeys(GOLD_TABLES, _SYMBOL_SORTED_LAYOUT),
    SYMBOL_PAGES: {"file_format": "json", "is_derived": True},
    LANDED_MESSAGES: {"partition_by": "published_on"},
    DEAD_LETTERS: {"partition_by": "published_on"},
    ANNOUNCEMENTS: {"partition_by": "ex_year"},
    INGEST_WINDOWS: {"partition_by": "month"},
    BATCH_SESSIONS: {"partition_by": "shard"},
    SOURCE_CONFIRMATIONS: {"partition_by": "ex_year"},
    RESTATEMENT_ALERTS: {"partition_by": "ex_year"},
    HOLDER_NOTICES: {"partition_by": "ex_year", "rebalance": False},
}

# Tables also partitioned by symbol range, so that an update only rewrites the ranges of the affected symbols.
SYMBOL_PARTITIONED_TABLES = (SILVER, *GOLD_TABLES, NEXT_PAYMENTS)

# Session config for the number of symbol ranges in a new warehouse. Aim for about 1 GB per range per year.
SYMBOL_RANGES_CONF = "spark.payoutlake.symbolRanges"
DEFAULT_SYMBOL_RANGES = 4

# Audit columns recording when a row was written.
SILVER_LOADED_AT = "_silver_loaded_at"
GOLD_LOADED_AT = "_gold_loaded_at"


@dataclass(frozen=True)
class Warehouse:
    """The tables and all their state, stored under `root`. Use `read_only` to read concurrently with a running job."""

    spark: SparkSession
    root: str
    read_only: bool = field(default=False, kw_only=True)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, scoped to the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def bronze(self) -> Table:
        """The history of landed records, partitioned by ingestion date."""
        return self.table(BRONZE)

    @property
    def silver(self) -> Table:
        """The deduplicated dividend records, partitioned by ex-date year."""
        return self.table(SILVER)

    def table(self, name: str) -> Table:
        """Return the table `name`, which need not exist yet."""
        layout = {
            "symbol_ranges": (
                self._symbol_ranges if name in SYMBOL_PARTITIONED_TABLES else 0
            ),
            **LAYOUTS.get(name, {}),
        }
        return Table(
            self.spark, f"{self.root}/{name}", read_only=self.read_only, **layout
        )

    def create_views(self) -> None:
        """Register the current contents of each table as a temporary view of the same name."""
        for name in Folder(self.spark, self.root).names():
            if (table := self.table(name)).exists():
                table.read().createOrReplaceTempView(name)

    @cached_property
    def _symbol_ranges(self) -> int:
        """The number of symbol ranges, persisted on first use so that a config change can't alter the partitioning."""
        folder = Folder(self.spark, self.root)
        if not (num_ranges := folder.read_text("_symbol_ranges")):
            num_ranges = self.spark.conf.get(
                SYMBOL_RANGES_CONF, str(DEFAULT_SYMBOL_RANGES)
            )
            if not self.read_only:
                folder.write_text("_symbol_ranges", num_ranges)
        return int(num_ranges)
