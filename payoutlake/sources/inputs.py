"""Input table schemas and readers. Each table is a file or directory named NAME.parquet in the data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fields in a record from the data vendor's API. All are ingested as strings.
RECORD_FIELDS = (
    "symbol",
    "date",
    "recordDate",
    "paymentDate",
    "declarationDate",
    "adjDividend",
    "dividend",
    "yield",
    "frequency",
)

LANDING = "raw_dividends"
NEXT_DELIVERY = "raw_dividends_next"
LEGACY_LANDING = "raw_dividends_legacy"
MESSAGES = "feed_messages"

_PROVENANCE_SCHEMA = "_ingested_at timestamp, _source string, _batch_id string"
LANDING_SCHEMA = ", ".join(
    [*(f"{field} string" for field in RECORD_FIELDS), _PROVENANCE_SCHEMA]
)

SCHEMAS = {
    LANDING: LANDING_SCHEMA,
    NEXT_DELIVERY: LANDING_SCHEMA,
    LEGACY_LANDING: (
        "symbol string, date string, label string, recordDate string, paymentDate string, declarationDate string, "
        f"adjDividend string, dividend string, {_PROVENANCE_SCHEMA}"
    ),
    MESSAGES: (
        "message_id bigint, published_at timestamp, headers struct<source: string, batch_id: string>, payload string"
    ),
    "securities": (
        "symbol string, issuer_name string, sector string, exchange string, index_codes array<string>, "
        "listed_on date, delisted_on date"
    ),
    "close_prices": "symbol string, price_date date, close_price decimal(14,4)",
    "share_splits": "symbol string, split_date date, new_shares int, old_shares int",
    "ticker_changes": "old_symbol string, new_symbol string, changed_on date",
    "portfolio_trades": (
        "trade_id bigint, portfolio_id bigint, symbol string, trade_date date, shares decimal(14,4), "
        "trade_price decimal(14,4)"
    ),
    "market_holidays": "exchange string, holiday_date date",
}

# Keeps a backlog from becoming one huge micro-batch.
FILES_PER_BATCH = 10_000


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_landing(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union one or more paths using the twelve-column landing schema."""
    schema = StructType.fromDDL(LANDING_SCHEMA)
    # Each path may have a different partition layout, including partition columns outside the declared schema.
    return reduce(
        DataFrame.unionByName,
        (spark.read.schema(schema).parquet(path).to(schema) for path in paths),
    )


def read_landing_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table of any format and conform it to the twelve-column landing schema."""
    return spark.table(table_name).to(StructType.fromDDL(LANDING_SCHEMA))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str = LANDING_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
    return read_stream(
        spark, input_path(data_dir, "{" + table_name + "}"), SCHEMAS[table_name]
    )
