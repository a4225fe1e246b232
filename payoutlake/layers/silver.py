"""Silver layer: one typed, enriched and quality-flagged record per symbol and ex-date."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_date, utc_midnight
from payoutlake.functions.frequency import frequency_days
from payoutlake.functions.parsing import (
    is_unparseable,
    normalise_frequency,
    normalise_symbol,
    parse_amount,
    parse_date,
    ratio_to_pct,
)
from payoutlake.functions.quality import quality_flag
from payoutlake.operators.ranking import first_per_key

KEY_COLUMNS = ("symbol", "ex_date")

# Maps each lag column, measured in days, to its (start date, end date) columns.
LAGS = {
    "days_to_payment": ("ex_date", "payment_date"),
    "declaration_to_ex_lag": ("declaration_date", "ex_date"),
    "ex_to_record_lag": ("ex_date", "record_date"),
}

COLUMNS = (
    *KEY_COLUMNS,
    "record_date",
    "payment_date",
    "declaration_date",
    "ex_year",
    "dividend_adj",
    "dividend_raw",
    "yield_pct",
    "frequency",
    "frequency_days",
    *LAGS,
    "dq_flag",
    "_ingested_at",
    "_source",
    "_batch_id",
)

# Source-provided columns, excluding key, derived and lineage columns.
VALUE_COLUMNS = (
    "record_date",
    "payment_date",
    "declaration_date",
    "dividend_adj",
    "dividend_raw",
    "yield_pct",
    "frequency",
)

# Maps each raw date or numeric field to its (silver column name, parser).
PARSED_FIELDS = {
    "date": ("ex_date", parse_date),
    "recordDate": ("record_date", parse_date),
    "paymentDate": ("payment_date", parse_date),
    "declarationDate": ("declaration_date", parse_date),
    "adjDividend": ("dividend_adj", parse_amount),
    "dividend": ("dividend_raw", parse_amount),
    "yield": ("yield_pct", ratio_to_pct),
}

# Keep the latest record per key. The other columns are tie-breakers, so the result never depends on arrival order.
DEDUP_ORDER_COLUMNS = (
    "_ingested_at",
    "_batch_id",
    "dividend_adj",
    "dividend_raw",
    "yield_pct",
    "payment_date",
    "record_date",
    "declaration_date",
    "frequency",
    "_source",
)

# Sentinel value the feed sends for unknown dates.
PLACEHOLDER_DATE = date(1970, 1, 1)

# Default watermark for a table with no ingestion timestamps.
EARLIEST_WATERMARK = date(1900, 1, 1)


def clean_and_cast(landing_df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert the landing columns to their silver names and types.

    Unparseable dates and numbers become null or, if `strict`, fail the job with the field name and raw value.
    """
    return landing_df.select(*_typed_columns(strict))


def enrich(typed_df: DataFrame) -> DataFrame:
    """Add the year, expected payment interval, lags and quality flag, and return the columns in silver order."""
    return typed_df.select(*_silver_columns())


def build_silver(landing_df: DataFrame, strict: bool = False) -> DataFrame:
    """Build silver from the latest record per symbol and ex-date, flagged or not. Null is treated as a key value.

    Duplicates are reduced map-side before the shuffle, and derived columns are added after it. The result has at most
    one row per symbol and calendar day, however often it was fetched, which bounds the size of per-symbol windows.
    """
    return enrich(
        first_per_key(
            clean_and_cast(landing_df, strict), KEY_COLUMNS, dedup_sort_order()
        )
    )


@cache
def dedup_sort_order() -> tuple[Column, ...]:
    """Return the deduplication sort order, which ranks the record to keep first."""
    return tuple(F.desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS)


def unparseable_field_conditions() -> dict[str, Column]:
    """Map each raw date or numeric field to a condition that is true when `clean_and_cast` can't parse its text."""
    return {
        field: is_unparseable(F.col(field), parse(F.col(field)))
        for field, (_, parse) in PARSED_FIELDS.items()
    }


def high_watermark(df: DataFrame) -> Column:
    """Return the latest ingestion timestamp in `df` as a literal, so it can be used for scan pruning."""
    max_ingested_at = F.coalesce(
        F.max("_ingested_at"), utc_midnight(F.lit(EARLIEST_WATERMARK))
    )
    return F.timestamp_micros(F.lit(df.agg(F.unix_micros(max_ingested_at)).first()[0]))


def changed_since_watermark(bronze_df: DataFrame, watermark: Column) -> DataFrame:
    """Return the bronze rows ingested strictly after `watermark`, pruning earlier ingestion dates from the scan."""
    return bronze_df.filter(
        (F.col("_ingested_date") >= utc_date(watermark))
        & (F.col("_ingested_at") > watermark)
    )


def filter_unflagged(silver_df: DataFrame) -> DataFrame:
    """Return the rows that pass the data quality checks."""
    return silver_df.filter("not dq_flag")


def payments(silver_df: DataFrame) -> DataFrame:
    """Return unflagged rows with a non-null symbol, ex-date and amount. These amounts are always positive."""
    return filter_unflagged(silver_df).dropna(subset=[*KEY_COLUMNS, "dividend_adj"])


def filter_cash_payments(silver_df: DataFrame) -> DataFrame:
    """Return rows with a symbol, a non-placeholder ex-date and a positive amount, including flagged rows.

    All pre-split records are flagged, so `payments` can't be used to find the start of a history or gaps in it.
    """
    return silver_df.filter(
        F.col("symbol").isNotNull()
        & (F.col("ex_date") != PLACEHOLDER_DATE)
        & (F.col("dividend_adj") > 0)
    )


def filter_after_earliest_date(
    silver_df: DataFrame, reference_df: DataFrame, date_col: Column | str
) -> DataFrame:
    """Return the rows whose ex-date is after the earliest `date_col` in `reference_df`.

    Dividend histories start decades before prices or trades. The filter is applied before any shuffle of silver.
    """
    return silver_df.filter(
        F.col("ex_date") > reference_df.agg(F.min(date_col)).scalar()
    )


# Cached because nearly every job uses these expressions, and building them takes about a thousand JVM calls.
@cache
def _typed_columns(strict: bool) -> tuple[Column, ...]:
    def parse_field(field: str) -> Column:
        name, parse = PARSED_FIELDS[field]
        raw_value = F.col(field)
        value = parse(raw_value)
        if strict:
            parse_error = F.raise_error(
                F.concat(F.lit(f"unreadable {field}: "), raw_value)
            )
            value = F.when(is_unparseable(raw_value, value), parse_error).otherwise(
                value
            )
        return value.alias(name)

    return (
        normalise_symbol(F.col("symbol")).alias("symbol"),
        *map(parse_field, PARSED_FIELDS),
        normalise_frequency(F.col("frequency")).alias("frequency"),
        *map(F.col, ("_ingested_at", "_source", "_batch_id")),
    )


@cache
def _silver_columns() -> tuple[Column, ...]:
    derived = {
        "ex_year": F.year("ex_date"),
        "frequency_days": frequency_days(F.col("frequency")),
        **{name: F.datediff(end, start) for name, (start, end) in LAGS.items()},
        "dq_flag": quality_flag(),
    }
    return tuple(
        derived[name].alias(name) if name in derived else F.col(name)
        for name in COLUMNS
    )
