"""Bronze layer: raw, unmodified landing rows, retained so that all downstream processing can be replayed."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_date
from payoutlake.operators.joins import join_null_safe
from payoutlake.sources.scratch import materialise_with_metrics

log = logging.getLogger(__name__)

# Logical primary key of a landing row. Not enforced.
DECLARED_KEY = ("symbol", "date", "_batch_id")

# Columns expected to be non-null. Not enforced.
REQUIRED_COLUMNS = ("symbol", "date", "_ingested_at")


def build_bronze(landing_df: DataFrame) -> DataFrame:
    """Add the UTC ingestion date after `_ingested_at`, leaving the landing columns unchanged."""
    columns = landing_df.columns
    index = columns.index("_ingested_at") + 1
    return landing_df.select(
        *columns[:index],
        utc_date(F.col("_ingested_at")).alias("_ingested_date"),
        *columns[index:]
    )


def filter_new_batches(landing_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the landing rows whose batch ID is not yet in `bronze_df`.

    Nulls follow SQL NOT IN semantics: a row with a null batch ID is new only if bronze is empty, and once bronze
    contains a null batch ID, no rows are returned. `find_missing_rows` has neither limitation.
    """
    batch_id = F.col("_batch_id")
    is_known = F.col("is_known")
    combined_df = landing_df.select(batch_id, F.lit(False).alias("is_known")).union(
        bronze_df.select(batch_id, F.lit(True))
    )
    batches_df, metrics = materialise_with_metrics(
        combined_df.groupBy(batch_id).agg(F.bool_or(is_known).alias("is_known")),
        known=F.count_if(is_known),
        unnamed=F.count_if(is_known & batch_id.isNull()),
        least=F.min(F.when(~is_known, batch_id)),
        greatest=F.max(F.when(~is_known, batch_id)),
    )
    if not metrics["known"]:
        return landing_df
    if metrics["unnamed"]:
        log.warning(
            "bronze holds rows without a batch id, so no batch counts as new; append the missing rows instead"
        )
        return landing_df.limit(0)
    in_range_df = landing_df.filter(
        batch_id.between(metrics["least"], metrics["greatest"])
    )
    return join_null_safe(
        in_range_df, batches_df.filter(~is_known), ["_batch_id"], "left_semi"
    )


def find_missing_rows(landing_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the landing rows whose declared key is not in `bronze_df`, using a null-safe anti join on the raw text."""
    existing_keys_df = (
        filter_matching_batches(bronze_df, landing_df).select(*DECLARED_KEY).distinct()
    )
    return join_null_safe(landing_df, existing_keys_df, DECLARED_KEY, "left_anti")


def filter_matching_batches(
    history_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return the rows of `history_df` whose batch ID, including null, appears in `reference_df`.

    Batch IDs tend to increase over time, so pushing down their range lets the scan skip most of a long history.
    """
    batch_id = F.col("_batch_id")
    batches_df, metrics = materialise_with_metrics(
        get_batch_ids(reference_df),
        least=F.min(batch_id),
        greatest=F.max(batch_id),
        has_null=F.bool_or(batch_id.isNull()),
    )
    in_range = batch_id.between(metrics["least"], metrics["greatest"]) | (
        batch_id.isNull() & F.lit(bool(metrics["has_null"]))
    )
    return join_null_safe(
        history_df.filter(in_range), batches_df, ["_batch_id"], "left_semi"
    )


def exclude_sources(bronze_df: DataFrame, sources: Collection[str]) -> DataFrame:
    """Filter out rows from `sources`, keeping rows with a null source."""
    return (
        bronze_df.filter(F.col("_source").isNull() | ~F.col("_source").isin(*sources))
        if sources
        else bronze_df
    )


def get_batch_ids(df: DataFrame) -> DataFrame:
    """Return the distinct batch IDs in `df`, including null."""
    return df.select("_batch_id").distinct()
