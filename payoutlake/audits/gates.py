"""Data quality gates: stricter alternatives to the silver load, which silently casts unparseable values to null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.quality import any_of
from payoutlake.layers.bronze import REQUIRED_COLUMNS
from payoutlake.layers.silver import clean_and_cast, unparseable_field_conditions
from payoutlake.operators.joins import join_null_safe
from payoutlake.parallel import run_concurrently
from payoutlake.sources.table import Table


def quarantine_rows(landed: DataFrame, quarantine: Table, accepted: Table) -> None:
    """Write rows with unparseable values to `quarantine` unchanged, and the rest, cleaned and cast, to `accepted`."""
    is_invalid = any_of(unparseable_field_conditions().values())
    run_concurrently(
        landed.sparkSession,
        lambda: quarantine.overwrite(landed.filter(is_invalid)),
        lambda: accepted.overwrite(clean_and_cast(landed.filter(~is_invalid))),
    )


def find_unparseable_values(landed: DataFrame) -> DataFrame:
    """Return one row per unparseable date or number, with its raw value and the columns identifying the landed row."""
    parse_errors = [
        F.when(
            is_invalid,
            F.struct(
                F.lit(field).alias("column_name"), F.col(field).alias("raw_value")
            ),
        )
        for field, is_invalid in unparseable_field_conditions().items()
    ]
    return landed.select(
        F.inline(F.array_compact(F.array(*parse_errors))),
        "symbol",
        "date",
        "_batch_id",
        "_ingested_at",
    )


def validate_and_write_batches(
    landed: DataFrame, verdicts: Table, accepted: Table
) -> None:
    """Write each batch's validation result to `verdicts`, and the typed rows of valid batches to `accepted`."""
    verdicts.overwrite(batch_verdicts(landed))
    valid_batches = verdicts.read().filter("accepted").select("_batch_id")
    accepted.overwrite(
        clean_and_cast(
            join_null_safe(landed, valid_batches, ["_batch_id"], "left_semi")
        )
    )


def batch_verdicts(landed: DataFrame) -> DataFrame:
    """Count each batch's rows with unparseable values or null required columns. Any such row rejects the batch."""
    unparseable_count = F.count_if(any_of(unparseable_field_conditions().values()))
    incomplete_count = F.count_if(
        any_of(F.col(name).isNull() for name in REQUIRED_COLUMNS)
    )
    return landed.groupBy("_batch_id").agg(
        F.count("*").alias("row_count"),
        unparseable_count.alias("unreadable_rows"),
        incomplete_count.alias("null_rows"),
        (unparseable_count + incomplete_count == 0).alias("accepted"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
