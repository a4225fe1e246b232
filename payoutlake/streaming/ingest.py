"""Streaming ingestion from the message queue into the landing table, and from there into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.dates import utc_date
from payoutlake.functions.payloads import with_json_fields
from payoutlake.layers.bronze import build_bronze
from payoutlake.plans.repairs import merge_late_rows
from payoutlake.sources.inputs import RECORD_FIELDS
from payoutlake.sources.merge import stage_changes
from payoutlake.sources.scratch import materialise
from payoutlake.sources.table import StreamProgress, Table
from payoutlake.sources.warehouse import DEAD_LETTERS, LANDED_MESSAGES, Warehouse
from payoutlake.streaming.sinks import TableStream


def land_messages(messages: DataFrame, warehouse: Warehouse) -> TableStream:
    """Append each message once: to the landing table if its payload holds a record, else as is to the dead-letter table.

    Messages are deduplicated against both target tables, so redeliveries are detected however late they arrive.
    Duplicates share a publish date, so only the date partitions present in the micro-batch are read.
    """
    landing = warehouse.table(LANDED_MESSAGES)
    dead_letters = warehouse.table(DEAD_LETTERS)

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        dated_df = materialise(batch_df.distinct()).withColumn(
            "published_on", utc_date(F.col("published_at"))
        )
        parsed_df, partitions = stage_changes(
            landing, with_json_fields(dated_df, "payload", RECORD_FIELDS)
        )

        def append_new_messages(table: Table, df: DataFrame) -> None:
            table.append(
                (
                    df.join(table.read(partitions), "message_id", "left_anti")
                    if table.exists()
                    else df
                ),
                progress,
            )

        fields = [F.col("fields")[i] for i in range(len(RECORD_FIELDS))]
        is_valid = F.coalesce(*fields).isNotNull()
        records_df = parsed_df.filter(is_valid).select(
            "message_id",
            *(
                field.alias(name)
                for field, name in zip(fields, RECORD_FIELDS, strict=True)
            ),
            F.col("published_at").alias("_ingested_at"),
            F.col("headers.source").alias("_source"),
            F.col("headers.batch_id").alias("_batch_id"),
            "published_on",
        )
        append_new_messages(dead_letters, parsed_df.filter(~is_valid).drop("fields"))
        append_new_messages(landing, records_df)

    return TableStream(messages, landing, write_batch)


def append_to_bronze(landed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Append each landed row to bronze exactly once.

    The checkpoint tracks processed files, so no batch needs to be filtered out. It doesn't track files loaded by the
    scheduled refresh, so the two jobs must not share input files.
    """
    return TableStream(build_bronze(landed), warehouse.bronze, warehouse.bronze.append)


def upsert_into_silver(landed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Upsert landed rows into silver, keeping the same record per dividend as a full rebuild would."""
    silver = warehouse.silver
    return TableStream(
        landed,
        silver,
        lambda batch_df, progress: merge_late_rows(batch_df, silver, progress),
    )
