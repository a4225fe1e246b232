"""Streaming jobs that monitor the health of the feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.dates import time_bucket, utc_date
from payoutlake.layers.silver import KEY_COLUMNS, clean_and_cast, enrich
from payoutlake.operators.timeline import merge_intervals
from payoutlake.sources.merge import merge_into, upsert
from payoutlake.sources.table import StreamProgress
from payoutlake.sources.warehouse import (
    BATCH_SESSIONS,
    INGEST_WINDOWS,
    SOURCE_CONFIRMATIONS,
    Warehouse,
)
from payoutlake.streaming.sinks import TableStream

# Sessions are hash-partitioned by batch ID, so all sessions of a batch are in the same shard.
_SESSION_SHARDS = 16


def count_by_hour(landed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Count total, flagged and null-key rows per source and hour. Only changed windows are upserted."""
    table = warehouse.table(INGEST_WINDOWS)
    records_df = enrich(clean_and_cast(landed))
    hourly_df = records_df.groupBy(
        "_source", F.window("_ingested_at", "1 hour")["start"].alias("window_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("dq_flag").alias("flagged_rows"),
        F.count_if(F.col("symbol").isNull() | F.col("ex_date").isNull()).alias(
            "broken_key_rows"
        ),
        F.max("ex_date").alias("newest_ex_date"),
    )

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        updates_df = batch_df.withColumn(
            table.partition_by, F.trunc(utc_date(F.col("window_start")), "month")
        )
        upsert(
            table,
            updates_df,
            ["_source", "window_start"],
            nulls_match=True,
            progress=progress,
        )

    return TableStream(hourly_df, table, write_batch, "update")


def track_batch_sessions(
    landed: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=10)
) -> TableStream:
    """Sessionise each batch's writes, splitting on inactivity longer than `gap`. Multiple sessions indicate a retry.

    Rows in the same `gap`-sized time bucket always share a session, so they are pre-aggregated per bucket before the
    shuffle. Only buckets and existing sessions are merged, regardless of the number of rows in a batch.
    """
    table = warehouse.table(BATCH_SESSIONS)

    def merge_sessions(intervals_df: DataFrame) -> DataFrame:
        row_count = F.sum("row_count").alias("row_count")
        sessions_df = merge_intervals(
            intervals_df, ["_batch_id"], "session_start", "session_end", gap, row_count
        )
        return sessions_df.withColumn(
            table.partition_by, F.pmod(F.hash("_batch_id"), _SESSION_SHARDS)
        )

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        buckets_df = batch_df.groupBy(
            "_batch_id", time_bucket(F.col("_ingested_at"), int(gap.total_seconds()))
        ).agg(
            F.min("_ingested_at").alias("session_start"),
            F.max("_ingested_at").alias("session_end"),
            F.count("*").alias("row_count"),
        )
        merge_into(
            table,
            merge_sessions(buckets_df),
            lambda existing_df, new_df: merge_sessions(existing_df.unionByName(new_df)),
            progress,
        )

    return TableStream(
        landed.select("_batch_id", "_ingested_at").dropna(), table, write_batch
    )


def confirm_across_sources(
    landed: DataFrame,
    warehouse: Warehouse,
    sources: tuple[str, str] = ("primary_api", "backup_api"),
    within: timedelta = timedelta(hours=24),
) -> TableStream:
    """Track the earliest time by which both `sources` had reported the same dividend amount at most `within` apart.

    A stream-stream join would produce every pair of redeliveries, so reports are grouped into `within`-sized time
    buckets instead. A bucket's earliest match pairs the first source's first or last report in it with the second
    source's last report in the previous bucket, or its first in the same or next bucket. State is therefore limited to
    five timestamps per bucket. Only the second source is replicated to adjacent buckets, so list the higher-volume
    source first.
    """
    table = warehouse.table(SOURCE_CONFIRMATIONS)
    dividend_keys = [*KEY_COLUMNS, "dividend_raw"]
    ingested_at = F.col("_ingested_at")
    source = F.col("_source")
    bucket_offset = F.col("ahead")
    reports_df = clean_and_cast(landed.filter(source.isin(*sources))).dropna(
        subset=[*dividend_keys, "_ingested_at"]
    )
    # Few reports share a bucket, so partial aggregation in the scan tasks would buffer nearly every input row. Salting
    # with the partition ID spreads the duplicates of a hot key across tasks until they are aggregated.
    salted_df = reports_df.select(*dividend_keys, ingested_at, source).repartition(
        *dividend_keys, F.spark_partition_id()
    )
    replicated_df = salted_df.withColumn(
        "ahead",
        F.explode(
            F.when(source == sources[1], F.lit([-1, 0, 1])).otherwise(F.lit([0]))
        ),
    )
    bucket = (
        time_bucket(ingested_at, int(within.total_seconds())) + bucket_offset
    ).alias("slot")

    def get_match_time(reported_at: Column, confirmed_at: Column) -> Column:
        delay = F.unix_micros(confirmed_at) - F.unix_micros(reported_at)
        return F.when(
            delay.between(0, within // timedelta(microseconds=1)), confirmed_at
        )

    primary_ts = F.when((source == sources[0]) & (bucket_offset == 0), ingested_at)
    prev_bucket_ts, same_bucket_ts, next_bucket_ts = (
        F.when((source == sources[1]) & (bucket_offset == offset), ingested_at)
        for offset in (1, 0, -1)
    )
    earliest_match = F.least(
        get_match_time(F.max(prev_bucket_ts), F.min(primary_ts)),
        get_match_time(F.min(same_bucket_ts), F.min(primary_ts)),
        get_match_time(F.min(primary_ts), F.min(same_bucket_ts)),
        get_match_time(F.max(primary_ts), F.min(next_bucket_ts)),
    )
    matches_df = (
        replicated_df.groupBy(*dividend_keys, bucket)
        .agg(earliest_match.alias("confirmed_at"))
        .filter("confirmed_at is not null")
    )

    def get_earliest_matches(df: DataFrame) -> DataFrame:
        confirmed_df = df.groupBy(*dividend_keys).agg(
            F.min("confirmed_at").alias("confirmed_at")
        )
        return confirmed_df.withColumn(table.partition_by, F.year("ex_date"))

    def write_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        merge_into(
            table,
            get_earliest_matches(batch_df),
            lambda existing_df, new_df: get_earliest_matches(
                existing_df.unionByName(new_df)
            ),
            progress,
        )

    return TableStream(matches_df, table, write_batch, "update")
