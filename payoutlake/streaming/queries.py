"""Queries that run each streaming job over all input in a data folder, using a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payoutlake.defaults import REPORT_DATE
from payoutlake.layers.dataset import Dataset
from payoutlake.sources.inputs import LANDING, MESSAGES, NEXT_DELIVERY, stream_input
from payoutlake.sources.scratch import materialise
from payoutlake.sources.warehouse import Warehouse
from payoutlake.streaming import ingest, monitors, notices
from payoutlake.streaming.sinks import TableStream


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing rows parsed from the valid queue messages."""
    return _run_and_read_table(
        ingest.land_messages(
            stream_input(spark, data_dir, MESSAGES), Warehouse.temporary(spark)
        )
    )


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, flagged and null-key row counts per source and hour."""
    return _run_and_read_table(
        monitors.count_by_hour(
            stream_input(spark, data_dir, LANDING), Warehouse.temporary(spark)
        )
    )


def stream_batch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion sessions of each batch, which reveal stalls and retries."""
    return _run_and_read_table(
        monitors.track_batch_sessions(
            stream_input(spark, data_dir, LANDING), Warehouse.temporary(spark)
        )
    )


def stream_source_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividends for which the primary and backup sources reported the same amount within 24 hours."""
    return _run_and_read_table(
        monitors.confirm_across_sources(
            stream_input(spark, data_dir, LANDING), Warehouse.temporary(spark)
        )
    )


def stream_next_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest payment and projected next payment."""
    return _run_and_read_table(
        notices.track_next_payments(
            stream_input(spark, data_dir, LANDING), Warehouse.temporary(spark)
        )
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the declared amounts restated in the next delivery."""
    delivery_df = stream_input(spark, data_dir, NEXT_DELIVERY)
    silver_df = materialise(
        Dataset(spark, data_dir).silver().select(*notices.SILVER_LOOKUP_COLUMNS)
    )
    return _run_and_read_table(
        notices.alert_on_restatements(
            delivery_df, Warehouse.temporary(spark), silver_df
        )
    )


def stream_holder_notices(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return portfolio notices for the dividends announced in the next delivery."""
    delivery_df = stream_input(spark, data_dir, NEXT_DELIVERY)
    trades_df = Dataset(spark, data_dir).trades()
    return _run_and_read_table(
        notices.notify_holders(
            delivery_df, Warehouse.temporary(spark), trades_df, today
        )
    )


def _run_and_read_table(stream: TableStream) -> DataFrame:
    """Process all available data and return the target table without its partition column."""
    stream.catch_up()
    df = stream.table.read()
    return df.drop(stream.table.partition_by) if stream.table.partition_by else df
