"""Tests for streaming jobs under restarts, replays and out-of-order data."""

import json
import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from payoutlake.defaults import REPORT_DATE
from payoutlake.layers.dataset import Dataset
from payoutlake.sources import warehouse as tables
from payoutlake.sources.inputs import (
    LANDING,
    MESSAGES,
    NEXT_DELIVERY,
    RECORD_FIELDS,
    SCHEMAS,
    read_stream,
)
from payoutlake.sources.scratch import materialise
from payoutlake.sources.table import Table
from payoutlake.sqltext import statement
from payoutlake.streaming import ingest, monitors, notices, queries
from tests.compare import run_sql
from tests.rows import (
    make_arrow_table,
    at,
    row_multiset,
    day,
    collect_dicts,
    list_data_files,
    landed,
    record,
    make_payment_series,
)


def alert_on_restatements(rows, warehouse, data):
    return notices.alert_on_restatements(rows, warehouse, materialise(data.silver()))


def notify_holders(rows, warehouse, data):
    return notices.notify_holders(rows, warehouse, data.trades(), REPORT_DATE)


# Maps each target table to its streaming job, input source and SQL statement for the expected result.
JOBS = {
    tables.BRONZE: (ingest.append_to_bronze, LANDING, "bronze_initial_load"),
    tables.SILVER: (ingest.upsert_into_silver, LANDING, "silver_full_refresh"),
    tables.INGEST_WINDOWS: (monitors.count_by_hour, LANDING, "stream_ingest_windows"),
    tables.BATCH_SESSIONS: (
        monitors.track_batch_sessions,
        LANDING,
        "stream_batch_sessions",
    ),
    tables.SOURCE_CONFIRMATIONS: (
        monitors.confirm_across_sources,
        LANDING,
        "stream_source_confirmations",
    ),
    tables.NEXT_PAYMENTS: (notices.track_next_payments, LANDING, "stream_next_payment"),
    tables.RESTATEMENT_ALERTS: (
        alert_on_restatements,
        NEXT_DELIVERY,
        "stream_restatement_alerts",
    ),
    tables.HOLDER_NOTICES: (notify_holders, NEXT_DELIVERY, "stream_holder_notices"),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, warehouse, inbox):
    """Return a helper that writes rows to a new input file and restarts the job to process it."""

    def write_and_process(job, rows, schema=SCHEMAS[LANDING]):
        pq.write_table(
            make_arrow_table(schema, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job(read_stream(spark, str(inbox), schema), warehouse).catch_up()

    return write_and_process


def inject_failure_after_write(patch, table):
    """Simulate a crash after the micro-batch is written to the table but before Spark commits it."""
    original_write = Table._write

    def write_then_fail(self, *args):
        original_write(self, *args)
        if self.path == table.path:
            raise RuntimeError("stopped")

    patch.setattr(Table, "_write", write_then_fail)


def test_each_message_is_landed_or_dead_lettered_exactly_once(
    warehouse, deliver, monkeypatch
):
    # All payloads, including the invalid ones, are synthetic.
    headers = {"source": "primary_api", "batch_id": "b1"}
    payload = '{"symbol": " aaa", "dividend": 0.2400, "x": 1}'
    valid_messages = [(1, at(), headers, payload), (9, at(days=-30), None, payload)]
    invalid_payloads = [
        None,
        "",
        payload[:20],
        "[]",
        '{"symbol": null}',
        '{"error": "limit reached"}',
    ]
    invalid_messages = [
        (message_id, at(), None, text)
        for message_id, text in enumerate(invalid_payloads, 2)
    ]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after_write(patch, warehouse.table(tables.DEAD_LETTERS))
        deliver(
            ingest.land_messages,
            [
                valid_messages[0],
                valid_messages[0],
                *invalid_messages[:4],
                invalid_messages[0],
            ],
            SCHEMAS[MESSAGES],
        )
    deliver(ingest.land_messages, valid_messages + invalid_messages, SCHEMAS[MESSAGES])

    landing_df = warehouse.table(tables.LANDED_MESSAGES).read()
    assert row_multiset(
        landing_df,
        "message_id",
        "symbol",
        "date",
        "dividend",
        "_ingested_at",
        "_source",
        "_batch_id",
    ) == {
        (1, " aaa", None, "0.2400", at(), "primary_api", "b1"): 1,
        (9, " aaa", None, "0.2400", at(days=-30), None, None): 1,
    }
    assert row_multiset(
        warehouse.table(tables.DEAD_LETTERS).read().drop("published_on")
    ) == Counter(invalid_messages)


def test_landed_sample_messages_match_payload_fields(spark, small_dir):
    rows_by_id = {
        row["message_id"]: row
        for row in collect_dicts(queries.stream_land_messages(spark, small_dir))
    }
    for message in run_sql(
        "SELECT DISTINCT * FROM feed_messages WHERE json_valid(payload)", small_dir
    ).to_pylist():
        payload = json.loads(message["payload"])
        if isinstance(payload, dict) and any(
            payload.get(field) is not None for field in RECORD_FIELDS
        ):
            row = rows_by_id.pop(message["message_id"])
            for field in RECORD_FIELDS:
                if isinstance(payload.get(field), str | None):
                    assert row[field] == payload.get(field)
                else:
                    assert re.search(
                        rf'"{field}": ?{re.escape(row[field])}[,}}]', message["payload"]
                    )
    assert not rows_by_id


def test_running_stream_picks_up_new_files(spark, warehouse, inbox):
    query = ingest.append_to_bronze(
        read_stream(spark, str(inbox)), warehouse
    ).keep_running("100 milliseconds")
    try:
        for expected_count in (1, 2):
            landed(spark, record()).write.parquet(str(inbox), mode="append")
            query.processAllAvailable()
            assert warehouse.bronze.read().count() == expected_count
    finally:
        query.stop()


def test_late_row_merges_two_sessions(warehouse, deliver):
    def read_sessions():
        return set(
            row_multiset(
                warehouse.table(tables.BATCH_SESSIONS).read(),
                "session_start",
                "session_end",
                "row_count",
            )
        )

    deliver(
        monitors.track_batch_sessions, [record(), record(_ingested_at=at(minutes=20))]
    )
    assert len(read_sessions()) == 2
    deliver(monitors.track_batch_sessions, [record(_ingested_at=at(minutes=10))])
    assert read_sessions() == {(at(), at(minutes=20), 3)}


def test_correction_falls_back_to_previous_payment_or_deletes_symbol_row(
    warehouse, deliver
):
    rows = (
        make_payment_series([1, 2], "AAA", "2024-01-01")
        + make_payment_series([3], "BBB")
        + make_payment_series([4], "CCC", "2024-01-01")
    )
    deliver(notices.track_next_payments, rows)
    later_ingest = {"_ingested_at": at(days=1)}
    deliver(
        notices.track_next_payments,
        [
            {**rows[1], **later_ingest, "yield": "0"},
            {**rows[2], **later_ingest, "paymentDate": ""},
        ],
    )
    next_payments = row_multiset(
        warehouse.table(tables.NEXT_PAYMENTS).read(),
        "symbol",
        "expected_amount",
        "next_ex_date",
    )
    assert next_payments == Counter(
        [("AAA", 1, day("2024-04-01")), ("CCC", 4, day("2024-04-01"))]
    )


def test_micro_batch_rewrites_only_affected_next_payments_partition(warehouse, deliver):
    deliver(
        notices.track_next_payments,
        [row for symbol in "AHOW" for row in make_payment_series([1, 2], symbol)],
    )
    files_before = list_data_files(warehouse.table(tables.NEXT_PAYMENTS))
    deliver(notices.track_next_payments, make_payment_series([1, 2, 3], "H"))
    assert {
        file.parent.name
        for file in files_before
        ^ list_data_files(warehouse.table(tables.NEXT_PAYMENTS))
    } == {"symbol_range=1"}
