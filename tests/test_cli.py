"""End-to-end CLI tests covering the initial load, repairs and reports."""

import json
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payoutlake.cli import main
from payoutlake.reports import REPORTS
from payoutlake.sources.inputs import MESSAGES, SCHEMAS
from payoutlake.sources.warehouse import GOLD_TABLES, HOLDER_NOTICES, RESTATEMENT_ALERTS
from tests.rows import (
    at,
    row_multiset,
    list_data_files,
    make_dataframe,
    landed,
    record,
    make_payment_series,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_builds_repairs_and_exports_warehouse(spark, warehouse, tmp_path, odd_dir, run):
    initial_path = tmp_path / "first"
    late_path = tmp_path / "late"
    target_arg = f"--target {warehouse.root}"
    landed(
        spark,
        *make_payment_series([1, 2], start="2024-01-01"),
        record("BAD", _source="backup_api"),
    ).write.parquet(str(initial_path))
    landed(spark, record("LATE")).write.parquet(str(late_path))

    run(f"refresh --source {initial_path} {target_arg} --today 2024-05-01")
    assert (
        run(f"append-missing --source {late_path} {target_arg}") == "1 rows appended\n"
    )
    run(f"merge-late --source {late_path} {target_arg}")
    run(f"refresh-changed {target_arg}")
    assert "LATE" in run(f"sql 'select symbol from gold_dividend_growth' {target_arg}")
    assert "deleted" in run(f"retract backup_api {target_arg}")
    run(f"replay 2024 2024 {target_arg}")
    assert "|silver_dividends|2024           |4 " in run(
        f"status --partitions {target_arg}"
    )

    run(f"compact bronze_dividends {target_arg}")
    assert len(list_data_files(warehouse.bronze)) == 1
    assert "adjDividend" in run(f"publish from_the_command_line {target_arg}")

    run(f"export-pages --data {odd_dir} --today 2024-01-01 {target_arg}")
    export_dir = Path(
        run(f"export-pages --data {odd_dir} --today 2024-05-01 {target_arg}").strip()
    )
    pages = [
        json.loads(line)
        for part_file in export_dir.glob("*.json")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    next_payments = {page["symbol"]: page["next_payment_date"] for page in pages}
    assert len(pages) == 3 and next_payments == {
        "AAA": "2024-07-11",
        "BAD": None,
        "LATE": None,
    }


def test_refresh_reads_landing_table_from_catalog(spark, warehouse, run):
    landed(spark, record()).selectExpr("1 as extra", "*").createOrReplaceTempView(
        "landing"
    )
    run(f"refresh --source-table landing --target {warehouse.root} --layers bronze")
    assert row_multiset(warehouse.bronze.read().drop("_ingested_date")) == row_multiset(
        landed(spark, record())
    )


def test_failed_data_tests_fail_only_the_test_command(spark, warehouse, run):
    landed(spark, record(date=None)).createOrReplaceTempView("landing")
    run(
        f"refresh --source-table landing --target {warehouse.root} --layers bronze silver gold_yield_history"
    )
    assert [warehouse.table(name).exists() for name in GOLD_TABLES] == [
        True,
        False,
        False,
    ]
    with pytest.raises(SystemExit, match="nulls in date"):
        run(f"test --target {warehouse.root}")


def test_streamed_messages_load_into_silver_and_restatement_triggers_alert(
    spark, warehouse, tmp_path, run
):
    queue_path = tmp_path / "queue"
    restated_path = tmp_path / "later"
    target_arg = f"--target {warehouse.root}"
    payload = json.dumps({"symbol": "aaa", "date": "2024-03-01", "dividend": 0.2})
    make_dataframe(spark, SCHEMAS[MESSAGES], [(1, at(), None, payload)]).write.parquet(
        str(queue_path)
    )
    landed(spark, record(_ingested_at=at(days=1))).write.parquet(str(restated_path))

    run(f"stream messages --source {queue_path} {target_arg}")
    run(
        f"refresh --source {warehouse.root}/landed_messages {target_arg} --layers bronze silver"
    )
    run(f"stream restatements --source {restated_path} {target_arg}")
    assert list(
        row_multiset(warehouse.table(RESTATEMENT_ALERTS).read(), "symbol", "change_pct")
    ) == [("AAA", 25)]


def test_holder_notices_exclude_dividends_before_given_date(warehouse, odd_dir, run):
    input_args = f"--source {odd_dir}/raw_dividends_next.parquet --data {odd_dir}"
    run(f"stream holders {input_args} --today 2027-01-01 --target {warehouse.root}")
    assert set(row_multiset(warehouse.table(HOLDER_NOTICES).read(), "ex_year")) == {
        (2027,)
    }


def test_reports_are_listed_and_take_parameters(odd_dir, tmp_path, run):
    listing = run("reports")
    assert all(name in listing for name in REPORTS)
    run(
        f"report silver_as_known_at --data {odd_dir} --set days=2025-05-01,2025-08-01 --output {tmp_path}/out"
    )
    assert set(map(str, pq.read_table(tmp_path / "out")["known_at"])) == {
        "2025-05-01",
        "2025-08-01",
    }
    with pytest.raises(SystemExit, match="no parameter colour"):
        run(f"report audit_sample --data {odd_dir} --set colour=red")
