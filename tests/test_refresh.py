"""Tests for the scheduled refresh job and the repair operations across multiple runs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payoutlake.functions.dates import run_date
from payoutlake.layers.bronze import build_bronze
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.gold import build_dividend_growth
from payoutlake.layers.silver import COLUMNS, KEY_COLUMNS, build_silver
from payoutlake.plans import repairs
from payoutlake.plans.refresh import (
    load_bronze,
    load_gold,
    load_silver,
    refresh,
    with_load_timestamp,
)
from payoutlake.sources.catalog import build_data_dictionary, publish
from payoutlake.sources.folder import Folder
from payoutlake.sources.warehouse import (
    BRONZE,
    DIVIDEND_GROWTH,
    GOLD_LOADED_AT,
    GOLD_TABLES,
    PAYOUT_CALENDAR,
    SILVER,
    SILVER_LOADED_AT,
    Warehouse,
)
from tests.rows import (
    at,
    row_multiset,
    column,
    collect_dicts,
    list_data_files,
    landed,
    record,
    make_payment_series,
)

LATER_BATCH_METADATA = {"_ingested_at": at(days=1), "_batch_id": "b2"}
FIRST = [
    *make_payment_series([1, 2, 3]),
    record("BBB", "2023-05-01"),
    record("CCC"),
    record(None),
    record("DDD", None),
]
SECOND_DELIVERY = [
    record("CCC", amount=None, **LATER_BATCH_METADATA),
    record(None, amount="7", **LATER_BATCH_METADATA),
    record("NEW", "2025-01-01", **LATER_BATCH_METADATA),
    record("STRAGGLER", _ingested_at=at(days=1)),
    record("BACKDATED", _batch_id="b3"),
]


def snapshot_tables(warehouse, names=(BRONZE, SILVER, *GOLD_TABLES)):
    return {
        name: row_multiset(
            warehouse.table(name).read().drop(SILVER_LOADED_AT, GOLD_LOADED_AT)
        )
        for name in names
    }


def load_timestamps_by_symbol(table, timestamp_col):
    return {row["symbol"]: row[timestamp_col] for row in collect_dicts(table.read())}


@pytest.fixture(scope="module")
def after_two_runs(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(landed(spark, *FIRST), warehouse)
    refresh(landed(spark, *FIRST, *SECOND_DELIVERY), warehouse)
    return warehouse


def test_incremental_run_skips_loaded_batches_and_rows_not_past_watermark(
    after_two_runs,
):
    bronze_counts, silver_counts = (
        row_multiset(table.read(), "symbol")
        for table in (after_two_runs.bronze, after_two_runs.silver)
    )
    assert (
        bronze_counts["STRAGGLER",],
        bronze_counts["BACKDATED",],
        bronze_counts["CCC",],
    ) == (0, 1, 2)
    assert (
        silver_counts["BACKDATED",],
        silver_counts["NEW",],
        silver_counts["CCC",],
        silver_counts[None,],
    ) == (0, 1, 1, 2)


@pytest.mark.parametrize("name", [BRONZE, SILVER, *GOLD_TABLES])
def test_table_path_is_readable_as_plain_parquet(spark, after_two_runs, name):
    table = after_two_runs.table(name)
    assert row_multiset(
        spark.read.parquet(table.path), *table.read().columns
    ) == row_multiset(table.read())


def test_published_tables_reflect_later_runs_and_keep_descriptions(spark, warehouse):
    for rows in (FIRST, FIRST + SECOND_DELIVERY):
        refresh(landed(spark, *rows), warehouse, catalog_schema="lake")
        for name in (BRONZE, SILVER, *GOLD_TABLES):
            stored_df = warehouse.table(name).read()
            assert row_multiset(
                spark.sql(f"SELECT * FROM lake.{name}"), *stored_df.columns
            ) == row_multiset(stored_df)
    assert spark.catalog.getTable(f"lake.{BRONZE}").description
    entries = {
        (row.pop("table_name"), row.pop("column_name")): row
        for row in collect_dicts(build_data_dictionary(spark, "lake"))
    }
    assert len(entries) == 70 and all(
        row.pop("description") for row in entries.values()
    )
    assert {key for key in entries if entries[key]["is_partition"]} == {
        (BRONZE, "_ingested_date"),
        (SILVER, "ex_year"),
    }
    assert list(entries[SILVER, "symbol"].values()) == ["string", False, 9, 2, 5]
    assert list(entries[SILVER, SILVER_LOADED_AT].values()) == [
        "timestamp",
        False,
        9,
        0,
        None,
    ]


def test_publish_does_not_overwrite_unrelated_table_with_same_name(
    spark, after_two_runs
):
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable(f"taken.{BRONZE}")
    with pytest.raises(FileExistsError):
        publish(after_two_runs, "taken")
    assert spark.table(f"taken.{BRONZE}").count() == 3


def test_restating_one_symbol_rewrites_only_its_range_partition(spark, warehouse):
    tables = [warehouse.silver, warehouse.table(DIVIDEND_GROWTH)]
    load_silver(
        landed(
            spark,
            *(
                row
                for symbol in "AHOW"
                for row in make_payment_series([1] * 12, symbol)
            ),
        ),
        warehouse.silver,
    )
    load_gold(warehouse, tables=[DIVIDEND_GROWTH])
    file_snapshots = [list_data_files(table) for table in tables]
    merged = repairs.merge_late_rows(
        landed(spark, *make_payment_series([2] * 12, "H", **LATER_BATCH_METADATA)),
        warehouse.silver,
    )
    repairs.refresh_changed_symbols(warehouse, DIVIDEND_GROWTH, merged)
    for table, files_before in zip(tables, file_snapshots, strict=True):
        assert {file.parent.name for file in files_before ^ list_data_files(table)} == {
            "symbol_range=1"
        }
    assert row_multiset(tables[1].read().drop(GOLD_LOADED_AT)) == row_multiset(
        build_dividend_growth(warehouse.silver.read())
    )


def test_upsert_replaces_whole_row_and_timestamps_only_written_rows(after_two_runs):
    assert column(
        after_two_runs.silver.read().filter("symbol = 'CCC'"), "dividend_adj"
    ) == [None]
    loaded_at = load_timestamps_by_symbol(after_two_runs.silver, SILVER_LOADED_AT)
    assert loaded_at["AAA"] == loaded_at["BBB"] < loaded_at["CCC"] == loaded_at["NEW"]


def test_refresh_is_idempotent_and_returns_data_quality_results(spark, after_two_runs):
    before = snapshot_tables(after_two_runs)
    silver_before = row_multiset(after_two_runs.silver.read())
    results = refresh(landed(spark, *FIRST, *SECOND_DELIVERY), after_two_runs)
    assert (
        snapshot_tables(after_two_runs) == before
        and row_multiset(after_two_runs.silver.read()) == silver_before
    )
    assert {row.column_name: row.failures for row in results} == {
        "symbol": 2,
        "date": 1,
        "_ingested_at": 0,
    }


def test_refresh_interrupted_before_commit_can_be_retried(
    spark, warehouse, after_two_runs, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    refresh(landed(spark, *FIRST), warehouse, layers=["bronze", "silver"])
    source_df = landed(spark, *FIRST, *SECOND_DELIVERY)
    for layer, name in (("bronze", BRONZE), ("silver", SILVER)):
        before = snapshot_tables(warehouse, [name])
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "write_text", raise_interrupt)
            refresh(source_df, warehouse, layers=[layer])
        assert (
            list(Path(warehouse.table(name).state_path).rglob("part-*"))
            and snapshot_tables(warehouse, [name]) == before
        )
        refresh(source_df, Warehouse(spark, warehouse.root), layers=[layer])
    refresh(source_df, warehouse, layers=["gold"])
    assert snapshot_tables(warehouse) == snapshot_tables(after_two_runs)


def test_merging_in_ingestion_order_matches_full_build_for_non_null_keys(
    spark, odd_dir, warehouse
):
    bronze_df = build_bronze(
        Dataset(spark, odd_dir).landed().dropna(subset=["_ingested_at"])
    )
    for days in (-61, 30, 200):
        load_silver(
            bronze_df.filter(F.col("_ingested_at") < at(days=days)), warehouse.silver
        )
    merged_df = warehouse.silver.read().drop(SILVER_LOADED_AT)
    assert row_multiset(merged_df.dropna(subset=KEY_COLUMNS)) == row_multiset(
        build_silver(bronze_df).dropna(subset=KEY_COLUMNS)
    )


def test_gold_table_failure_is_raised_without_blocking_other_tables(spark, warehouse):
    warehouse.silver.overwrite(build_silver(landed(spark, *FIRST)).drop("yield_pct"))
    with pytest.raises(AnalysisException, match="yield_pct"):
        load_gold(warehouse)
    assert [warehouse.table(name).exists() for name in GOLD_TABLES] == [
        False,
        True,
        True,
    ]


def test_full_refresh_loads_rows_skipped_by_incremental_runs(spark, warehouse):
    source_df = landed(spark, *FIRST, *SECOND_DELIVERY)
    refresh(
        landed(spark, *FIRST, record("GONE", "1999-01-01")),
        warehouse,
        layers=["bronze", "silver"],
    )
    refresh(source_df, warehouse, layers=["bronze", "silver"], full_refresh=True)
    assert row_multiset(warehouse.bronze.read().drop("_ingested_date")) == row_multiset(
        source_df
    )
    assert snapshot_tables(warehouse, [SILVER])[SILVER] == row_multiset(
        build_silver(source_df)
    )
    assert not any(warehouse.table(name).exists() for name in GOLD_TABLES)


def test_excluded_source_is_loaded_to_bronze_only(spark, warehouse):
    source_df = landed(
        spark, record("A", _source="backup_api"), record("B", _source=None)
    )
    refresh(
        source_df,
        warehouse,
        layers=["bronze", "silver"],
        excluded_sources=["backup_api"],
    )
    assert warehouse.bronze.read().count() == 2 and column(
        warehouse.silver.read(), "symbol"
    ) == ["B"]


def test_refresh_rejects_unknown_layers(spark, warehouse):
    with pytest.raises(ValueError, match="platinum"):
        refresh(landed(spark), warehouse, layers=["platinum"])


@pytest.mark.usefixtures("as_if_large")
def test_gold_files_are_sorted_and_calendar_is_relative_to_run_date(spark, warehouse):
    start = str(run_date() - timedelta(days=400))
    rows = [
        row
        for symbol in "QWERTYUIOP"
        for row in make_payment_series([1] * 5, symbol, start)
    ]
    load_silver(landed(spark, *rows), warehouse.silver)
    load_gold(warehouse, tables=[PAYOUT_CALENDAR])
    entries = collect_dicts(
        warehouse.table(PAYOUT_CALENDAR).read().withColumn("file", F.input_file_name())
    )
    keys = [
        (entry["symbol"], entry["ex_date"])
        for entry in sorted(entries, key=lambda entry: entry["file"])
    ]
    assert keys == sorted(keys) and len({entry["file"] for entry in entries}) > 1
    assert {entry["days_until_payment"] for entry in entries} == {
        None,
        5 * 91 + 10 - 400,
    }


def test_merge_evolves_schema_of_untouched_partitions_without_backfilling(
    spark, warehouse
):
    old_schema_df = (
        build_silver(landed(spark, *FIRST))
        .drop("frequency_days")
        .withColumn("retired", F.lit(1))
    )
    warehouse.silver.overwrite(with_load_timestamp(old_schema_df, SILVER_LOADED_AT))
    load_bronze(landed(spark, *FIRST), warehouse.bronze)
    refresh(
        landed(spark, *FIRST, *SECOND_DELIVERY), warehouse, layers=["bronze", "silver"]
    )
    silver_df = warehouse.silver.read()
    assert silver_df.columns == [*COLUMNS, SILVER_LOADED_AT]
    assert column(
        silver_df.filter("frequency_days is not null"), "symbol", "symbol"
    ) == [None, "CCC", "NEW"]


def test_missing_rows_are_appended_once(spark, warehouse):
    load_bronze(landed(spark, *FIRST), warehouse.bronze)
    source_df = landed(spark, *FIRST, *SECOND_DELIVERY)
    assert [
        repairs.append_missing_rows(source_df, warehouse.bronze).count()
        for _ in range(2)
    ] == [len(SECOND_DELIVERY), 0]
    assert row_multiset(warehouse.bronze.read().drop("_ingested_date")) == row_multiset(
        source_df
    )


def test_merge_late_rows_matches_full_rebuild_in_any_order_and_is_idempotent(
    spark, warehouse
):
    for batch in (SECOND_DELIVERY[:2], FIRST, SECOND_DELIVERY[2:]):
        repairs.merge_late_rows(landed(spark, *batch), warehouse.silver)
    assert snapshot_tables(warehouse, [SILVER])[SILVER] == row_multiset(
        build_silver(landed(spark, *FIRST, *SECOND_DELIVERY))
    )
    before = row_multiset(warehouse.silver.read())
    repairs.merge_late_rows(landed(spark, *SECOND_DELIVERY), warehouse.silver)
    assert row_multiset(warehouse.silver.read()) == before


def test_replay_overwrites_only_requested_years_even_if_empty(spark, warehouse):
    load_silver(
        landed(spark, *(record(date=f"{year}-06-01") for year in (2022, 2023, 2024))),
        warehouse.silver,
    )
    bronze_df = landed(
        spark,
        *(
            record(date=date_str, amount="9")
            for date_str in ("2022-06-01", "2023-12-31", "2023-1-1")
        ),
    )
    repairs.replay_years(bronze_df, warehouse.silver, 2023, 2024)
    assert set(row_multiset(warehouse.silver.read(), "ex_year", "dividend_adj")) == {
        (2022, 0.25),
        (2023, 9),
    }


def test_retract_source_matches_rebuild_from_remaining_sources(spark, warehouse):
    valid_rows = [
        record("A"),
        record("B", _source=None),
        record(None, None),
        record("C", _ingested_at=at(days=2)),
    ]
    faulty_rows = [
        {**row, **LATER_BATCH_METADATA, "_source": "backup_api"}
        for row in [*valid_rows, record("D", "2001-01-01")]
    ]
    bronze_df = landed(spark, *valid_rows, *faulty_rows)
    load_silver(bronze_df, warehouse.silver)
    report_df = repairs.retract_source(bronze_df, warehouse.silver, "backup_api")
    assert column(report_df, "action", "symbol") == ["restored"] * 3 + ["deleted"]
    assert snapshot_tables(warehouse, [SILVER])[SILVER] == row_multiset(
        build_silver(landed(spark, *valid_rows))
    )
    assert not row_multiset(
        repairs.retract_source(bronze_df, warehouse.silver, "backup_api")
    )


def test_only_symbols_with_written_or_deleted_rows_are_recomputed(spark, warehouse):
    growth_table = warehouse.table(DIVIDEND_GROWTH)
    load_silver(
        landed(spark, *FIRST, record("DDD", _source="backup_api")), warehouse.silver
    )
    load_gold(warehouse, tables=[DIVIDEND_GROWTH])
    before = load_timestamps_by_symbol(growth_table, GOLD_LOADED_AT)
    restated = {**FIRST[0], **LATER_BATCH_METADATA, "adjDividend": "2", "dividend": "2"}
    flagged = record("CCC", amount="0", **LATER_BATCH_METADATA)
    duplicate = FIRST[3]
    repairs.merge_late_rows(
        landed(spark, restated, flagged, duplicate), warehouse.silver
    )
    repairs.retract_source(landed(spark, *FIRST), warehouse.silver, "backup_api")
    repairs.refresh_changed_symbols(warehouse, DIVIDEND_GROWTH)
    after = load_timestamps_by_symbol(growth_table, GOLD_LOADED_AT)
    assert {symbol for symbol in before if before[symbol] != after.get(symbol)} == {
        "AAA",
        "CCC",
        "DDD",
    }
    assert row_multiset(growth_table.read().drop(GOLD_LOADED_AT)) == row_multiset(
        build_dividend_growth(warehouse.silver.read())
    )
