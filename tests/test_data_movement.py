"""Tests for shuffle volume, sorts and aggregation size in warehouse jobs. All symbols and amounts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payoutlake.audits.deliveries import find_key_violations
from payoutlake.audits.history import detect_drift
from payoutlake.layers.silver import KEY_COLUMNS, build_silver
from payoutlake.plans.refresh import load_bronze, load_gold, load_silver, refresh
from payoutlake.plans.repairs import merge_late_rows, refresh_changed_symbols
from payoutlake.session import session_settings
from payoutlake.sources.catalog import build_data_dictionary
from payoutlake.sources.merge import upsert
from payoutlake.sources.table import Table
from payoutlake.sources.warehouse import DIVIDEND_GROWTH
from payoutlake.streaming.monitors import confirm_across_sources
from tests.rows import at, row_multiset, list_data_files, landed, record, make_silver_df

pytestmark = pytest.mark.usefixtures("as_if_large")

HISTORY = [record(f"S{i}") for i in range(200)]
RESTATED = record("S7", amount="9", _ingested_at=at(days=1), _batch_id="b2")


def steps(df):
    """Execute `df` and return the name, description and metrics of each node in its physical plan."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node.nodeName(), node.simpleString(100), node.metrics()
            for child_index in range(node.children().size()):
                yield from walk(node.children().apply(child_index))

    df = df.select("*")
    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_shuffled_records(plan_nodes):
    return sum(
        metrics.apply("shuffleRecordsWritten").value()
        for name, _, metrics in plan_nodes
        if name == "Exchange"
    )


@pytest.fixture
def writes(monkeypatch):
    """Return a function that runs a job and captures the physical plan nodes for each table write."""

    def capture_write_plans(job, *args):
        original_write, plans = Table._write, []

        def write_spy(table, df, *write_args):
            plans.append(steps(df))
            original_write(table, df, *write_args)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_spy)
            job(*args)
        return plans

    return capture_write_plans


def test_upsert_prefilters_target_rows_before_join(spark, warehouse, writes):
    warehouse.silver.overwrite(build_silver(landed(spark, *HISTORY)))
    (plan_nodes,) = writes(
        upsert, warehouse.silver, build_silver(landed(spark, RESTATED)), KEY_COLUMNS
    )
    assert count_shuffled_records(plan_nodes) < 10
    assert row_multiset(warehouse.silver.read(), "dividend_adj") == {
        (0.25,): 199,
        (9,): 1,
    }


def test_upsert_is_correct_with_saturated_bloom_filter(spark, warehouse, monkeypatch):
    monkeypatch.setattr("payoutlake.operators.joins._SIEVE_WORDS", 1)
    warehouse.silver.overwrite(build_silver(landed(spark, *HISTORY, record(None))))
    updates = [
        record(symbol, amount="9")
        for symbol in [None, *(f"S{i}" for i in range(150, 400))]
    ]
    upsert(warehouse.silver, build_silver(landed(spark, *updates)), KEY_COLUMNS)
    row_counts = row_multiset(
        warehouse.silver.read().select(
            F.isnull("symbol").alias("unnamed"), "dividend_adj"
        )
    )
    assert row_counts == Counter(
        {(False, 0.25): 150, (False, 9): 250, (True, 0.25): 1, (True, 9): 1}
    )


def test_data_dictionary_avoids_expand_and_lists_columns_of_empty_tables(
    spark, warehouse, capsys
):
    refresh(landed(spark), warehouse, catalog_schema="vacant")
    dictionary_df = build_data_dictionary(spark, "vacant")
    dictionary_df.explain()
    assert "Expand" not in capsys.readouterr().out
    assert row_multiset(dictionary_df, "row_count", "null_count", "distinct_count") == {
        (0, 0, 0): 66,
        (0, 0, None): 4,
    }


def test_merge_late_rows_prefilters_target_rows_before_deduplication(
    spark, warehouse, writes
):
    merge_late_rows(landed(spark, *HISTORY), warehouse.silver)
    late_df = landed(
        spark,
        RESTATED,
        RESTATED,
        record("S7", amount="3"),
        *[record(None, amount="5")] * 2,
    )
    (plan_nodes,) = writes(merge_late_rows, late_df, warehouse.silver)
    assert count_shuffled_records(plan_nodes) < 20
    assert row_multiset(warehouse.silver.read(), "dividend_adj") == {
        (0.25,): 199,
        (9,): 1,
        (5,): 1,
    }


def test_gold_table_windows_share_one_sort(spark, warehouse, writes):
    load_silver(landed(spark, *HISTORY), warehouse.silver)
    node_names_per_write = [
        {name for name, _, _ in plan_nodes}
        for plan_nodes in writes(load_gold, warehouse)
    ]
    assert [
        node_names & {"Window", "Sort", "Exchange"}
        for node_names in node_names_per_write
    ] == [{"Window"}] * 3


def test_drift_rebuilds_and_compares_in_one_shuffle(spark):
    silver_df = make_silver_df(
        spark, record("S7"), record("SAME"), record("ALONE"), record(None), record(None)
    )
    drift_df = detect_drift(
        silver_df,
        landed(
            spark, record("S7"), RESTATED, record("SAME"), record("NEW"), record(None)
        ),
    )
    assert [name for name, _, _ in steps(drift_df)].count("Exchange") == 1
    expected = [
        ("S7", "outdated", 9),
        ("ALONE", "orphaned", None),
        ("NEW", "missing", 0.25),
        (None, "doubled", 0.25),
    ]
    assert row_multiset(
        drift_df, "symbol", "finding", "rebuilt_dividend_adj"
    ) == Counter(expected)


def test_table_rewrite_rebalances_partitions(spark, warehouse, monkeypatch, capsys):
    def explain_and_replace(table, df, partition_dirs, original_replace=Table._replace):
        df.explain()
        original_replace(table, df, partition_dirs)

    load_bronze(landed(spark, *HISTORY).drop("yield"), warehouse.bronze)
    monkeypatch.setattr(Table, "_replace", explain_and_replace)
    load_bronze(landed(spark, RESTATED), warehouse.bronze)
    assert "REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out
    assert row_multiset(warehouse.bronze.read(), "yield") == {
        (None,): 200,
        ("0.01",): 1,
    }


def test_merged_tables_are_compressed_with_zstandard(spark, warehouse):
    for batch in (HISTORY, [RESTATED]):
        upsert(warehouse.silver, build_silver(landed(spark, *batch)), KEY_COLUMNS)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(warehouse.silver)
    } == {"ZSTD"}


def test_confirmations_use_one_time_bucket_per_primary_source_record(spark, warehouse):
    hour_offsets = {"S1": -24, "S2": 0, "S3": 24, "S4": 25, "S5": -25}
    backup_rows = [
        record(symbol, _source="backup_api", _ingested_at=at(hours=offset))
        for symbol, offset in hour_offsets.items()
    ]
    matches_df = confirm_across_sources(
        landed(spark, *HISTORY, *backup_rows), warehouse
    ).rows
    aggregate_row_counts = [
        metrics.apply("numOutputRows").value()
        for name, _, metrics in steps(matches_df)
        if "Aggregate" in name
    ]
    assert max(aggregate_row_counts) <= len(HISTORY) + 3 * len(backup_rows)
    assert set(row_multiset(matches_df, "symbol", "confirmed_at")) == {
        ("S1", at()),
        ("S2", at()),
        ("S3", at(hours=24)),
    }


def test_incremental_refresh_does_not_shuffle_unchanged_gold_rows(
    spark, warehouse, writes
):
    load_silver(landed(spark, *HISTORY), warehouse.silver)
    load_gold(warehouse, tables=[DIVIDEND_GROWTH])
    merged = merge_late_rows(landed(spark, RESTATED), warehouse.silver)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        (plan_nodes,) = writes(
            refresh_changed_symbols, warehouse, DIVIDEND_GROWTH, merged
        )
    assert count_shuffled_records(plan_nodes) == 1
    assert row_multiset(warehouse.table(DIVIDEND_GROWTH).read(), "dividend_adj") == {
        (0.25,): 199,
        (9,): 1,
    }


def test_key_violations_compare_full_rows_only_for_duplicate_key_hashes(spark):
    # Hashing skips nulls, so these two keys collide.
    colliding_rows = [record("X", None), record(None, "X")]
    violations_df = find_key_violations(
        landed(
            spark,
            *HISTORY,
            *colliding_rows,
            record("S7", amount="9"),
            record(None),
            record(None),
        )
    )
    full_row_agg_metrics = [
        metrics
        for name, description, metrics in steps(violations_df)
        if "Aggregate" in name and "adjDividend" in description
    ]
    assert (
        max(metrics.apply("numOutputRows").value() for metrics in full_row_agg_metrics)
        <= 6
    )
    assert row_multiset(violations_df, "symbol", "row_count", "variants") == Counter(
        [("S7", 2, 2), (None, 2, 1)]
    )
