"""Tests for the physical plan properties that matter at scale, such as shuffle counts and predicate pushdown."""

import re

import pytest

from payoutlake.layers.bronze import filter_new_batches
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.silver import (
    build_silver,
    changed_since_watermark,
    high_watermark,
    filter_after_earliest_date,
)
from payoutlake.plans.refresh import build_gold_rows, refresh
from payoutlake.portfolio.holdings import compute_holdings
from payoutlake.reports import REPORTS
from payoutlake.sources.warehouse import GOLD_TABLES, Warehouse
from tests.rows import landed, record


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(landed(spark, record()), warehouse, layers=["bronze", "silver"])
    return warehouse


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_silver_deduplicates_map_side_before_its_only_shuffle(spark, small_dir, plan):
    nodes = operators(plan(build_silver(Dataset(spark, small_dir).landed())))
    assert nodes.count("Exchange") == 1 and nodes.index(
        "WindowGroupLimit"
    ) < nodes.index("Exchange")


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_table_uses_one_pruned_scan_one_shuffle_and_one_sort(stored, plan, name):
    plan_text = plan(
        build_gold_rows(name, stored.silver.read().repartitionByRange("symbol"))
    )
    assert [
        operators(plan_text).count(node) for node in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert (
        re.search(r"PushedFilters: .*dq_flag", plan_text)
        and "_batch_id" not in plan_text
    )


def test_watermark_prunes_partitions_and_row_groups(stored, plan):
    plan_text = plan(
        changed_since_watermark(
            stored.bronze.read(), high_watermark(stored.silver.read())
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2025-06-01", plan_text)
    assert re.search(r"PushedFilters: .*GreaterThan\(_ingested_at", plan_text)


def test_filter_new_batches_pushes_down_batch_id_range(spark, small_dir, plan):
    landing_df = Dataset(spark, small_dir).landed()
    latest_batch_id = landing_df.agg({"_batch_id": "max"}).first()[0]
    plan_text = plan(
        filter_new_batches(
            landing_df, landing_df.filter(landing_df["_batch_id"] < latest_batch_id)
        )
    )
    assert f"GreaterThanOrEqual(_batch_id,{latest_batch_id})" in plan_text


def test_earliest_price_date_filter_is_applied_before_shuffle(spark, small_dir, plan):
    dataset = Dataset(spark, small_dir)
    plan_text = plan(
        filter_after_earliest_date(dataset.silver(), dataset.closes(), "price_date")
    )
    assert plan_text.index("Subquery") < plan_text.index(") WindowGroupLimit")


def test_holdings_without_skew_use_one_shuffle(spark, small_dir, plan):
    assert (
        operators(
            plan(compute_holdings(Dataset(spark, small_dir).trades()).spells)
        ).count("Exchange")
        == 1
    )


def test_reports_read_stored_silver_table_when_available(spark, stored, plan):
    plan_text = plan(REPORTS["consecutive_raises"](spark, stored.root))
    assert (
        "WindowGroupLimit" not in plan_text
        and operators(plan_text).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "missed_payment_gaps",
        "moved_ex_dates",
        "yield_outliers",
        "annual_dividend_totals",
        "aristocrat_streaks",
        "date_matched_yoy_growth",
        "cuts_and_recoveries",
        "monthly_yield_trend",
        "twelve_month_projection",
        "special_dividend_detection",
    ],
)
def test_per_symbol_report_uses_one_shuffle_and_no_join(spark, stored, plan, name):
    nodes = operators(plan(REPORTS[name](spark, stored.root)))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1)
    assert not [node for node in nodes if "Join" in node or "Python" in node]
