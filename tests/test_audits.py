"""Tests for audit behaviour that can't be expressed in SQL: table writes, sampling and error bounds."""

from collections import Counter, defaultdict

import pytest

from payoutlake.audits import gates, history, records, sketches
from payoutlake.layers.dataset import Dataset
from payoutlake.layers.silver import KEY_COLUMNS, clean_and_cast
from tests.rows import (
    at,
    row_multiset,
    collect_dicts,
    landed,
    record,
    make_payment_series,
    make_silver_df,
)

# The unparseable values are synthetic.
CLEAN_RECORDS = [record(), record(), record(recordDate=" ", _batch_id=None)]
INCOMPLETE_RECORDS = [
    record(None, _batch_id="incomplete"),
    record(_batch_id="incomplete"),
    record(_batch_id="garbled"),
]
MALFORMED_RECORDS = [record(date="2024-1-5", amount="0,25", _batch_id="garbled")] * 2


@pytest.fixture(scope="module")
def feed(spark, medium_dir):
    landing_df = Dataset(spark, medium_dir).landed().repartition(5)
    return landing_df, collect_dicts(
        clean_and_cast(landing_df)
        .select(*KEY_COLUMNS, "_ingested_at")
        .dropna(subset=KEY_COLUMNS)
    )


def test_rows_are_either_quarantined_unchanged_or_cast_and_accepted(spark, warehouse):
    quarantine = warehouse.table("quarantine")
    accepted = warehouse.table("accepted")
    gates.quarantine_rows(
        landed(spark, *CLEAN_RECORDS, *INCOMPLETE_RECORDS, *MALFORMED_RECORDS),
        quarantine,
        accepted,
    )
    assert row_multiset(quarantine.read()) == row_multiset(
        landed(spark, *MALFORMED_RECORDS)
    )
    assert row_multiset(accepted.read()) == row_multiset(
        clean_and_cast(landed(spark, *CLEAN_RECORDS, *INCOMPLETE_RECORDS))
    )
    findings = row_multiset(
        gates.find_unparseable_values(quarantine.read()), "column_name", "raw_value"
    )
    assert findings == {
        ("date", "2024-1-5"): 2,
        ("adjDividend", "0,25"): 2,
        ("dividend", "0,25"): 2,
    }


def test_one_invalid_row_rejects_entire_batch(spark, warehouse):
    validation_results = warehouse.table("verdicts")
    accepted = warehouse.table("accepted")
    gates.validate_and_write_batches(
        landed(spark, *CLEAN_RECORDS, *INCOMPLETE_RECORDS, *MALFORMED_RECORDS),
        validation_results,
        accepted,
    )
    assert row_multiset(accepted.read()) == row_multiset(
        clean_and_cast(landed(spark, *CLEAN_RECORDS))
    )


def test_exponent_overflow_quarantines_row_and_rejects_batch(spark, warehouse):
    overflow_rows = [
        record(**{field: "1e2147483647"}, _batch_id=field)
        for field in ("adjDividend", "dividend", "ratio")
    ]
    rejected = warehouse.table("rejected")
    accepted = warehouse.table("accepted")
    for job in (gates.validate_and_write_batches, gates.quarantine_rows):
        job(landed(spark, *CLEAN_RECORDS, *overflow_rows), rejected, accepted)
        assert row_multiset(accepted.read()) == row_multiset(
            clean_and_cast(landed(spark, *CLEAN_RECORDS))
        )
    assert row_multiset(rejected.read()) == row_multiset(landed(spark, *overflow_rows))


def test_drift_flags_silver_row_without_landing_record_as_orphaned(spark):
    drift_df = history.detect_drift(
        make_silver_df(spark, record(), record("GONE")),
        landed(spark, record(_batch_id="again")),
    )
    assert list(row_multiset(drift_df, "symbol", "finding")) == [("GONE", "orphaned")]


def test_sample_has_expected_size_per_stratum_and_is_deterministic_per_seed(
    spark, odd_dir
):
    silver_df = Dataset(spark, odd_dir).silver()
    stratum_sizes = row_multiset(silver_df, "ex_year", "dq_flag")
    keys = row_multiset(silver_df, "symbol", "ex_date", "dividend_adj")
    sample_df = records.stratified_sample(silver_df, 10, seed=7)
    sampled_rows = collect_dicts(sample_df)
    expected_draws = Counter(
        (*stratum, draw + 1)
        for stratum in stratum_sizes
        for draw in range(min(10, stratum_sizes[stratum]))
    )
    assert (
        Counter((row["ex_year"], row["dq_flag"], row["draw"]) for row in sampled_rows)
        == expected_draws
    )
    assert (
        Counter(
            (row["symbol"], row["ex_date"], row["dividend_adj"]) for row in sampled_rows
        )
        <= keys
    )
    assert sum(row["weight"] for row in sampled_rows) == pytest.approx(
        stratum_sizes.total()
    )
    assert row_multiset(
        records.stratified_sample(silver_df.repartition(3), 10, seed=7)
    ) == row_multiset(sample_df)
    assert row_multiset(
        records.stratified_sample(silver_df, 10, seed=8)
    ) != row_multiset(sample_df)


def test_sample_is_unbiased_across_symbols_and_quarters(spark):
    silver_df = make_silver_df(
        spark,
        *(
            row
            for symbol in "ABCD"
            for row in make_payment_series([1] * 364, symbol, "2023-01-01", step=1)
        )
    )
    sampled_rows = collect_dicts(records.stratified_sample(silver_df, 600, seed=7))
    for counts in (
        Counter(row["symbol"] for row in sampled_rows),
        Counter((row["ex_date"].month - 1) // 3 for row in sampled_rows),
    ):
        assert len(counts) == 4 and all(
            120 <= count <= 180 for count in counts.values()
        )


def test_cardinality_estimates_are_within_five_percent(feed):
    bronze_df, rows = feed
    keys_by_date = defaultdict(list)
    cumulative_keys = set()
    for row in rows:
        if row["_ingested_at"]:
            keys_by_date[row["_ingested_at"].date()].append(
                (row["symbol"], row["ex_date"])
            )
    estimates = sorted(row_multiset(sketches.estimate_daily_cardinality(bronze_df)))
    assert [estimate[:2] for estimate in estimates] == sorted(
        (ingest_date, len(keys)) for ingest_date, keys in keys_by_date.items()
    )
    for ingest_date, _, *estimated_counts in estimates:
        cumulative_keys |= set(keys_by_date[ingest_date])
        exact_counts = [
            len({symbol for symbol, _ in keys_by_date[ingest_date]}),
            len(set(keys_by_date[ingest_date])),
            len(cumulative_keys),
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("share", [0.001, 0.004])
def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(feed, share):
    bronze_df, rows = feed
    exact_counts = Counter((row["symbol"], row["ex_date"]) for row in rows)
    threshold = share * len(rows)
    heavy_hitters = {
        (row["symbol"], row["ex_date"]): row
        for row in collect_dicts(sketches.find_heavy_hitters(bronze_df, share))
    }
    assert (
        set()
        < {key for key in exact_counts if exact_counts[key] >= threshold}
        <= heavy_hitters.keys()
    )
    for key, row in heavy_hitters.items():
        assert exact_counts[key] >= threshold / 2 and row["total_rows"] == len(rows)
        assert row["rows_estimate"] == pytest.approx(
            exact_counts[key], abs=threshold / 4
        )


@pytest.mark.usefixtures("as_if_large")
def test_heavy_hitters_normalise_symbols_and_ignore_invalid_keys(spark):
    landing_df = landed(
        spark, record(" é"), record("É "), record(""), record(None), record(date="N/A")
    )
    assert set(
        row_multiset(
            sketches.find_heavy_hitters(landing_df),
            "symbol",
            "rows_estimate",
            "total_rows",
        )
    ) == {("É", 2, 3), ("", 1, 3)}
    assert not row_multiset(sketches.find_heavy_hitters(landed(spark, record(None))))


def test_source_scores_match_hand_computed_values(spark):
    backup_fields = {"_source": "backup_api", "_ingested_at": at(days=-1)}
    single_source = [record("A"), record("A")]
    matching = [record("B"), record("B", **backup_fields)]
    conflicting = [
        record("C", amount=1, **backup_fields),
        record("C", amount=1),
        record("C", amount=2, _ingested_at=at(days=1)),
    ]
    scores_df = history.score_sources(
        landed(spark, *single_source, *matching, *conflicting, record(None))
    )
    assert set(
        row_multiset(
            scores_df,
            "_source",
            "dividends",
            "alone",
            "earliest",
            "restated",
            "overruled",
        )
    ) == {
        ("primary_api", 3, 1, 0, 1, 0),
        ("backup_api", 2, 0, 2, 0, 1),
    }
