"""Tests comparing the generic operators with brute-force results on skewed data."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from payoutlake.operators import neighbours
from payoutlake.operators.checks import check_not_null
from payoutlake.operators.graph import find_connected_components, resolve_chains
from payoutlake.operators.joins import join_null_safe, salted_join
from payoutlake.operators.neighbours import find_nearest_neighbours
from payoutlake.operators.ranking import top_n_overall, top_n_per_key
from payoutlake.operators.sequences import collapse_runs, with_running_totals
from payoutlake.operators.skew import find_hot_keys
from payoutlake.operators.timeline import aggregate_as_of, merge_intervals
from tests.rows import at, row_multiset, collect_dicts, make_dataframe

EVENTS_SCHEMA = "key string, time int, value int"


def generate_skewed_events(values):
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 40 + list("aabbbcd")
    rng.shuffle(keys)
    return [(key, time, rng.choice(values)) for time, key in enumerate(keys)]


def filter_by_key(events, key):
    return [event for event in events if event[0] == key]


def test_small_data_has_no_hot_keys(spark):
    assert (
        find_hot_keys(
            make_dataframe(spark, EVENTS_SCHEMA, generate_skewed_events([1])), ["key"]
        )
        is None
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_split_in_proportion_to_row_count(spark):
    hot_keys = find_hot_keys(
        make_dataframe(spark, EVENTS_SCHEMA, generate_skewed_events([1])), ["key"]
    )
    assert set(row_multiset(hot_keys.rows)) == {("hot", 25), (None, 7)}


@pytest.mark.usefixtures("as_if_large")
def test_every_hot_key_is_split_and_no_broadcast_is_forced(spark, capsys):
    events_df = spark.range(160_000).selectExpr(
        "least(id div 7, 12000) as key", "id as time", "1 as value"
    )
    hot_keys = find_hot_keys(events_df, ["key"])
    assert row_multiset(hot_keys.rows, "pieces") == {(2,): 12_000, (12_667,): 1}
    with_running_totals(events_df, ["key"], ["time"], ["value"], hot_keys).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, how
):
    skewed_df = make_dataframe(spark, EVENTS_SCHEMA, generate_skewed_events([1, 2]))
    lookup_df = make_dataframe(
        spark,
        "key string, tag int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], find_hot_keys(skewed_df, ["key"]), "time", how
    )
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = row_multiset(
        joined_df.select(F.spark_partition_id().alias("task"))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = make_dataframe(spark, "key string", [(None,), ("",)])
    right_df = make_dataframe(spark, "key string, tag int", [(None, 1)])
    assert set(row_multiset(join_null_safe(left_df, right_df, ["key"], "left"))) == {
        (None, 1),
        ("", None),
    }


def test_top_n_per_key_and_overall(spark):
    events = generate_skewed_events([1])
    events_df = make_dataframe(spark, EVENTS_SCHEMA, events)
    expected = {
        (*event, rank)
        for key, *_ in events
        for rank, event in enumerate(filter_by_key(events, key)[:2], 1)
    }
    assert set(row_multiset(top_n_per_key(events_df, ["key"], ["time"], 2))) == expected
    assert set(row_multiset(top_n_overall(events_df, [F.desc("time")], 2))) == {
        (*events[-1], 1),
        (*events[-2], 2),
    }


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.usefixtures("as_if_large")
def test_running_totals(spark, sliced):
    events = generate_skewed_events([-3, 0, 5])
    events_df = make_dataframe(spark, EVENTS_SCHEMA, events)
    expected = Counter()
    for key, time, value in events:
        key_events = filter_by_key(events, key)
        expected[
            key,
            time,
            value,
            sum(v for _, t, v in key_events if t <= time),
            sum(v for *_, v in key_events),
        ] += 1
    hot_keys = find_hot_keys(events_df, ["key"]) if sliced else None
    assert (
        row_multiset(
            with_running_totals(events_df, ["key"], ["time"], ["value"], hot_keys)
        )
        == expected
    )


@pytest.mark.parametrize(
    "values",
    [[1], [None, 1], [None] * 40 + [1]],
    ids=["one run", "short runs", "long runs"],
)
@pytest.mark.usefixtures("as_if_large")
def test_collapse_runs_merges_across_slice_boundaries(spark, values):
    events = generate_skewed_events(values)
    events_df = make_dataframe(spark, EVENTS_SCHEMA, events)
    expected = Counter()
    for key in {key for key, *_ in events}:
        runs = [
            list(run)
            for _, run in itertools.groupby(
                filter_by_key(events, key), lambda event: event[2]
            )
        ]
        for run_number, run in enumerate(runs, 1):
            next_start = runs[run_number][0][1] if run_number < len(runs) else None
            expected[key, run[0][2], run_number, run[0][1], next_start, len(run)] += 1
    duplicates_df = make_dataframe(
        spark, EVENTS_SCHEMA, [(key, time, 9) for key, time, _ in events[::5]]
    )
    for hot_keys in (None, find_hot_keys(events_df, ["key"])):
        assert (
            row_multiset(
                collapse_runs(
                    events_df.union(duplicates_df),
                    ["key"],
                    "time",
                    ["value"],
                    ["value"],
                    hot_keys,
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("ahead", "sums"), [(False, [None, 1, 1, 11]), (True, [11, 10, 10, None])]
)
def test_aggregate_as_of_treats_equal_timestamps_as_past(spark, ahead, sums):
    events_df = make_dataframe(
        spark, EVENTS_SCHEMA, [("a", 2, 1), ("a", 4, 10), ("b", 3, 100)]
    )
    probes_df = make_dataframe(
        spark, "key string, time int", [("a", time) for time in (1, 2, 3, 4)]
    )
    result_df = aggregate_as_of(
        probes_df, events_df, ["key"], "time", {"sum": F.sum("value")}, ahead
    )
    assert row_multiset(result_df) == Counter(
        ("a", time, total) for time, total in enumerate(sums, 1)
    )


def test_merge_intervals_gap_threshold_is_inclusive(spark):
    minutes = [(0, 50), (5, 6), (60, 61), (71.001, 72), (71.001, 72)]
    intervals_df = make_dataframe(
        spark,
        "key int, a timestamp, b timestamp",
        [(1, at(minutes=start), at(minutes=end)) for start, end in minutes],
    )
    merged_df = merge_intervals(
        intervals_df,
        ["key"],
        "a",
        "b",
        timedelta(minutes=10),
        F.count("*").alias("spans"),
    )
    assert set(row_multiset(merged_df)) == {
        (1, at(), at(minutes=61), 3),
        (1, at(minutes=71.001), at(minutes=72), 2),
    }


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = {node: node + 1 for node in range(70)} | {
        node: 35 for node in range(100, 140)
    }
    edges |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 205}

    def follow_chain(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved_df = resolve_chains(
        make_dataframe(spark, "node int, target int", edges.items())
    )
    assert row_multiset(resolved_df) == Counter(
        (node, *follow_chain(node)) for node in edges
    )


def test_connected_components(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = [(node, 0) for node in path] + [
        (node, 100) for node in (199, *range(100, 130))
    ]
    assert row_multiset(
        find_connected_components(make_dataframe(spark, "a int, b int", edges))
    ) == Counter([*expected, (300, 300), (301, 300)])


def test_graph_operators_handle_empty_input(spark):
    empty_df = make_dataframe(spark, "node int, target int", [])
    assert not row_multiset(resolve_chains(empty_df)) and not row_multiset(
        find_connected_components(empty_df)
    )


def test_cell_size_stays_bounded_when_cell_count_exceeds_fan_out(spark, monkeypatch):
    max_cell_sizes = []
    original_search = neighbours._search

    def search_spy(queries_df, candidates_df, *args):
        max_cell_sizes.append(max(row_multiset(candidates_df, "cell").values()))
        return original_search(queries_df, candidates_df, *args)

    monkeypatch.setattr(neighbours, "_FAN_OUT", 3)
    monkeypatch.setattr(neighbours, "_search", search_spy)
    points = np.random.default_rng(2).normal(size=(2000, 2))
    result_df = find_nearest_neighbours(
        make_dataframe(
            spark, "id int, vector array<double>", enumerate(points.tolist())
        ),
        2,
        1,
        40,
    )
    nearest_ids = np.linalg.norm(points[:, None] - points, axis=2).argsort()[:, 1]
    assert (
        set(row_multiset(result_df, "id", "neighbour"))
        == set(enumerate(nearest_ids.tolist()))
        and max(max_cell_sizes) <= 80
    )


@pytest.mark.parametrize(
    ("size", "cell_size"),
    [(1500, 100), (600, 25), (40, 3), (4, 1000), (1, 1000), (0, 1000)],
)
def test_nearest_neighbours_are_exact(spark, size, cell_size):
    points = np.random.default_rng(1).standard_cauchy((size, 3))
    points[::3] = 0
    points[1::7, 0] = 0
    points[2::11] = 1e9
    points_df = make_dataframe(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    results = sorted(
        collect_dicts(find_nearest_neighbours(points_df, 3, 5, cell_size)),
        key=lambda row: row["position"],
    )
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbour_rows = [row for row in results if row["id"] == point_id]
        assert [row["distance"] for row in neighbour_rows] == pytest.approx(
            sorted(np.delete(distances, point_id))[:5]
        )
        assert [row["distance"] for row in neighbour_rows] == pytest.approx(
            [distances[row["neighbour"]] for row in neighbour_rows]
        )
        assert len({row["neighbour"] for row in neighbour_rows} - {point_id}) == len(
            neighbour_rows
        )


def test_check_not_null_reports_on_empty_and_populated_tables(spark):
    assert set(
        row_multiset(check_not_null(make_dataframe(spark, EVENTS_SCHEMA, []), ["key"]))
    ) == {("key", 0, 0, True)}
    result_df = check_not_null(
        make_dataframe(spark, EVENTS_SCHEMA, [("", None, 1)] * 2), ["key", "time"]
    )
    assert set(row_multiset(result_df)) == {("key", 2, 0, True), ("time", 2, 2, False)}
