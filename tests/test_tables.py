"""Tests for table storage, merges and scratch space."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from payoutlake.sources.folder import Folder
from payoutlake.sources.inputs import read_landing
from payoutlake.sources.merge import unseen, upsert
from payoutlake.sources.scratch import materialise, create_scratch_folder, scratch_scope
from payoutlake.sources.table import Partitions, StreamProgress, Table
from tests.rows import row_multiset, list_data_files, make_dataframe, landed, record

SCHEMA = "key string, year int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "year")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


def years(*values):
    return Partitions(["year"], [(value,) for value in values])


def read_with_plain_spark(table):
    """Read the table's folder directly as Parquet and return a row multiset in the table's column order."""
    df = table.spark.read.parquet(table.path, mergeSchema=True)
    columns = table.read().columns
    assert sorted(df.columns) == sorted(columns)
    return row_multiset(df, *columns)


def test_table_exists_after_empty_write(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(rows())
    assert (
        table.exists()
        and table.read().dtypes == rows().dtypes
        and not row_multiset(table.read())
    )


def test_appends_accumulate_without_affecting_earlier_reads(table, rows):
    table.append(rows(("a", 1, 1), ("b", None, 2)))
    snapshot_df = table.read()
    table.append(rows(("a", 1, 1)))
    assert row_multiset(table.read()) == {("a", 1, 1): 2, ("b", None, 2): 1}
    assert read_with_plain_spark(table) == row_multiset(table.read())
    assert row_multiset(table.read(years(None))) == {("b", None, 2): 1}
    assert snapshot_df.count() == 2


def test_spark_discovers_and_prunes_partitions(table, rows, monkeypatch, capsys):
    table.overwrite(rows(("a", 1, 1), ("b", 2, 2), ("c", None, 3)))
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *_: pytest.fail("the table's folders were listed by hand"),
    )
    # Add a deliberately corrupt file so that any read of its partition fails.
    Path(table.path, "year=2", "part-broken.parquet").write_text("no Parquet")
    table.replace_partitions(rows(("d", 1, 4)), years(1))
    pruned_df = table.read(years(1, None, 9))
    pruned_df.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*year", capsys.readouterr().out)
    assert set(row_multiset(pruned_df)) == {
        ("d", 1, 4),
        ("c", None, 3),
    } and not row_multiset(table.read(years()))


def test_replaced_partition_without_new_rows_is_empty(table, rows):
    table.overwrite(rows(("a", 1, 1), ("b", 2, 2), ("c", None, 3), ("d", 4, 4)))
    table.replace_partitions(rows(("e", 1, 5)), years(1, 2, None))
    assert (
        set(row_multiset(table.read()))
        == set(read_with_plain_spark(table))
        == {("e", 1, 5), ("d", 4, 4)}
    )
    table.overwrite(rows())
    assert (
        not row_multiset(table.read())
        and not read_with_plain_spark(table)
        and not list(Path(table.state_path).glob("staged-*"))
    )


@pytest.mark.parametrize("step", ["move", "_replace"])
def test_next_job_recovers_partially_published_write(table, rows, monkeypatch, step):
    target_class = Folder if step == "move" else Table
    original_method = getattr(target_class, step)

    def fail_after_partial_publish(self, files_or_df, *args):
        original_method(
            self, files_or_df[:1] if step == "move" else files_or_df.limit(1), *args
        )
        raise KeyboardInterrupt

    table.overwrite(rows(("a", 1, 1), ("b", 2, 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(target_class, step, fail_after_partial_publish)
        new_df = rows(("c", 1, 2), ("d", 2, 2))
        table.append(new_df) if step == "move" else upsert(table, new_df, ["key"])
    with pytest.raises(RuntimeError, match="being published"):
        replace(table, read_only=True).read()
    assert (
        row_multiset(table.read())
        == read_with_plain_spark(table)
        == Counter([("a", 1, 1), ("b", 2, 1), ("c", 1, 2), ("d", 2, 2)])
    )


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(spark.range(3))
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(3))
    failing_df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 79, id, raise_error('stop')) as id"
    )
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df, StreamProgress("stream", 0))
    assert table.read().count() == 3 and not table.has_seen(StreamProgress("stream", 0))


def test_schema_evolves_to_match_latest_write(spark, table, rows):
    table.append(rows(("a", 1, 1)))
    table.append(
        make_dataframe(spark, "note string, value long, year int", [("new", 2**40, 2)])
    )
    assert (
        set(read_with_plain_spark(table))
        == set(row_multiset(table.read()))
        == {(None, 1, 1), ("new", 2**40, 2)}
    )
    table.append(make_dataframe(spark, "key string, year int", [("c", 3)]))
    assert (
        set(read_with_plain_spark(table))
        == set(row_multiset(table.read()))
        == {(None, 1), (None, 2), ("c", 3)}
    )


def test_progress_is_tracked_per_stream_and_survives_other_writes(table, rows):
    table.append(rows(), StreamProgress("one", 3))
    table.overwrite(rows())
    assert table.has_seen(StreamProgress("one", 3))
    assert not table.has_seen(StreamProgress("one", 4)) and not table.has_seen(
        StreamProgress("other", 0)
    )


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows(("a", 1, 1), ("b", None, 2)))
    table.append(rows(("c", None, 3)))
    rows_before = row_multiset(table.read())
    unaffected_files = list_data_files(table, "year=1")
    table.compact()
    assert (
        row_multiset(table.read()) == rows_before
        and len(list_data_files(table)) == 2
        and unaffected_files < list_data_files(table)
    )


@pytest.mark.parametrize(
    ("nulls_match", "leftover"), [(False, [(None, 1, 1)]), (True, [])]
)
def test_upsert_rewrites_only_affected_partitions(table, rows, nulls_match, leftover):
    upsert(table, rows(("a", 1, 1), ("b", 1, 1), (None, 1, 1), ("z", 2, 1)), ["key"])
    unaffected_files = list_data_files(table, "year=2")
    updates = [("a", 1, None), (None, 1, 2), ("c", 3, 2)]
    upsert(table, rows(*updates), ["key"], nulls_match)
    assert row_multiset(table.read()) == Counter(
        [*updates, *leftover, ("b", 1, 1), ("z", 2, 1)]
    )
    assert unaffected_files and unaffected_files < list_data_files(table)


def test_existing_keys_are_not_appended_again(table, rows):
    table.append(unseen(table, rows(("a", 1, 1)), ["key"]))
    table.append(unseen(table, rows(("a", 1, 2), ("b", 2, 2)), ["key"]))
    assert row_multiset(table.read()) == Counter([("a", 1, 1), ("b", 2, 2)])


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_folders(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope():
        scoped_path = Path(create_scratch_folder(spark))
        assert scoped_path.is_dir() and scoped_path.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_path.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_landing_folders_may_be_partitioned_by_any_column(spark, tmp_path):
    landing_df = landed(spark, record())
    landing_df.write.parquet(str(tmp_path / "by_batch"), partitionBy="_batch_id")
    landing_df.selectExpr("*", "7 as hour").write.parquet(
        str(tmp_path / "by_hour"), partitionBy="hour"
    )
    assert row_multiset(
        read_landing(spark, *map(str, tmp_path.iterdir()))
    ) == row_multiset(landing_df.union(landing_df))


def test_externally_created_folder_is_never_removed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create()
    with pytest.raises(PermissionError):
        folder.release()
