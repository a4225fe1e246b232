"""Merge and upsert operations for stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from payoutlake.operators.joins import join_null_safe, split_by_bloom_filter
from payoutlake.sources.scratch import materialise_with_metrics
from payoutlake.sources.table import (
    Partitions,
    StreamProgress,
    Table,
    conform_to_schema,
)


def stage_changes(table: Table, changes: DataFrame) -> tuple[DataFrame, Partitions]:
    """Materialise `changes` and return the staged DataFrame with the affected table partitions."""
    staged, metrics = materialise_with_metrics(
        changes, partitions=table.partitions_of()
    )
    return staged, Partitions(table.layout, metrics["partitions"])


def merge_into(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    progress: StreamProgress | None = None,
) -> Partitions | None:
    """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`.

    Other partitions are neither read nor written, so a row's key must determine its partition. If the table doesn't
    exist, it is created from `changes`. Return the overwritten partitions, or None if the table was created.
    """
    if not table.exists():
        table.overwrite(changes, progress)
        return None
    staged, partitions = stage_changes(table, changes)
    existing = conform_to_schema(table.read(partitions), staged.schema)
    table.replace_partitions(merge_fn(existing, staged), partitions, progress)
    return partitions


def upsert(
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    nulls_match: bool = False,
    progress: StreamProgress | None = None,
) -> None:
    """Upsert `updates` into `table`, replacing rows that match on `key` and inserting the rest.

    As in SQL MERGE, keys containing nulls never match, unless `nulls_match` enables null-safe comparison.
    """

    def apply_updates(existing: DataFrame, staged: DataFrame) -> DataFrame:
        join_fn = join_null_safe if nulls_match else DataFrame.join
        candidates, unmatched = split_by_bloom_filter(existing, staged, key)
        return staged.unionByName(
            join_fn(candidates, staged.select(*key), list(key), "left_anti")
        ).unionByName(unmatched)

    merge_into(table, updates, apply_updates, progress)


def unseen(table: Table, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not yet in `table`. Keys must be non-null and determine the partition."""
    if not table.exists():
        return df
    staged, partitions = stage_changes(table, df)
    existing_keys = (
        table.read(partitions)
        .join(staged, list(key), "left_semi")
        .select(*key)
        .distinct()
    )
    return staged.join(existing_keys, list(key), "left_anti").select(*df.columns)
