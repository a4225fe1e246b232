"""Idempotent jobs that repair the warehouse without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.layers.bronze import build_bronze, find_missing_rows, exclude_sources
from payoutlake.layers.silver import (
    KEY_COLUMNS,
    dedup_sort_order,
    build_silver,
    clean_and_cast,
    enrich,
    filter_unflagged,
)
from payoutlake.operators.joins import join_null_safe, split_by_bloom_filter
from payoutlake.operators.ranking import first_per_key
from payoutlake.plans.refresh import build_gold_rows, with_load_timestamp
from payoutlake.sources.merge import merge_into, stage_changes
from payoutlake.sources.scratch import materialise
from payoutlake.sources.table import (
    SYMBOL_RANGE_COLUMN,
    Partitions,
    StreamProgress,
    Table,
)
from payoutlake.sources.warehouse import (
    GOLD_LOADED_AT,
    PAYOUT_CALENDAR,
    SILVER_LOADED_AT,
    Warehouse,
)


def append_missing_rows(delivery: DataFrame, bronze: Table) -> DataFrame:
    """Append and return rows missing by row key, including late rows of loaded batches and rows with a null batch id.

    Once bronze contains a null batch id, the batch-based append loads nothing more, and this job must be used instead.
    """
    missing_rows = materialise(build_bronze(find_missing_rows(delivery, bronze.read())))
    bronze.append(missing_rows)
    return missing_rows


def merge_late_rows(
    delivery: DataFrame, silver: Table, progress: StreamProgress | None = None
) -> Partitions | None:
    """Merge all delivered rows into silver, regardless of batch or ingest time, keeping the top-ranked row per key.

    Key matching is null-safe, so the result equals a full rebuild however deliveries are split or ordered. A row that
    is redelivered unchanged keeps its load timestamp. Returns the rewritten partitions, or None if silver is new.
    """

    def deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        candidates, unmatched = split_by_bloom_filter(existing, incoming, KEY_COLUMNS)
        return first_per_key(
            candidates.unionByName(incoming),
            KEY_COLUMNS,
            [*dedup_sort_order(), SILVER_LOADED_AT],
        ).unionByName(unmatched)

    # The merge also removes duplicates within the delivery, so only an initial load needs to deduplicate up front.
    records = (
        enrich(clean_and_cast(delivery)) if silver.exists() else build_silver(delivery)
    )
    return merge_into(
        silver, with_load_timestamp(records, SILVER_LOADED_AT), deduplicate, progress
    )


def replay_years(
    bronze: DataFrame, silver: Table, first_year: int, last_year: int
) -> None:
    """Backfill only the silver partitions from `first_year` through `last_year`, using the full bronze history."""
    # Filter on the raw date string so that the predicate is pushed down to the scan, before any parsing.
    candidates = bronze.filter(
        F.col("date").between(f"{first_year:04d}-01-01", f"{last_year:04d}-12-31")
    )
    rebuilt = build_silver(candidates).filter(
        F.col("ex_year").between(first_year, last_year)
    )
    year_partitions = Partitions(
        ["ex_year"], [(year,) for year in range(first_year, last_year + 1)]
    )
    silver.replace_partitions(
        with_load_timestamp(rebuilt, SILVER_LOADED_AT), year_partitions
    )


def retract_source(bronze: DataFrame, silver: Table, source: str) -> DataFrame:
    """Remove the silver records of `source`, replacing each with the top-ranked record from other sources, if any.

    Returns one row per retracted record, whose `action` is 'restored' or 'deleted'. Bronze is not modified, so
    later runs should exclude the source to avoid reloading its records.
    """
    source_rows = silver.read().filter(F.col("_source") == source)
    retracted, affected_partitions = stage_changes(
        silver, source_rows.select(*KEY_COLUMNS, "ex_year", "dividend_adj", "_batch_id")
    )
    candidates = join_null_safe(
        clean_and_cast(exclude_sources(bronze, [source])),
        retracted.select(*KEY_COLUMNS),
        KEY_COLUMNS,
        "left_semi",
    )
    replacements = materialise(
        with_load_timestamp(
            enrich(first_per_key(candidates, KEY_COLUMNS, dedup_sort_order())),
            SILVER_LOADED_AT,
        )
    )
    silver.replace_partitions(
        exclude_sources(silver.read(affected_partitions), [source]).unionByName(
            replacements
        ),
        affected_partitions,
    )

    new_values = replacements.select(
        *KEY_COLUMNS, F.struct("dividend_adj", "_source", "_batch_id").alias("new")
    )
    return join_null_safe(retracted, new_values, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.when(F.col("new").isNull(), "deleted").otherwise("restored").alias("action"),
        F.col("dividend_adj").alias("old_dividend_adj"),
        F.col("_batch_id").alias("old_batch_id"),
        F.col("new.dividend_adj").alias("new_dividend_adj"),
        F.col("new._source").alias("new_source"),
        F.col("new._batch_id").alias("new_batch_id"),
    )


def refresh_changed_symbols(
    warehouse: Warehouse, name: str, merged: Partitions | None = None
) -> None:
    """Incrementally refresh the yield or growth table, recomputing changed symbols and keeping the rest.

    Only symbol ranges that contain a change are rewritten. If `merged` lists the silver partitions changed since the
    table was last up to date, reads are also pruned to their symbol ranges.
    """
    if name == PAYOUT_CALENDAR:
        raise ValueError(
            "the calendar changes with the day for all symbols, so it has to be rebuilt"
        )
    table = warehouse.table(name)
    candidate_ranges = merged and merged.by(SYMBOL_RANGE_COLUMN)
    changed_symbols, changed_ranges = stage_changes(
        table,
        find_changed_symbols(
            warehouse.silver.read(candidate_ranges), table.read(candidate_ranges)
        ),
    )
    unchanged_rows = join_null_safe(
        table.read(changed_ranges), changed_symbols, ["symbol"], "left_anti"
    )
    silver_rows = join_null_safe(
        filter_unflagged(warehouse.silver.read(changed_ranges)),
        changed_symbols,
        ["symbol"],
        "left_semi",
    )
    # One shuffle covers both the windows and the file layout of the recomputed rows. Unchanged rows need no shuffle.
    table.replace_partitions(
        unchanged_rows.unionByName(
            build_gold_rows(name, silver_rows.repartitionByRange("symbol"))
        ),
        changed_ranges,
    )


def find_changed_symbols(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the symbols with silver rows written or deleted since their yield or growth rows were loaded.

    Writes are detected from load timestamps and deletes from row counts, so upstream jobs need not pass a change list.
    """
    silver_rows = silver.select(
        "symbol", SILVER_LOADED_AT, (~F.col("dq_flag")).cast("int").alias("surplus")
    )
    gold_rows = gold.select("symbol", GOLD_LOADED_AT, F.lit(-1).alias("surplus"))
    is_changed = (F.max(SILVER_LOADED_AT) > F.max(GOLD_LOADED_AT)) | (
        F.sum("surplus") != 0
    )
    by_symbol = silver_rows.unionByName(gold_rows, allowMissingColumns=True).groupBy(
        "symbol"
    )
    return (
        by_symbol.agg(is_changed.alias("is_changed"))
        .filter("is_changed")
        .select("symbol")
    )
