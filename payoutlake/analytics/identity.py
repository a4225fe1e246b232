"""Entity resolution for symbols: ticker renames, mergers and duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.layers.gold import with_growth_metrics
from payoutlake.layers.silver import KEY_COLUMNS
from payoutlake.operators.graph import find_connected_components, resolve_chains
from payoutlake.operators.ranking import first_per_key
from payoutlake.sources.scratch import materialise


def resolve_ticker_lineage(changes: DataFrame) -> DataFrame:
    """Map each retired ticker to its current ticker, using the latest change when records conflict."""
    valid_changes = changes.filter("new_symbol != old_symbol")
    latest = first_per_key(
        valid_changes,
        ["old_symbol"],
        [F.desc_nulls_last("changed_on"), F.desc("new_symbol")],
    )
    return resolve_chains(
        latest.select(
            F.col("old_symbol").alias("node"), F.col("new_symbol").alias("target")
        )
    ).select(
        F.col("node").alias("old_symbol"),
        F.col("target").alias("current_symbol"),
        F.col("hops").cast("int"),
        F.col("target").isNull().alias("in_loop"),
    )


def compute_growth_across_renames(payments: DataFrame, lineage: DataFrame) -> DataFrame:
    """Compute growth metrics per current ticker, including payments made under its former tickers.

    `lineage` comes from `resolve_ticker_lineage`. If tickers share an ex-date, the one with the fewest hops is kept.
    """
    renames = lineage.select(
        F.col("old_symbol").alias("original_symbol"), "current_symbol", "hops"
    )
    joined = payments.withColumnRenamed("symbol", "original_symbol").join(
        renames, "original_symbol", "left"
    )
    renamed = joined.withColumn(
        "symbol", F.coalesce("current_symbol", "original_symbol")
    )
    deduplicated = first_per_key(
        renamed, KEY_COLUMNS, [F.asc_nulls_first("hops"), F.desc("original_symbol")]
    )
    return with_growth_metrics(deduplicated).select(
        F.col("symbol").alias("current_symbol"),
        "ex_date",
        "original_symbol",
        "dividend_adj",
        "yoy_growth_pct",
        "cagr_5y_pct",
        "cumulative_increases",
        "is_consistent_grower",
    )


def group_duplicate_listings(payments: DataFrame) -> DataFrame:
    """Group symbols linked, directly or transitively, by an identical annual schedule of two or more payments.

    Symbols sharing a schedule are linked to their minimum symbol rather than pairwise, so the edge count is bounded
    by the number of symbol-year schedules.
    """
    schedule = F.sort_array(
        F.collect_list(F.concat_ws(" ", "ex_date", "payment_date", "dividend_adj"))
    )
    schedules = (
        payments.filter("payment_date is not null")
        .groupBy("symbol", "ex_year")
        .agg(schedule.alias("schedule"))
    )
    digest = F.unhex(F.sha2(F.array_join("schedule", ","), 256)).alias("digest")
    digests = materialise(
        schedules.filter(F.size("schedule") > 1).select("symbol", digest)
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("symbol").alias("anchor"), F.count("*").alias("symbols")
    )
    edges = digests.join(
        materialise(digest_groups.filter("symbols > 1")), "digest"
    ).select("symbol", "anchor")

    components = find_connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = materialise(
        components.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    )
    return components.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )
