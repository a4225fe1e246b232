"""Reconcile the feed's adjusted dividends with recorded share splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.layers.silver import KEY_COLUMNS
from payoutlake.operators.timeline import aggregate_as_of


def adjust_for_splits(
    silver: DataFrame, splits: DataFrame, tolerance: float = 0.000005
) -> DataFrame:
    """Adjust raw dividends, including flagged rows, for all later splits and compare with the feed's adjusted value."""
    valid_splits = splits.filter("new_shares > 0 and old_shares > 0").distinct()
    ratios = valid_splits.select(
        "symbol",
        F.col("split_date").alias("ex_date"),
        (F.col("new_shares") / F.col("old_shares")).alias("ratio"),
    )
    dividends = silver.dropna(subset=[*KEY_COLUMNS, "dividend_raw"]).select(
        *KEY_COLUMNS, "dividend_raw", "dividend_adj"
    )
    split_aggs = {"splits": F.count("ratio"), "factor": F.product("ratio")}
    factor = F.coalesce("factor", F.lit(1.0))
    recomputed = F.try_divide("dividend_raw", factor)
    # The relative epsilon prevents floating-point error from rejecting a difference exactly at the tolerance.
    matches_feed = (
        F.abs(recomputed - F.col("dividend_adj"))
        <= F.abs(recomputed) * 1e-14 + tolerance
    )
    return aggregate_as_of(
        dividends, ratios, ["symbol"], "ex_date", split_aggs, ahead=True
    ).select(
        *dividends.columns,
        F.col("splits").cast("int").alias("split_count"),
        factor.alias("split_factor"),
        recomputed.alias("recomputed_adj"),
        matches_feed.alias("feed_agrees"),
    )


def find_split_mismatches(adjusted: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find mismatches between implied and recorded splits: 'unrecorded', 'unadjusted' or a 'different' ratio.

    `adjusted` comes from `adjust_for_splits`. A mismatch occurs when the log changes in the implied and recorded factors
    differ by more than `tolerance`. Adjacent mismatches are ignored so that a single bad amount is not reported. Current
    shares need no adjustment, so the last payment (null `next_ex_date`) is compared with a factor of 1 to cover later
    splits. A mismatch right after the first payment could be a bad amount, so it requires a recorded split there.
    """
    window = Window.partitionBy("symbol").orderBy("ex_date")
    implied_factor = F.col("dividend_raw").cast("double") / F.col("dividend_adj")
    factors = adjusted.filter("dividend_raw > 0 and dividend_adj > 0").withColumn(
        "implied", implied_factor
    )
    ratios = factors.select(
        "symbol",
        "ex_date",
        F.lead("ex_date").over(window).alias("next_ex_date"),
        F.try_divide("implied", F.lead("implied", default=1.0).over(window)).alias(
            "feed_ratio"
        ),
        F.try_divide(
            "split_factor", F.lead("split_factor", default=1.0).over(window)
        ).alias("recorded_ratio"),
    )
    log_feed = F.log("feed_ratio")
    log_recorded = F.log("recorded_ratio")
    compared = ratios.withColumn("differs", F.abs(log_feed - log_recorded) > tolerance)
    is_previous_suspect = F.coalesce(
        F.lag("differs").over(window), F.abs(log_recorded) <= tolerance
    )
    is_isolated = (
        F.col("differs")
        & ~is_previous_suspect
        & ~F.lead("differs", default=False).over(window)
    )
    finding = F.when(F.abs(log_recorded) <= tolerance, "unrecorded").when(
        F.abs(log_feed) <= tolerance, "unadjusted"
    )
    mismatches = compared.withColumn("is_lone", is_isolated).filter("is_lone")
    return mismatches.select(
        *ratios.columns, finding.otherwise("different").alias("finding")
    )
