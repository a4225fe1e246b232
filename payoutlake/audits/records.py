"""Data quality audits of silver: flag reasons and anomalies in unflagged rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.quality import any_of, flag_reasons
from payoutlake.functions.trailing import cumulative_window, whole
from payoutlake.layers.silver import KEY_COLUMNS, payments
from payoutlake.operators.joins import join_null_safe
from payoutlake.operators.ranking import top_n_per_key
from payoutlake.sources.scratch import materialise

MEDIAN_TYPE = "decimal(22,8)"


def count_flag_reasons(silver: DataFrame) -> DataFrame:
    """Count the rows matching each flag reason, and the unflagged incomplete rows, by year and source."""
    is_incomplete = any_of(
        F.col(name).isNull() for name in (*KEY_COLUMNS, "dividend_adj")
    )
    return silver.groupBy("ex_year", "_source").agg(
        F.count("*").alias("row_count"),
        F.count_if("dq_flag").alias("flagged"),
        *(
            F.count_if(condition).alias(reason)
            for reason, condition in flag_reasons().items()
        ),
        F.count_if(~F.col("dq_flag") & is_incomplete).alias("unflagged_incomplete"),
    )


def find_payment_gaps(silver: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Find gaps between consecutive payments that exceed `tolerance` times the expected interval.

    A gap shifts every metric based on row offsets. `flagged_between` shows whether excluding flagged rows caused it.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("ex_date")
    with_flag_counts = silver.withColumn(
        "flags", F.count_if("dq_flag").over(cumulative_window(symbol_window))
    )
    with_next_payment = payments(with_flag_counts).withColumns(
        {
            "next_ex_date": F.lead("ex_date").over(symbol_window),
            "flagged_between": F.lead("flags").over(symbol_window) - F.col("flags"),
        }
    )
    gap_days = F.datediff("next_ex_date", "ex_date")
    expected_days = F.col("frequency_days")
    return with_next_payment.filter(gap_days > expected_days * tolerance).select(
        *KEY_COLUMNS,
        "next_ex_date",
        "frequency",
        gap_days.alias("gap_days"),
        (F.round(gap_days / expected_days) - 1).cast("int").alias("missed_payments"),
        "flagged_between",
    )


def find_shifted_date_duplicates(
    payments_df: DataFrame, max_days: int = 5
) -> DataFrame:
    """Find dividends duplicated by an ex-date shift of up to `max_days`. The newer record is reported as kept.

    A symbol has at most one row per day, so a payment has at most `max_days` later duplicates, all in one window frame.
    """
    lookahead = (
        Window.partitionBy("symbol", "payment_date")
        .orderBy(F.unix_date("ex_date"))
        .rangeBetween(1, max_days)
    )
    record = F.struct("_ingested_at", "ex_date", "dividend_adj")
    candidates = payments_df.filter("payment_date is not null").withColumn(
        "twins", F.collect_list(record).over(lookahead)
    )
    latest = F.greatest(record, "twin")
    stale = F.least(record, "twin")
    return candidates.withColumn("twin", F.explode("twins")).select(
        "symbol",
        latest["ex_date"].alias("kept_ex_date"),
        stale["ex_date"].alias("stale_ex_date"),
        "payment_date",
        latest["dividend_adj"].alias("kept_amount"),
        stale["dividend_adj"].alias("stale_amount"),
    )


def find_yield_outliers(
    payments_df: DataFrame, mad_threshold: int = 10, min_payments: int = 8
) -> DataFrame:
    """Find payments whose yield is over `mad_threshold` median absolute deviations (MAD) from the symbol's median."""
    with_median = _with_median(
        payments_df.filter("yield_pct is not null"), "yield_pct", "median_yield"
    )
    abs_deviation = F.abs(F.col("yield_pct") - F.col("median_yield")).cast(MEDIAN_TYPE)
    with_mad = _with_median(
        with_median.withColumn("distance", abs_deviation),
        "distance",
        "median_deviation",
    )
    mad = F.col("median_deviation")
    is_outlier = (
        (F.col("_values") >= min_payments)
        & (mad > 0)
        & (F.col("distance") > mad * mad_threshold)
    )
    return with_mad.filter(is_outlier).select(
        *KEY_COLUMNS, "yield_pct", "median_yield", mad
    )


def stratified_sample(silver: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` rows per year and quality flag, weighted by the inverse sampling fraction.

    Rows are ranked by a hash of the seed and their key, so the sample doesn't depend on row order or partitioning.
    """
    strata = ["ex_year", "dq_flag"]
    silver = materialise(
        silver.select(
            *strata, *KEY_COLUMNS, "dividend_adj", "dividend_raw", "_batch_id"
        )
    )
    hashed = silver.withColumn("lot", F.xxhash64(F.lit(seed), *KEY_COLUMNS))
    sampled = top_n_per_key(hashed, strata, ["lot", *KEY_COLUMNS], sample_size, "draw")
    stratum_sizes = silver.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return join_null_safe(sampled, stratum_sizes, strata).select(
        *strata,
        "draw",
        *KEY_COLUMNS,
        "dividend_adj",
        "dividend_raw",
        "_batch_id",
        "stratum_rows",
        weight.alias("weight"),
    )


def _with_median(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
    # Spark's built-in median casts to double; averaging the middle rows keeps decimals exact.
    window = Window.partitionBy("symbol").orderBy(value_column)
    ranked = df.withColumns(
        {
            "_rank": F.row_number().over(window),
            "_values": F.count("*").over(whole(window)),
        }
    )
    middle_value = F.when(
        (F.col("_rank") * 2 - F.col("_values")).between(0, 2), F.col(value_column)
    )
    return ranked.withColumn(
        output_column, F.avg(middle_value).over(whole(window)).cast(MEDIAN_TYPE)
    )
