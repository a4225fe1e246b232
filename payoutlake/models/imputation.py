"""Impute frequencies and payment dates that are missing from the feed.

Each model is trained on the years before `held_out_from`. It predicts for payments with a missing value, and for all
payments from that year onwards, so that it can be evaluated on held-out data.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.dates import skip_weekend
from payoutlake.functions.frequency import DEFAULT_FREQUENCY
from payoutlake.functions.numbers import lower_median
from payoutlake.functions.trailing import trailing_window, cumulative_window, whole
from payoutlake.layers.silver import KEY_COLUMNS
from payoutlake.sources.scratch import materialise_with_metrics

# Gaps between payments are binned on a log2 scale, with this many bins per doubling.
_BINS_PER_DOUBLING = 2

# Payment lags drift over time, so they are estimated from only this many recent payments.
_RECENT_PAYMENTS = 7


def impute_frequencies(payments: DataFrame, held_out_from: int) -> DataFrame:
    """Predict a payment's regular frequency from the gaps between surrounding ex-dates, using naive Bayes."""
    symbol_window = Window.partitionBy("symbol").orderBy("ex_date")

    def gap_days(offset: int) -> Column:
        return F.datediff(
            F.lead("ex_date", offset).over(symbol_window),
            F.lead("ex_date", offset - 1).over(symbol_window),
        )

    def bin_gap(days: Column) -> Column:
        return F.round(F.log2(days) * _BINS_PER_DOUBLING).cast("int")

    gaps = {
        "second_last_gap": gap_days(-1),
        "last_gap": gap_days(0),
        "next_gap": gap_days(1),
        "second_next_gap": gap_days(2),
    }
    is_labelled = F.col("frequency_days").isNotNull()
    examples = payments.select(
        *KEY_COLUMNS,
        "frequency",
        (is_labelled & (F.col("ex_year") >= held_out_from)).alias("held_out"),
        F.when(
            is_labelled & (F.col("ex_year") < held_out_from), F.col("frequency")
        ).alias("known"),
        *(bin_gap(days).alias(name) for name, days in gaps.items()),
    )
    examples, metrics = materialise_with_metrics(
        examples, frequencies=F.collect_set("known")
    )
    hasher = FeatureHasher(
        inputCols=list(gaps),
        categoricalCols=list(gaps),
        numFeatures=2**14,
        outputCol="features",
    )
    examples = hasher.transform(examples)

    inference_df = examples.filter("known is null")
    prediction = F.lit(DEFAULT_FREQUENCY)
    if metrics["frequencies"]:
        classes = F.lit(sorted(metrics["frequencies"]))
        label = F.array_position(classes, F.col("known")) - 1
        training_df = examples.filter("known is not null").withColumn("label", label)
        inference_df = (
            NaiveBayes(smoothing=0.01).fit(training_df).transform(inference_df)
        )
        prediction = classes[F.col("prediction").cast("int")]
    return inference_df.select(
        *KEY_COLUMNS, "frequency", "held_out", prediction.alias("predicted_frequency")
    )


def impute_payment_dates(payments: DataFrame, held_out_from: int) -> DataFrame:
    """Predict payment dates from the median of the payer's recent known ex-date-to-payment lags, skipping weekends.

    Payments before a payer's first known lag are backfilled with it. Payers with no known lag use the market median.
    """
    window = Window.partitionBy("symbol").orderBy("ex_date")
    lags = payments.withColumn(
        "known", F.when(F.col("ex_year") < held_out_from, F.col("days_to_payment"))
    )
    rolling_median = lower_median(
        F.collect_list("known").over(trailing_window(window, _RECENT_PAYMENTS))
    )
    median_lags = lags.withColumn(
        "habit", F.when(F.col("known").isNotNull(), rolling_median)
    )
    payer_lag = F.coalesce(
        F.last("habit", ignorenulls=True).over(cumulative_window(window)),
        F.first("habit", ignorenulls=True).over(whole(window)),
    )
    estimates = median_lags.select(
        *KEY_COLUMNS, "days_to_payment", "known", payer_lag.alias("own")
    )
    estimates, metrics = materialise_with_metrics(estimates, median=F.median("known"))
    pay_date = skip_weekend(
        F.date_add("ex_date", F.coalesce("own", F.lit(int(metrics["median"] or 0))))
    )
    return estimates.filter("known is null").select(
        *KEY_COLUMNS,
        "days_to_payment",
        F.datediff(pay_date, "ex_date").alias("predicted_days"),
        pay_date.alias("predicted_payment_date"),
    )
