"""Predict next year's dividend cut risk and annual total.

Both models are trained on all earlier years of all payers, using each year's features to predict the following year.
Features are backward-looking and the base year's outcome is excluded from training, so later payments affect only the
actual-outcome column and cannot leak into the predictions.
"""

from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.dates import DAYS_PER_YEAR
from payoutlake.functions.numbers import clamp, log_ratio, lower_median
from payoutlake.functions.trailing import trailing_window
from payoutlake.sources.scratch import materialise_with_metrics

# An annual total below this fraction of the previous year's total counts as a cut.
CUT_THRESHOLD_RATIO = Decimal("0.8")

# An annual log change of at least this magnitude indicates an event such as a cut or a split rather than growth.
_OUTLIER_CHANGE_THRESHOLD = 0.15

# Round scores so that they don't depend on Spark's floating-point summation order.
_DECIMAL_PLACES = 6


def predict_cut_risk(payments: DataFrame, base_year: int) -> DataFrame:
    """Predict the probability of a cut in the following year for symbols that paid in `base_year` and the year before.

    Uses logistic regression. Returns `symbol`, `total`, `was_cut` (the actual outcome) and `cut_probability`.
    """
    features = {
        "shortfall": clamp(log_ratio("total", "run_rate"), 0, 0.5),
        "overdue": clamp(F.col("idle_days") > F.col("gap") * 1.2, 0, 1),
        "high_yield": clamp(F.log(F.col("run_rate") / F.col("price") / 0.03), 0, 1.5),
        "price_fall": clamp(log_ratio("prior_price", "last_price"), 0, 0.7),
        "stalled": clamp(F.col("growth") <= 0, 0, 1),
        "erratic": clamp(F.col("erratic"), 0, 1),
    }
    was_cut = F.zeroifnull("next_total") < F.col("total") * CUT_THRESHOLD_RATIO
    scored = _fit_and_predict(
        _build_annual_features(payments, base_year),
        base_year,
        features,
        was_cut.cast("double"),
        "binomial",
    )
    return scored.select(
        "symbol",
        "total",
        was_cut.alias("was_cut"),
        F.col("prediction").alias("cut_probability"),
    )


def forecast_annual_totals(payments: DataFrame, base_year: int) -> DataFrame:
    """Forecast the following year's total for symbols that paid in `base_year` and the year before.

    The forecast is the current run rate times a predicted growth factor. Outlier years are excluded from training so
    that extreme events don't skew the estimate of the typical outcome. Returns `symbol`, `total`,
    `next_total` (the actual outcome) and `forecast`.
    """
    features = {
        "trend": clamp(F.col("trend"), -1, 1),
        "growth": clamp(F.coalesce(_null_if_outlier(F.col("growth")), "trend"), -1, 1),
        "raised_already": clamp(
            _null_if_outlier(log_ratio("run_rate", "total")), -1, 1
        ),
        "stalled": clamp(F.col("growth") <= 0, 0, 1),
    }
    growth = _null_if_outlier(log_ratio("next_total", "run_rate"))
    scored = _fit_and_predict(
        _build_annual_features(payments, base_year),
        base_year,
        features,
        growth,
        "gaussian",
    )
    return scored.select(
        "symbol",
        "total",
        "next_total",
        (F.col("run_rate") * F.exp("prediction")).alias("forecast"),
    )


def _build_annual_features(payments: DataFrame, base_year: int) -> DataFrame:
    """Build features for each symbol and year up to `base_year` that follows a paying year. Only `next_total` looks ahead."""
    amount = F.col("dividend_adj").cast("double")
    year = F.col("ex_year")
    gap_days = F.datediff(
        "ex_date",
        F.lag("ex_date").over(Window.partitionBy("symbol").orderBy("ex_date")),
    )
    # The feed has no prices, so derive the implied price from the yield.
    implied_price = F.when(F.col("yield_pct") > 0, amount * 100 / F.col("yield_pct"))
    annual_stats = (
        payments.withColumns({"gap": gap_days, "price": implied_price})
        .groupBy("symbol", year)
        .agg(
            F.count("*").alias("count"),
            F.sum("dividend_adj").alias("total"),
            lower_median(F.collect_list(amount)).alias("typical"),
            F.max_by(amount, "ex_date").alias("latest"),
            (-lower_median(F.collect_list(-F.col("gap")))).alias("gap"),
            (365 - F.dayofyear(F.max("ex_date"))).alias("idle_days"),
            lower_median(F.collect_list("price")).alias("price"),
            F.max_by("price", "ex_date").alias("last_price"),
        )
    )

    symbol_window = Window.partitionBy("symbol").orderBy(year)
    median_amount = F.col("typical")
    latest_amount = F.col("latest")
    regular_amount = F.when(
        latest_amount > median_amount * 1.5, median_amount
    ).otherwise(latest_amount)
    annual_features = annual_stats.withColumns(
        {
            "run_rate": regular_amount
            * F.greatest(F.round(DAYS_PER_YEAR / F.col("gap")), F.lit(1)),
            "follows_on": F.lag(year).over(symbol_window) == year - 1,
            "growth": log_ratio(
                median_amount, F.lag(median_amount).over(symbol_window)
            ),
            "prior_price": F.lag("price").over(symbol_window),
            "count_changed": (
                F.col("count") != F.lag("count").over(symbol_window)
            ).cast("int"),
            "next_total": F.when(
                F.lead(year).over(symbol_window) == year + 1,
                F.lead("total").over(symbol_window),
            ),
        }
    )
    recent_window = trailing_window(symbol_window, 5)
    return annual_features.filter(
        F.col("follows_on") & (year <= base_year)
    ).withColumns(
        {
            "trend": F.avg(_null_if_outlier(F.col("growth"))).over(recent_window),
            "erratic": F.avg("count_changed").over(recent_window),
        }
    )


def _null_if_outlier(log_change: Column) -> Column:
    return F.when(F.abs(log_change) < _OUTLIER_CHANGE_THRESHOLD, log_change)


def _fit_and_predict(
    annual_df: DataFrame,
    base_year: int,
    features: dict[str, Column],
    label: Column,
    family: str,
) -> DataFrame:
    """Fit a generalised linear model on earlier years and return the `base_year` rows with a `prediction` column."""
    examples = annual_df.select(
        "symbol",
        "ex_year",
        "total",
        "next_total",
        "run_rate",
        F.when(F.col("ex_year") < base_year, label).alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples, label_range = materialise_with_metrics(
        examples, least=F.min("label"), greatest=F.max("label")
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    inference_df = examples.filter(F.col("ex_year") == base_year)
    if label_range["least"] == label_range["greatest"]:
        # Predict a constant when there are no training labels or all of them are identical.
        return inference_df.withColumn("prediction", F.lit(label_range["least"] or 0.0))
    model = GeneralizedLinearRegression(family=family, regParam=1e-5, tol=1e-3).fit(
        examples.dropna(subset=["label"])
    )
    return model.transform(inference_df).withColumn(
        "prediction", F.round("prediction", _DECIMAL_PLACES)
    )
