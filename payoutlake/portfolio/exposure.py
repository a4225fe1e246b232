"""Portfolio income concentration and exposure to dividend cuts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.portfolio.holdings import compute_entitlements, compute_holdings


def compute_income_exposure(
    payers: DataFrame, trades: DataFrame, today: date, risk_threshold: float = 0.5
) -> DataFrame:
    """Compute annual income, concentration and cut risk for each portfolio's holdings at the start of `today`.

    `payers` contains each `symbol`'s annual `total` per share and a nullable `cut_probability`.
    `effective_payers` is the number of equally weighted holdings with the same concentration (the inverse Herfindahl
    index). `income_at_risk` weights each holding's income by its cut probability, and `risky_payers` counts holdings
    with a probability of at least `risk_threshold`.
    """
    entitlements = compute_entitlements(
        compute_holdings(trades), payers, F.lit(today), today
    )
    income = F.col("income")
    cut_probability = F.col("cut_probability")
    # Limit operand precision so that Spark doesn't reduce the scale of the product.
    shares = F.col("shares_held").cast("decimal(22,4)")
    per_share = F.col("total").cast("decimal(15,6)")
    position_income = entitlements.withColumn("income", shares * per_share)
    total_income = F.sum(income).cast("double")
    top_payer = F.max(F.struct(income, "symbol"))
    return position_income.groupBy("portfolio_id").agg(
        F.count("*").alias("payers"),
        F.sum(income).alias("annual_income"),
        top_payer["symbol"].alias("top_symbol"),
        (top_payer["income"] / total_income).alias("top_share"),
        (total_income * total_income / F.sum(F.pow(income, 2))).alias(
            "effective_payers"
        ),
        F.zeroifnull(F.sum(income * cut_probability)).alias("income_at_risk"),
        F.count_if(cut_probability >= risk_threshold).alias("risky_payers"),
    )
