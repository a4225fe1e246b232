"""Payment calendars: projections, projection accuracy and business-day settlement."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.functions.dates import skip_weekend, weekday_number
from payoutlake.layers.silver import KEY_COLUMNS, filter_unflagged
from payoutlake.operators.ranking import first_per_key

# A payer is considered inactive if its last payment was more than this many intervals ago.
MAX_MISSED_INTERVALS = 2


def get_latest_payments(df: DataFrame) -> DataFrame:
    """Return the latest row per symbol by ex-date, ignoring rows with a null payment date."""
    return first_per_key(
        df.filter("payment_date is not null"),
        ["symbol"],
        [F.desc_nulls_last("ex_date")],
    )


def next_payments(silver: DataFrame) -> DataFrame:
    """Return each symbol's latest unflagged row with a payment date, plus its dates projected one interval ahead."""
    return get_latest_payments(
        filter_unflagged(silver).dropna(subset=KEY_COLUMNS)
    ).select(
        "symbol",
        F.col("ex_date").alias("latest_ex_date"),
        F.col("payment_date").alias("latest_payment_date"),
        F.col("dividend_adj").alias("expected_amount"),
        "frequency",
        F.date_add("ex_date", "frequency_days").alias("next_ex_date"),
        F.date_add("payment_date", "frequency_days").alias("next_payment_date"),
    )


def horizon_end_date(today: date, months: int) -> Column:
    """Return the inclusive end date of a horizon of `months` months starting on `today`."""
    return F.date_sub(F.add_months(F.lit(today), months), 1)


def project_payments(payments: DataFrame, today: date, months: int = 12) -> DataFrame:
    """Project `months` months ahead by repeating each active payer's latest payment at its regular interval."""
    interval = F.col("frequency_days")
    step = F.col("step")
    elapsed_days = F.datediff(F.lit(today), "payment_date")
    first_step = F.greatest(F.ceil(elapsed_days / interval), F.lit(1)).cast("int")
    last_step = F.floor(
        F.datediff(horizon_end_date(today, months), "payment_date") / interval
    ).cast("int")
    active = get_latest_payments(payments).filter(
        (elapsed_days <= interval * MAX_MISSED_INTERVALS) & (first_step <= last_step)
    )
    return active.withColumn(
        "step", F.explode(F.sequence(first_step, last_step))
    ).select(
        "symbol",
        step,
        F.date_add("ex_date", step * interval).alias("ex_date"),
        F.date_add("payment_date", step * interval).alias("payment_date"),
        F.col("dividend_adj").alias("expected_amount"),
        "frequency",
        (step * interval - elapsed_days).alias("days_until_payment"),
    )


def compute_projection_errors(payments: DataFrame) -> DataFrame:
    """Compute next-payment projection errors by frequency and year. A positive error means later than projected."""
    window = Window.partitionBy("symbol").orderBy("ex_date")
    errors = payments.filter("payment_date is not null").withColumns(
        {
            "error": F.datediff(F.lead("payment_date").over(window), "payment_date")
            - F.col("frequency_days"),
            "is_flat": F.lead("dividend_adj").over(window) == F.col("dividend_adj"),
        }
    )

    def decimal_mean(days: Column) -> Column:
        return (F.sum(days).cast("decimal(20,0)") / F.count("*")).cast("decimal(14,4)")

    groups = errors.filter("error is not null").groupBy("frequency", "ex_year")
    return groups.agg(
        F.count("*").alias("pairs"),
        F.count_if(F.abs("error") <= 7).alias("within_week"),
        F.count_if("is_flat").alias("same_amount"),
        decimal_mean(F.col("error")).alias("mean_error_days"),
        decimal_mean(F.abs("error")).alias("mean_abs_error_days"),
    )


def build_settlement_calendar(
    calendar: DataFrame, securities: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Roll payments due on non-business days to the exchange's next business day and add a declaration status."""
    payments = calendar.dropna(subset=["symbol", "payment_date"]).withColumn(
        "weekday", skip_weekend(F.col("payment_date"))
    )
    with_exchange = payments.join(
        securities.select("symbol", "exchange"), "symbol", "left"
    )
    status = F.when(F.col("is_projected"), "projected").when(
        F.col("declaration_date").isNotNull(), "declared"
    )
    return with_exchange.join(
        _get_exchange_reopen_dates(holidays), ["exchange", "weekday"], "left"
    ).select(
        "symbol",
        "ex_date",
        "is_projected",
        "exchange",
        "payment_date",
        F.coalesce("reopens_on", "weekday").alias("settle_date"),
        "expected_amount",
        status.otherwise("undeclared").alias("status"),
    )


def _get_exchange_reopen_dates(holidays: DataFrame) -> DataFrame:
    # Gaps and islands: weekday number minus row number is constant across consecutive weekday holidays.
    day = F.col("holiday_date")
    closure_id = weekday_number(day) - F.row_number().over(
        Window.partitionBy("exchange").orderBy(day)
    )
    weekday_holidays = (
        holidays.filter(skip_weekend(day) == day)
        .distinct()
        .withColumn("closure", closure_id)
    )
    closures = weekday_holidays.withColumn(
        "last_closed", F.max(day).over(Window.partitionBy("exchange", "closure"))
    )
    return closures.select(
        "exchange",
        day.alias("weekday"),
        skip_weekend(F.date_add("last_closed", 1)).alias("reopens_on"),
    )
