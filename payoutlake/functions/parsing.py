"""Parsers for the feed's string columns. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payoutlake.functions.frequency import FREQUENCIES

AMOUNT_TYPE = "decimal(12,6)"
TOTAL_TYPE = "decimal(22,6)"
RATIO_TYPE = "decimal(18,10)"
PERCENT_TYPE = "decimal(19,6)"


def normalise_symbol(text: Column) -> Column:
    """Trim and uppercase a ticker symbol."""
    return F.upper(F.trim(text))


def normalise_frequency(text: Column) -> Column:
    """Trim a frequency label and capitalise each space-separated word: 'SEMI-ANNUAL' becomes 'Semi-annual'."""
    return F.when(text.isin(*FREQUENCIES), text).otherwise(F.initcap(F.trim(text)))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format.

    Parsing by pattern raises and catches an exception for each of the feed's many empty dates. A cast avoids that, but
    also accepts '2024-1-5' or a trailing time, so the format is validated first.
    """
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a per-share amount. A sign, padding and an exponent are allowed; extra decimal places round half-up."""
    return _parse_decimal(text, AMOUNT_TYPE)


def ratio_to_pct(text: Column) -> Column:
    """A ratio such as '0.0042955326' as a percentage with six places, 0.429553."""
    return (_parse_decimal(text, RATIO_TYPE) * 100).cast(PERCENT_TYPE)


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return whether `text` is non-blank but failed to parse. Never null."""
    return text.isNotNull() & parsed.isNull() & (F.trim(text) != "")


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Even try_cast fails the job on '1e2147483647' or '1e-999999999'. Capping the exponent gives the same null or zero.
    has_exponent = text.contains("e") | text.contains("E")
    sanitised = F.when(
        has_exponent, F.regexp_replace(text, r"(?<=[eE][+-]?)0*+\p{Nd}{4,}", "999")
    ).otherwise(text)
    return sanitised.try_cast(decimal_type)
