"""Alphabetical range bucketing for string columns."""

from functools import cache
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALPHABET_SIZE = len(ascii_uppercase)


@cache
def alphabetical_bucket(column: str, count: int) -> Column:
    """Assign each string to one of `count` equal-width buckets from AAA to ZZZ.

    Bucket IDs are zero-based and preserve sort order. Nulls go to bucket 0.
    """

    def lower_bound(bucket: int) -> str:
        position = bucket * _ALPHABET_SIZE**3 // count
        return "".join(
            ascii_uppercase[position // _ALPHABET_SIZE**place % _ALPHABET_SIZE]
            for place in (2, 1, 0)
        )

    def binary_search(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            F.col(column) >= lower_bound(mid), binary_search(mid, high)
        ).otherwise(binary_search(low, mid))

    return binary_search(0, count)
