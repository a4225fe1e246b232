"""Join helpers for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.operators.skew import HotKeys

# Maximum number of Bloom filter rows (word index and bitmask), regardless of how many keys are added.
_SIEVE_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the key columns of `left`. Supports inner and all left join types."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_match(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by whether their key occurs in `lookup`, using null-safe equality."""
    lookup_keys = lookup.select(*key)
    return join_null_safe(df, lookup_keys, key, "left_semi"), join_null_safe(
        df, lookup_keys, key, "left_anti"
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may occur in `lookup` (null-safe) and rows whose key definitely does not.

    Avoids shuffling `df` by probing a Bloom filter of bounded size, which requires identical key types on both sides.
    The false positive rate grows with the number of keys in `lookup`.
    """
    key_hash = F.xxhash64(*key)

    def build_mask(shift: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.shiftright(key_hash, shift), 64).cast("int"),
        )

    word_index = F.pmod(key_hash, _SIEVE_WORDS)
    mask = build_mask(32).bitwiseOR(build_mask(40))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `left` by `spread_by` to distribute them across tasks.

    Only the hot-key rows of `right` are replicated, once per salt value. Adaptive query execution splits partitions
    by join input size; salting also handles joins whose cost is dominated by their output size.
    """
    if hot_keys is None:
        return left.join(right, list(key), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys.rows, list(hot_keys.key), "left")
            .withColumn("_salt", salt)
            .drop("pieces")
        )

    num_salts = F.coalesce("pieces", F.lit(1))
    salted_left = add_salt(left, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*key, "_salt"], how).drop("_salt")
