"""Remove boilerplate lines shared by many documents, using only Spark built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    select_key_and_text,
    stored,
    join_findings,
)
from payoutlake.llm.spans import let

_WHITE_SPACE = " \t\n\v\f\r"
_LINE_HASH_COLUMNS = ["high", "low"]


def remove_common_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping them only in the one with the largest id.

    Text is split on line feeds, and lines are normalized for comparison by trimming whitespace and lowercasing A-Z.
    Lines shorter than `min_length` characters after normalization are always kept. Replaces `text`, and adds `n_lines`
    (the original line count) and `n_dropped`.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an id count as one document, but
    each gets its own result. Rows with a null id have common lines removed but do not count toward `min_documents`.
    Texts are never truncated, other columns pass through, and empty input produces empty output.

    Lines are shuffled only as 128-bit hashes. They are pre-aggregated by line and document, so a line present in every
    document is distributed across all tasks. The join back to line positions is one that Spark can split on skew.
    """
    line_hashes = stored(_hash_lines(documents, min_length))
    line_stats = line_hashes.groupBy(*_LINE_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper")
    )
    common_lines = stored(
        line_stats.filter(F.col("count") >= min_documents).drop("count")
    )
    lines_to_drop = line_hashes.join(common_lines, _LINE_HASH_COLUMNS).filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    return join_findings(
        documents,
        lines_to_drop.groupBy(*KEY_COLUMNS).agg(
            F.collect_set("position").alias("dropped")
        ),
        _result_columns,
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    exploded = select_key_and_text(documents).select(
        *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    # `lower` is much faster than `translate` but also changes letters outside A-Z, so use it only for ASCII lines.
    lowercased = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    hashes = [
        F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS
    ]
    return trimmed.withColumn("line", lowercased).select(
        *KEY_COLUMNS, "position", *hashes
    )


def _result_columns(found: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found.dropped
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return {
        "text": F.when(found.isNull(), F.col("text")).otherwise(
            let(lines, join_remaining_lines)
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(found.dropped)).cast("long"),
    }
