"""Shared operator utilities: document keys, materializing intermediate results, and adding result columns."""

import math
import uuid
from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutlake.llm.arrays import iter_chunks
from payoutlake.session import session_settings
from payoutlake.sources.inputs import input_path
from payoutlake.sources.scratch import materialise, materialise_with_metrics

# Ids may be null or duplicated, so results are joined to documents on both the id and a hash of the text.
KEY_COLUMNS = ["doc_id", "text_hash"]

# Bytes of text a task processes at a time. The working arrays use roughly 20x as much memory.
CHUNK_BYTES = 8 << 20

# Upstream shuffle files are not needed once a table is written, even to recover from executor loss.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Fixed per-row overhead, so that empty texts also count towards the block size.
_ROW_BYTES = 100

_MAX_BROADCAST_ROWS = 1_000_000

DeriveColumnsFn = Callable[[Column], Mapping[str, Column]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory so it is computed only once."""
    with session_settings(df.sparkSession, MATERIALIZE_CONF):
        return materialise(df)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` like `stored` and collect aggregate metrics in the same pass."""
    with session_settings(df.sparkSession, MATERIALIZE_CONF):
        return materialise_with_metrics(df, **metrics)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and, if it is small, broadcast it so joins don't shuffle the text."""
    lookup_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return (
        F.broadcast(lookup_df) if metrics["count"] <= _MAX_BROADCAST_ROWS else lookup_df
    )


def document_key() -> dict[str, Column]:
    """Return the expressions that compute `KEY_COLUMNS` for a document."""
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only `KEY_COLUMNS` and `text` for each document."""
    return (
        documents.select("doc_id", "text")
        .withColumns(document_key())
        .select(*KEY_COLUMNS, "text")
    )


def document_weight_bytes() -> Column:
    """Return a document's estimated size in bytes, used to size partitions."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES


def compute_partition_count(total: int | None, size: int) -> int:
    """Return the number of partitions of `size` needed to hold `total`, with a minimum of one."""
    return max(1, math.ceil((total or 0) / size))


def assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Deduplicate by key and hash into `block`s of about `block_bytes`. Return the documents and the block count."""
    df = select_key_and_text(documents)
    key_stats = df.groupBy(*KEY_COLUMNS).agg(
        F.max(document_weight_bytes()).alias("weight"), F.count("*").alias("copies")
    )
    total_bytes, max_copies = key_stats.agg(F.sum("weight"), F.max("copies")).first()
    if max_copies != 1:
        df = df.dropDuplicates(KEY_COLUMNS)
    num_blocks = compute_partition_count(total_bytes, block_bytes)
    return (
        df.withColumn("block", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(num_blocks))),
        num_blocks,
    )


def apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a string or binary column, in chunks of about `size` bytes."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(values, size)])

    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it twice.
    return apply_in_chunks.asNondeterministic()(column)


def with_derived_columns(
    df: DataFrame, value: Column, derive_fn: DeriveColumnsFn
) -> DataFrame:
    """Add the columns that `derive_fn` builds from `value`, evaluating `value` only once."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive_fn(F.col(temp_col)))
        .drop(temp_col)
    )


def join_findings(
    df: DataFrame,
    findings: DataFrame,
    derive_fn: DeriveColumnsFn,
    join_key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join `findings` and add the columns `derive_fn` builds from the matching row (a struct, null if unmatched).

    `findings` must have at most one row per `join_key`, which defaults to the document key.
    """
    join_key, key_col, finding_col = (
        join_key or document_key(),
        temp_column_name(),
        temp_column_name(),
    )
    # Compute the key before the join so the text isn't shuffled unless it is used downstream.
    keyed_df = df.withColumn(
        key_col, F.struct(*(value.alias(column) for column, value in join_key.items()))
    )
    join_conditions = [
        F.col(key_col)[column].eqNullSafe(F.col(finding_col)[column])
        for column in join_key
    ]
    joined_df = keyed_df.join(
        findings.select(F.struct("*").alias(finding_col)), join_conditions, "left"
    )
    return joined_df.withColumns(derive_fn(F.col(finding_col))).drop(
        key_col, finding_col
    )


def rewrite_text(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace `text` with the output of `operator` and update `n_chars` if present. No columns are added."""
    temp_col = temp_column_name()
    passthrough = F.struct("*").withField("text", F.octet_length("text"))
    rewritten_df = operator(
        documents.select("doc_id", "text", passthrough.alias(temp_col))
    )
    original = F.col(temp_col)
    columns = {column: original[column] for column in documents.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(
            F.octet_length("text") != original.text, length
        ).otherwise(original.n_chars)
    return rewritten_df.select(
        *(value.alias(column) for column, value in columns.items())
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
