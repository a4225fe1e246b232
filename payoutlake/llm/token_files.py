"""Read and write compressed files of token ids, sorted by document id.

A token file directory contains three Parquet tables:

    code/       `token_id` and `bits`: the code lengths that define a canonical Huffman code
    documents/  one file per `shard` and one row per document: `doc_id`, its token `offset` in the shard, `n_tokens`,
                the encoded ids (`data`), and the bit offset of each block (`checkpoints`)
    shards/     `shard` and `shard_start`, its global token offset. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payoutlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    iter_batch_chunks,
    unpack_binary,
)
from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    MATERIALIZE_CONF,
    select_key_and_text,
    stored,
)
from payoutlake.llm.huffman import BLOCK_TOKENS, HuffmanCode, block_counts, code_lengths
from payoutlake.llm.tokens import ID_TYPE, TextEncoder
from payoutlake.session import session_settings
from payoutlake.sources.scratch import create_scratch_folder, scratch_scope

_CHUNK_BYTES = 1 << 19
_TOKENIZED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(KEY_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }
)

# The tokenizer and its cache leave less worker memory for Arrow batches.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to the new directory `path`.

    The Huffman code is optimal for the corpus-wide token counts, subject to a maximum code length of `max_bits`.

    Null or empty text produces only `end_id`. Every row is written: rows that share an id are ordered by text hash, and
    null ids sort last. Text is never truncated, other columns are dropped, and empty input produces files with no
    documents.

    Only the token counts, one per vocabulary id, are collected to the driver. Documents are encoded before the single
    shuffle that sorts them, so that it moves compressed data.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    staging_dir = create_scratch_folder(spark)
    with scratch_scope(), session_settings(spark, _SMALL_BATCH_SETTINGS):
        tokenized = stored(_tokenize_documents(documents, encoder))
        lengths = code_lengths(
            _collect_token_counts(tokenized, encoder.id_count), max_bits
        )
        _encode_token_ids(
            tokenized, HuffmanCode(lengths), encoder.id_type
        ).write.parquet(staging_dir, mode="append")

    code_table = pa.table(
        {"token_id": np.arange(len(lengths)), "bits": lengths.astype(np.int8)}
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")
    with session_settings(spark, MATERIALIZE_CONF | _SMALL_BATCH_SETTINGS):
        _assign_shards(spark.read.parquet(staging_dir)).write.parquet(
            f"{path}/documents", compression="snappy"
        )

    shard_sizes = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 1 << 62
) -> DataFrame:
    """Read the token files at `path`, returning `doc_id`, `start` (the global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only tokens at corpus positions in [`start`, `stop`) are
    returned, and only the blocks that contain them are decoded.
    """
    lengths = (
        spark.read.parquet(f"{path}/code")
        .toArrow()
        .sort_by("token_id")["bits"]
        .to_numpy()
    )
    code = HuffmanCode(lengths.astype(np.uint8))
    documents = spark.read.parquet(f"{path}/documents").join(
        spark.read.parquet(f"{path}/shards"), "shard"
    )
    docs_with_start = documents.withColumn(
        "start", F.col("shard_start") + F.col("offset")
    )
    docs_in_range = docs_with_start.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )

    return docs_in_range.mapInArrow(
        lambda batches: (
            _decode_batch(chunk, code, start, stop)
            for chunk in iter_batch_chunks(batches, "data", _CHUNK_BYTES)
        ),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize_documents(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Tokenize each document into `ids`. Each task also emits one extra row containing only its token `counts`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(encoder.id_count, np.int64)
        for chunk in iter_batch_chunks(batches, "text", _CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            counts += np.bincount(ids, minlength=len(counts))
            yield pa.record_batch(
                [
                    *chunk.select(KEY_COLUMNS).columns,
                    pack_binary(ids, offsets),
                    pa.nulls(len(chunk)),
                ],
                _TOKENIZED_SCHEMA,
            )
        yield pa.RecordBatch.from_pylist([{"counts": counts}], _TOKENIZED_SCHEMA)

    return select_key_and_text(documents).mapInArrow(
        tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
    )


def _collect_token_counts(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    partial_counts = tokenized.select(
        F.posexplode("counts").alias("token_id", "count")
    ).where("count > 0")
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_token_ids(
    tokenized: DataFrame, code: HuffmanCode, id_type: np.dtype
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "ids", _CHUNK_BYTES):
            ids, offsets = unpack_binary(chunk["ids"], id_type)
            (data, byte_offsets, checkpoints), doc_lengths = code.encode(
                ids, offsets
            ), np.diff(offsets)
            encoded_columns = {
                "n_tokens": doc_lengths,
                "checkpoints": to_list_array(
                    checkpoints, lengths_to_offsets(block_counts(doc_lengths))
                ),
                "data": pack_binary(data, byte_offsets),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in KEY_COLUMNS} | encoded_columns
            )

    documents = tokenized.where("ids is not null").drop("counts")
    schema = "doc_id long, text_hash long, n_tokens long, checkpoints array<long>, data binary"
    return documents.mapInArrow(encode, schema)


def _assign_shards(encoded_docs: DataFrame) -> DataFrame:
    def with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
            yield batch.append_column("offset", pa.array(offsets[:-1]))
            next_offset = offsets[-1]

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        encoded_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    docs_with_offsets = sorted_docs.mapInArrow(
        with_offsets, f"{sorted_docs.schema.toDDL()}, offset long"
    )
    return docs_with_offsets.withColumn("shard", F.spark_partition_id())


def _decode_batch(
    documents: pa.RecordBatch, code: HuffmanCode, start: int, stop: int
) -> pa.RecordBatch:
    data, byte_offsets = unpack_binary(documents["data"])
    doc_starts = documents["start"].to_numpy()
    doc_lengths = documents["n_tokens"].to_numpy()
    slice_starts = np.maximum(doc_starts, start)
    slice_ends = np.minimum(doc_starts + doc_lengths, stop)
    blocks_per_doc = block_counts(doc_lengths)

    doc_idx = segment_ids(blocks_per_doc)
    block_starts = doc_starts[doc_idx] + BLOCK_TOKENS * concat_ranges(0, blocks_per_doc)
    decode_counts = np.clip(slice_ends[doc_idx] - block_starts, 0, BLOCK_TOKENS) * (
        block_starts + BLOCK_TOKENS > start
    )
    ids = code.decode(
        data,
        8 * byte_offsets[doc_idx] + documents["checkpoints"].flatten().to_numpy(),
        decode_counts,
    )
    before_start_idx = concat_ranges(
        lengths_to_offsets(decode_counts)[:-1],
        np.clip(start - block_starts, 0, decode_counts),
    )
    packed_ids = pack_binary(
        np.delete(ids, before_start_idx).astype(ID_TYPE, copy=False),
        lengths_to_offsets(slice_ends - slice_starts),
    )
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "start": slice_starts,
            "n_tokens": slice_ends - slice_starts,
            "ids": packed_ids,
        }
    )
