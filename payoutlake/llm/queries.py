"""Run each operator on the tables in a data directory and report counts and digests instead of full text.

The directory contains `documents` (doc_id, text), `benchmark` (item_id, text), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutlake.llm.corpus import read_table
from payoutlake.llm.decontamination import decontaminate
from payoutlake.llm.embeddings import find_near_duplicate_vectors
from payoutlake.llm.licenses import scan_licenses
from payoutlake.llm.lines import remove_common_lines
from payoutlake.llm.minhash import SimilarityConfig, find_near_duplicates
from payoutlake.llm.packing import pack, explode_pieces
from payoutlake.llm.substrings import remove_repeated_passages
from payoutlake.llm.suffix_tree import fit_suffix_tree, score_documents
from payoutlake.llm.token_files import read_token_files, write_token_files
from payoutlake.llm.tokens import DEFAULT_TOKENIZER, get_tokenizer_path
from payoutlake.llm.toxicity import fit_toxicity, score_toxicity
from payoutlake.sources.scratch import create_scratch_folder


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    cleaned = remove_common_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and a digest of the matched item ids."""
    cleaned = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using two-word shingles, and whether the document is kept."""
    clustered = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and report each document's offset, token count and checksum."""
    path = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(DEFAULT_TOKENIZER),
        end_id=1,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, and a digest of the remaining bytes."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    num_spans = F.size("spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for one fifth of the documents are held out for validation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, their most restrictive terms, and the match locations."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "terms", "matches"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbor count, its near-duplicate cluster, and whether the vector is kept."""
    clustered = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under suffix tree and unigram models. One seventh is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(7) == 2
    model = fit_suffix_tree(documents.filter(~is_held_out))
    scored = score_documents(documents, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    metric_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", is_held_out.alias("held_out"), *metric_columns)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and report each piece's source, position and checksum."""
    pieces = explode_pieces(
        pack(
            read_table(spark, data_dir, "documents"),
            get_tokenizer_path(DEFAULT_TOKENIZER),
            end_id=2,
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _fold_id(num_folds: int) -> Column:
    """Hash `doc_id` into one of `num_folds` folds. Null ids map to -1, so they are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
