"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination and packing.

Each stage takes the session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. All stages except the last preserve their input columns, regardless of name. Handling of nulls,
duplicate IDs and empty or long texts follows the underlying operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from payoutlake.llm.corpus import read_table, rewrite_text, stored
from payoutlake.llm.decontamination import decontaminate
from payoutlake.llm.lines import remove_common_lines
from payoutlake.llm.minhash import drop_near_duplicates
from payoutlake.llm.packing import pack, explode_pieces
from payoutlake.llm.tokens import DEFAULT_TOKENIZER, get_tokenizer_path
from payoutlake.llm.toxicity import drop_toxic, fit_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels. Keeps all rows if there are no toxic examples."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from all but one of them. Documents left empty are retained."""
    return rewrite_text(docs, remove_common_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and near duplicates (80% similarity on five-word shingles), keeping one per group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the document text. Documents left empty are retained."""
    return rewrite_text(
        docs, lambda df: decontaminate(df, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences. Returns one row per piece, with its token IDs and position."""
    return explode_pieces(pack(docs, get_tokenizer_path(DEFAULT_TOKENIZER), end_id=2))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
