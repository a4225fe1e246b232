"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

SYLLABLES = ["ka", "lo", "mi", "ter", "su", "né", "ba", "ro", "Üx", "din", "pe", "qua"]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "one",
    "a\x00b c\x00",
    "İ ẞ Σ J̌   x y 語 🙂🙂",
    "...!?",
]


def words(seed: int, count: int) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def with_edge_case_rows(texts: list[str]) -> Rows:
    """Assign random IDs to `texts` and the edge-case texts, adding a duplicate row and duplicate, large and null IDs."""
    ids = random.Random(0).sample(
        range(-5, 5 * len(texts) + 50), len(texts) + len(EDGE_CASE_TEXTS)
    )
    rows = list(zip(ids, [*texts, *EDGE_CASE_TEXTS], strict=True))
    return [
        *rows,
        rows[0],
        (ids[0], texts[-1]),
        (2**62, texts[1]),
        (None, texts[0]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Rows, id_column: str = "doc_id") -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def assert_same_rows(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `result_df` contains exactly the `expected` rows, ignoring order."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows)
        for rows in (result_df.collect(), expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {sorted(actual_counts - expected_counts)[:3]}\nmissing: {sorted(expected_counts - actual_counts)[:3]}"


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def find_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. `edges` are pairs of row indices."""
    component_ids = list(ids)
    while pending_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
