"""Detect license notices anywhere in a text, using only Spark built-in functions.

Each template is split into chunks of at most `PIECE_SHINGLES` shingles. For chunks of n shingles, the text is scanned
with sliding windows of size 3n and stride n, so any span of 2n positions falls within one window. MinHash LSH matches
windows to chunks, and the resulting candidate templates are verified by exact containment.

Shingles that appear in no template cannot contribute to containment, so they are filtered out before windowing. This
can only increase a window's similarity to a chunk, and it leaves most windows empty.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    select_key_and_text,
    stored,
    materialize_with_metrics,
    join_findings,
)
from payoutlake.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES, TERMS
from payoutlake.operators.joins import join_null_safe

SHINGLE_WORDS = 3
PIECE_SHINGLES = 16
BAND_WIDTH = 2

# Window size as a multiple of the length of the chunk or template being matched.
_WINDOW_FACTOR = 3
_MAX_BROADCAST_SHINGLES = 1_000_000


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Find text spans that contain at least `min_containment` of a license template's word shingles.

    Matching ignores case and punctuation. When licenses of the same family overlap, such as two versions of one
    license, the better match is kept. Adds `licenses` (sorted names), `terms` (the most restrictive terms, or null) and
    `matches` (every notice, with its license, containment and word range; matches of one template never overlap).
    `miss_rate` bounds the worst-case probability that candidate retrieval misses a match.

    `templates` follows `TEMPLATE_SCHEMA` and defaults to the built-in templates for common licenses. A template that is
    null or shorter than three words never matches. Null or empty text has no license. Rows are evaluated independently,
    regardless of id. Texts are never truncated, other columns pass through, and empty input produces empty output.
    """
    templates = (
        builtin_templates(documents.sparkSession) if templates is None else templates
    )
    template_shingles, metrics = materialize_with_metrics(
        _template_shingles(templates), count=F.count("*")
    )
    chunks = _split_templates(template_shingles)
    vocabulary = _build_vocabulary(chunks)
    if metrics["count"] <= _MAX_BROADCAST_SHINGLES:
        vocabulary = F.broadcast(vocabulary)
    doc_shingles = stored(
        _explode_shingles(select_key_and_text(documents), *KEY_COLUMNS).join(
            vocabulary, "shingle"
        )
    )

    num_bands = band_count(min_containment, miss_rate)
    index = stored(
        chunks.select(
            "template", F.explode(_lsh_band_keys(num_bands)).alias("band")
        ).distinct()
    )
    probes = _build_candidate_windows(doc_shingles, min_containment).select(
        *KEY_COLUMNS, F.explode(_lsh_band_keys(num_bands)).alias("band")
    )
    candidates = probes.join(index, "band").select(*KEY_COLUMNS, "template").distinct()
    return join_findings(
        documents,
        stored(
            _find_best_matches(
                doc_shingles, candidates, template_shingles, min_containment
            )
        ),
        _result_columns,
    )


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates for common licenses."""
    column_names = StructType.fromDDL(TEMPLATE_SCHEMA).names
    return spark.createDataFrame(
        pa.table(list(zip(*TEMPLATES, strict=True)), column_names)
    )


def band_count(min_containment: float, miss_rate: float) -> int:
    """Return the LSH band count needed to retrieve a chunk from a window otherwise full of other templates' shingles."""
    min_similarity = min_containment / (_WINDOW_FACTOR + 1 - min_containment)
    return math.ceil(math.log(miss_rate) / math.log(1 - min_similarity**BAND_WIDTH))


def _explode_shingles(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each text into one row per `position`, with the hashed `shingle` at that position."""
    words = df.select(
        *columns, F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words")
    )
    words = words.withColumn("words", F.array_remove("words", ""))
    num_shingles = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    shingles = F.arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(SHINGLE_WORDS))
    )
    exploded = words.select(
        *columns, F.posexplode(shingles).alias("position", "shingle")
    )
    return exploded.withColumn("shingle", F.xxhash64("shingle"))


def _template_shingles(templates: DataFrame) -> DataFrame:
    """Return the shingles of each `template`, with its total (`length`) and distinct (`size`) shingle counts."""
    metadata_columns = ["license", "family", "terms"]
    with_ids = (
        templates.select(*metadata_columns, "text")
        .distinct()
        .withColumn("template", F.xxhash64(*metadata_columns, "text"))
    )
    by_template = Window.partitionBy("template")
    return _explode_shingles(with_ids, "template", *metadata_columns).withColumns(
        {
            "length": F.count("*").over(by_template),
            "size": F.size(F.collect_set("shingle").over(by_template)),
        }
    )


def _split_templates(template_shingles: DataFrame) -> DataFrame:
    """Split templates into near-equal chunks, each with its `shingles` and its number of positions as `stride`."""
    chunk_id = F.floor(
        F.col("position") * F.ceil(F.col("length") / PIECE_SHINGLES) / F.col("length")
    )
    aggregations = F.count("*").alias("stride"), F.collect_set("shingle").alias(
        "shingles"
    )
    return template_shingles.groupBy("template", chunk_id).agg(*aggregations)


def _build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Map each `shingle` to its chunks' `scales`: pairs of `stride` and that stride's minimum chunk size (`least`)."""
    min_size = F.min(F.size("shingles")).over(Window.partitionBy("stride"))
    shingles = chunks.withColumn("least", min_size).withColumn(
        "shingle", F.explode("shingles")
    )
    return shingles.groupBy("shingle").agg(
        F.collect_set(F.struct("stride", "least")).alias("scales")
    )


def _covering_window_ids(stride_column: str) -> Column:
    """Explode each `position` into the ids of the sliding windows that cover it."""
    last_window_id = F.floor(F.col("position") / F.col(stride_column))
    return F.explode(F.sequence(last_window_id - _WINDOW_FACTOR + 1, last_window_id))


def _build_candidate_windows(
    doc_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Collect the `shingles` of each sliding window, keeping only windows with enough to match a chunk."""
    windowed = doc_shingles.select("*", F.inline("scales")).withColumn(
        "window", _covering_window_ids("stride")
    )
    windows = windowed.groupBy(*KEY_COLUMNS, "stride", "least", "window").agg(
        F.collect_set("shingle").alias("shingles")
    )
    return windows.filter(F.size("shingles") / F.col("least") >= min_containment)


def _lsh_band_keys(num_bands: int) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles", lambda shingle: F.xxhash64(band * BAND_WIDTH + row, shingle)
            )
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(*(min_hash(band, row) for row in range(BAND_WIDTH)))

    return F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)


def _find_best_matches(
    doc_shingles: DataFrame,
    candidates: DataFrame,
    template_shingles: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Collect each document's template matches, dropping those overlapped by a better match of the same family."""
    verified = _group_overlapping_spans(
        _find_match_spans(doc_shingles, candidates, template_shingles, min_containment),
        "template",
    )
    disjoint_spans = verified.select(
        *KEY_COLUMNS,
        F.inline(F.aggregate("places", F.slice("places", 1, 1), _add_or_replace_span)),
    )
    fields = [
        "license",
        "family",
        "terms",
        "containment",
        "evidence",
        "first_word",
        "end_word",
    ]

    def is_best_match(span: Column) -> Column:
        return ~F.exists(
            "places",
            lambda other: _spans_overlap(other, span)
            & (other.evidence > span.evidence),
        )

    family_groups = _group_overlapping_spans(
        disjoint_spans.select(*KEY_COLUMNS, *fields), "family"
    )
    best_matches = family_groups.select(
        *KEY_COLUMNS, F.explode(F.filter("places", is_best_match)).alias("match")
    )
    return best_matches.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )


def _find_match_spans(
    doc_shingles: DataFrame,
    candidates: DataFrame,
    template_shingles: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return the spans that meet `min_containment` for a template, each with a `rank` (lower is better).

    A window may contain several notices, so containment is computed both for the whole window and for each run in it.
    A run is a span whose shingles appear in template order.
    """
    metadata_columns = ["template", "license", "family", "terms", "length", "size"]
    template_positions = template_shingles.groupBy(*metadata_columns, "shingle").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    hits = join_null_safe(
        doc_shingles.drop("scales").join(template_positions, "shingle"),
        candidates,
        [*KEY_COLUMNS, "template"],
        "left_semi",
    )
    by_position = Window.partitionBy(*KEY_COLUMNS, "template").orderBy("position")
    flagged = hits.distinct().withColumn(
        "restarts", F.col("last") <= F.lag("first").over(by_position)
    )
    with_run_ids = flagged.withColumn("run", F.count_if("restarts").over(by_position))
    windowed = with_run_ids.withColumn("window", _covering_window_ids("length"))
    span_hits = windowed.withColumn("run", F.explode(F.array("run", F.lit(None))))
    span_stats = span_hits.groupBy(
        *KEY_COLUMNS, *metadata_columns, "window", "run"
    ).agg(
        F.size(F.collect_set("shingle")).alias("found"),
        F.min("position").alias("first_word"),
        (F.max("position") + SHINGLE_WORDS).alias("end_word"),
    )
    rank = F.struct(
        F.isnull("run"),
        -F.col("found"),
        F.col("end_word") - F.col("first_word"),
        "first_word",
    )
    scored = span_stats.select(rank.alias("rank"), "*").withColumns(
        {
            "containment": F.col("found") / F.col("size"),
            "evidence": 2 * F.col("found") - F.col("size"),
        }
    )
    return scored.filter(F.col("containment") >= min_containment).drop("window", "run")


def _group_overlapping_spans(spans: DataFrame, group_column: str) -> DataFrame:
    """Collect each group of transitively overlapping spans, per document and `group_column`, into sorted `places`."""
    by_start = Window.partitionBy(*KEY_COLUMNS, group_column).orderBy("first_word")
    previous_max_end = F.max("end_word").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("first_word") >= previous_max_end)
    grouped = flagged.withColumn("chain", F.count_if("opens").over(by_start)).groupBy(
        *KEY_COLUMNS, group_column, "chain"
    )
    return grouped.agg(
        F.sort_array(F.collect_set(F.struct(*spans.drop(*KEY_COLUMNS).columns))).alias(
            "places"
        )
    )


def _add_or_replace_span(kept: Column, place: Column) -> Column:
    """Add the span `place` to `kept` if none overlap, or replace a sole overlapping span that matches fewer shingles."""
    overlapping = F.filter(kept, lambda span: _spans_overlap(span, place))
    disjoint = F.filter(kept, lambda span: ~_spans_overlap(span, place))
    should_add = (F.size(overlapping) <= 1) & F.forall(
        overlapping, lambda span: span.found < place.found
    )
    return F.when(should_add, F.concat(disjoint, F.array(place))).otherwise(kept)


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left.first_word < right.end_word) & (right.first_word < left.end_word)


def _result_columns(found: Column) -> dict[str, Column]:
    matches = F.coalesce(found.matches, F.array())
    strictest_terms = F.coalesce(
        F.get(F.array_intersect(F.lit(TERMS), matches.terms), 0),
        F.array_min(matches.terms),
    )
    return {
        "licenses": F.array_distinct(matches.license),
        "terms": strictest_terms,
        "matches": matches,
    }
