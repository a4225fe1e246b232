"""Chain resolution and connected components, in a number of iterations logarithmic in the path length.

Each iteration is materialised to the shared scratch directory. Losing an executor therefore costs only part of one
iteration, and both sides of each join are plain scans, which Spark can broadcast if small or split if skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.sources.scratch import materialise_with_metrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given edges (`node`, `target`) with at most one outgoing edge per node.

    Returns `node`, `target` (the terminal node) and `hops`; the last two are null if the path reaches a cycle.
    Uses pointer jumping: each iteration advances a path to its target's target, doubling the distance covered.
    """
    initial_paths = edges.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    jump_columns = [
        F.coalesce("beyond", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
        F.coalesce("ends", F.lit(True)).alias("ended"),
    ]
    active_count = F.count_if(~F.col("ended"))
    paths, metrics = materialise_with_metrics(initial_paths, walking=active_count)
    # While acyclic paths remain, at least one finishes per iteration, so an unchanged count means only cycles are left.
    previous_metrics = None
    while metrics["walking"] and metrics != previous_metrics:
        target_paths = paths.toDF("target", "beyond", "more_hops", "ends")
        advanced_paths = (
            paths.filter("not ended")
            .join(target_paths, "target", "left")
            .select("node", *jump_columns)
        )
        previous_metrics = metrics
        paths, metrics = materialise_with_metrics(
            paths.filter("ended").unionByName(advanced_paths), walking=active_count
        )
    return paths.select(
        "node",
        *(
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        )
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` linked to another in two-column `pairs`, with its component's minimum node as its `group`.

    Each iteration links every node to its smallest lower-valued neighbour and contracts the resulting trees to their
    roots, until no edges remain.
    """
    edges = pairs.toDF("node", "target")
    members = edges.limit(0)
    while True:
        oriented_edges = edges.filter("node != target").select(
            F.greatest("node", "target").alias("node"),
            F.least("node", "target").alias("target"),
        )
        edges, metrics = materialise_with_metrics(
            oriented_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        roots = resolve_chains(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        ).drop("hops")
        members = _replace_with_roots(members, "target", roots).unionByName(roots)
        edges = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "target", roots
        )
    component_roots = members.select(F.col("target").alias("node"), "target").distinct()
    return members.unionByName(component_roots).select(
        "node", F.col("target").alias("group")
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
