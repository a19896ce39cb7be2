"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from widescore.llm.tables import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, with ``low`` < ``high``. Each iteration links every node to its smallest neighbour,
    compresses paths and contracts each tree into one node, so the graph at least halves every two iterations.
    Neighbours are aggregated rather than collected into lists, so high-degree nodes are handled safely.
    """
    roots = None
    while True:
        parents = materialize(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        new_roots = _compress_paths(parents, materialize)
        roots = (
            new_roots if roots is None else materialize(merge_roots(roots, new_roots))
        )
        contracted_edges = replace_with_roots(
            replace_with_roots(edges, "low", new_roots), "high", new_roots
        ).where(col("low") != col("high"))
        edges = materialize(
            contracted_edges.select(least("low", "high"), greatest("low", "high"))
            .toDF("low", "high")
            .distinct()
        )
        if edges.isEmpty():
            return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined_df = df.join(
        roots.select(col("node").alias(column), col("root").alias("_root")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("_root", column)).select(df.columns)


def merge_roots(previous_roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Remap the roots in ``previous_roots`` through ``new_roots`` and union the two mappings."""
    return replace_with_roots(previous_roots, "root", new_roots).unionByName(new_roots)


def _compress_paths(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Point every node at its root using pointer jumping, which doubles the distance covered on each pass."""
    while not parents.join(
        parents.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents = materialize(replace_with_roots(parents, "root", parents))
    return parents
