"""Distributed connected components using hooking and contraction, for graphs too large for one machine.

Each node is hooked to its smallest neighbour, the resulting trees are flattened by pointer doubling,
and the edges are relabelled to connect their roots. Both loops take a logarithmic number of iterations.
Each iteration reads a materialized table, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postharbor.workspace import stage


def connected_components(
    edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node in it.

    ``edges`` has the columns ``left`` and ``right``. To update a previous result incrementally, pass it as
    ``components`` and express the new edges in terms of its component ids.
    """
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("left").alias("node")).agg(
            F.min("right").alias("component")
        )
        roots = _compress_paths(stage(parents, "hooks"))
        components = (
            roots
            if components is None
            else stage(
                relabel(components, "component", roots).union(roots), "components"
            )
        )
        edges = _canonicalize_edges(
            relabel(relabel(edges, "left", roots), "right", roots)
        )
    return edges.toDF("node", "component") if components is None else components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids.

    ``components`` is a materialized table, which lets adaptive query execution split skewed join partitions.
    """
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("moved_to", column)
    )
    return relabelled.select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("left", "right").alias("left"),
        F.least("left", "right").alias("right"),
    )
    return stage(ordered.filter(F.col("left") != F.col("right")).distinct(), "edges")


def _compress_paths(parents: DataFrame) -> DataFrame:
    while not parents.select("node").intersect(parents.select("component")).isEmpty():
        parents = stage(relabel(parents, "component", parents), "hooks")
    return parents
