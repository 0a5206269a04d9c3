"""Connected components of an edge table, using minimum-neighbour hooking and graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot


def connected_components(
    input_edges: DataFrame, initial_components: DataFrame | None = None
) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id in its component. Root nodes are omitted.

    ``input_edges`` has the columns ``doc_id`` and ``other_id``; ``initial_components`` is an earlier result to
    extend. Every two iterations at least halve the number of nodes that still have edges. High-degree nodes are
    only aggregated over or looked up, so their edges are never shuffled into a single task.
    """
    components = initial_components
    edges = _contract_edges(input_edges, initial_components)
    while not edges.isEmpty():
        roots = _find_roots(
            edges.groupBy("doc_id").agg(F.min("other_id").alias("component_id"))
        )
        if components is None:
            components = roots
        else:
            components = snapshot(
                relabel(components, "component_id", roots).unionByName(roots)
            )
        edges = _contract_edges(edges, roots)
    return (
        edges.withColumnRenamed("other_id", "component_id")
        if components is None
        else components
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids."""
    id_mapping = components.select(
        col("doc_id").alias(column), col("component_id").alias("target")
    )
    joined = join_lookup(df, id_mapping, column, "left")
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, components: DataFrame | None) -> DataFrame:
    """Return the distinct edges between components, directed from the larger id to the smaller, without self-loops."""
    if components is not None:
        edges = relabel(relabel(edges, "doc_id", components), "other_id", components)
    endpoints = greatest("doc_id", "other_id").alias("doc_id"), least(
        "doc_id", "other_id"
    ).alias("other_id")
    return snapshot(
        edges.filter(col("doc_id") != col("other_id")).select(*endpoints).distinct()
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, which halves the depth in each iteration."""
    while True:
        parents = snapshot(parents)
        non_root_nodes = parents.select(col("doc_id").alias("component_id"))
        if not join_lookup(
            parents, non_root_nodes, "component_id", "left_semi"
        ).count():
            return parents
        parents = relabel(parents, "component_id", parents)
