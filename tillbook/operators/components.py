"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import to_aliased_columns
from tillbook.operators.joins import estimate_size_bytes, lookup
from tillbook.sources.scratch import IterationCheckpointer


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_aliased_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents_df, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, same_nodes: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return lookup(
        edges, _get_min_parents(edges), ["node"], skewed_like=same_nodes
    ).selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )


def connected_components(
    pairs_df: DataFrame, estimated_bytes: int | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum node.

    ``pairs_df`` has two columns of non-null node IDs. Uses the alternating algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, a chain
    of n nodes takes about log n iterations, and adjacency lists are never collected.
    ``estimated_bytes`` is an optional size estimate for ``pairs_df``.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.materialize(
        pairs_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent", "true AS moved")
        .distinct(),
        estimated_bytes,
    )
    while not edges.filter("moved").isEmpty():
        updated_df = _small_star(_large_star(edges), same_nodes=edges)
        deduplicated_df = updated_df.groupBy("node", "parent").agg(
            *to_aliased_columns(moved="bool_or(moved)")
        )
        edges = checkpointer.materialize(deduplicated_df, estimate_size_bytes(edges))
    return edges.selectExpr("node", "parent AS root")
