"""Connected components by alternating large-star and small-star (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from staytrail.llm.groups import with_group_aggregates
from staytrail.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Root nodes are omitted. Self-loops, duplicate edges and edges with a null endpoint are ignored. The edge count never
    grows, nodes may have any degree, and the number of iterations is logarithmic in the component size.
    """
    valid_links = links.toDF("one", "other").filter(col("one") != col("other"))
    edges = valid_links.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "neighbour", least=(F.min, "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its closed neighbourhood. Edges point to the smaller id."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("node", "least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), col("least").alias("neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()
