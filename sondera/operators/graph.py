"""Neighbourhood metrics for graphs stored as ``source``/``target`` edge lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving other columns."""
    directions = (
        struct(col(src).alias("source"), col(dst).alias("target"))
        for src, dst in (("source", "target"), ("target", "source"))
    )
    return edges.select(
        inline(array(*directions)), *edges.drop("source", "target").columns
    )


def _count_triangle_edges(oriented: DataFrame) -> DataFrame:
    """Return each vertex of each triangle with the ``n_edges`` between the other two vertices.

    ``oriented`` edges point from the lower-degree endpoint to the higher. With m pairs, no node
    then has more than sqrt(2m) successors, whatever its degree. Each triangle is found once by
    intersecting two successor lists, without enumerating pairs of neighbours.
    """
    successors = materialize_table(
        oriented.groupBy("source").agg(
            map_from_entries(collect_list(struct("target", "n_edges"))).alias("above")
        )
    )
    pairs = salted_join(
        oriented, successors.toDF("target", "above_target"), ["target"], ["source"]
    )
    common_successors = array_intersect(map_keys("above"), map_keys("above_target"))
    triangles = pairs.join(successors, "source").withColumn(
        "apex", explode(common_successors)
    )
    opposite_counts = {
        "source": col("above_target")[col("apex")],
        "target": col("above")[col("apex")],
        "apex": col("n_edges"),
    }
    vertices = (
        struct(col(c).alias("node"), n.alias("n_edges"))
        for c, n in opposite_counts.items()
    )
    return triangles.select(inline(array(*vertices)))


def _sort_pair(first: str, second: str) -> tuple[Column, Column]:
    return least(first, second), greatest(first, second)


def _orient_by_degree(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Orient each pair towards its higher-degree endpoint and add both self-loop counts."""
    enriched = pairs
    for endpoint, other in (("source", "target"), ("target", "source")):
        stats = struct("n_neighbours", "node", "n_loops").alias(f"{endpoint}_facts")
        lookup = nodes.select(col("node").alias(endpoint), stats)
        enriched = salted_join(enriched, lookup, [endpoint], [other], skewed_like=pairs)
    low, high = _sort_pair("source_facts", "target_facts")
    return enriched.select(
        low["node"].alias("source"),
        high["node"].alias("target"),
        "n_edges",
        low["n_loops"].alias("source_loops"),
        high["n_loops"].alias("target_loops"),
    )


def compute_ego_network_sizes(edges: DataFrame) -> DataFrame:
    """Compute ``n_neighbours`` and ``n_edges`` for the ego network of each node that has an edge.

    Parallel edges, reverse edges and self-loops all count towards ``n_edges``.
    """
    pair_counts = edges.groupBy(*_sort_pair("source", "target")).count()
    pairs = materialize_table(pair_counts.toDF("source", "target", "n_edges"))
    is_loop = col("source") == col("target")
    node_stats = materialize_table(
        both_ways(pairs.filter(~is_loop))
        .unionByName(pairs.filter(is_loop))
        .groupBy(col("source").alias("node"))
        .agg(
            count_if(~is_loop).alias("n_neighbours"),
            F.sum("n_edges").alias("n_edges"),
            F.sum(when(is_loop, col("n_edges"))).alias("n_loops"),
        )
    )
    oriented = materialize_table(_orient_by_degree(pairs.filter(~is_loop), node_stats))
    neighbour_edge_counts = (
        _count_triangle_edges(oriented.select("source", "target", "n_edges"))
        .union(oriented.select("source", "target_loops").dropna())
        .union(oriented.select("target", "source_loops").dropna())
    )
    return (
        node_stats.unionByName(neighbour_edge_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("n_neighbours").alias("n_neighbours"),
            F.sum("n_edges").alias("n_edges"),
        )
    )
