"""Community detection on weighted graphs by greedy modularity maximisation.

In each round, every community merges with the neighbour that gives the largest modularity gain
(Newman, "Fast algorithm for detecting community structure in networks", 2004). Merges run in
parallel, so the number of merging communities at least halves per round. Edges have ``source``,
``target`` and ``weight`` columns and must be given in both directions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from sondera.operators.components import find_component_roots
from sondera.runtime import materialize_table

_ENDPOINT_COLUMNS = ("source", "target")


def with_expected_weights(edges: DataFrame) -> DataFrame:
    """Add each edge's ``expected`` weight in a random graph with the same node strengths."""
    edges = joined = materialize_table(edges)
    strengths = materialize_table(
        edges.groupBy("source").agg(F.sum("weight").cast("double"))
    )
    for endpoint in _ENDPOINT_COLUMNS:
        joined = joined.join(strengths.toDF(endpoint, f"{endpoint}_strength"), endpoint)
    total_weight = edges.agg(F.sum("weight")).first()[0]
    expected = col("source_strength") * col("target_strength") / total_weight
    return joined.select(*_ENDPOINT_COLUMNS, "weight", expected.alias("expected"))


def _relabel(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(node_col, coalesce("leader", node_col)).drop("leader")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a 64-bit ``community`` ID to each ``node`` that has an edge."""
    edges = materialize_table(edges.select(*_ENDPOINT_COLUMNS, "weight"))
    members = (
        edges.select("source", xxhash64("source")).toDF("node", "community").distinct()
    )
    edges = edges.withColumns(
        {endpoint: xxhash64(endpoint) for endpoint in _ENDPOINT_COLUMNS}
    )
    while True:
        edges = with_expected_weights(edges)
        gain = col("weight") - col("expected")
        candidates = edges.filter((col("source") != col("target")) & (gain > 0))
        best_target = F.max(struct(gain, "target"))["target"].alias("target")
        merge_edges = materialize_table(candidates.groupBy("source").agg(best_target))
        if merge_edges.isEmpty():
            return members
        roots = find_component_roots(merge_edges)
        members = _relabel(members, "community", roots)
        relabelled = _relabel(_relabel(edges, "source", roots), "target", roots)
        edges = relabelled.groupBy(*_ENDPOINT_COLUMNS).agg(
            F.sum("weight").alias("weight")
        )
