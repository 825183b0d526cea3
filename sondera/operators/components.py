"""Connected components of a graph with 64-bit integer node IDs.

The graph is contracted level by level. Each task collapses every component in its block of edges
into a randomly chosen root (the ``leader`` column). A node that appears in several blocks links
their roots, and these cross-block edges form the next level. The edge count never grows, and the
expected number of levels is logarithmic even for long chains (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). A high-degree node adds only one row per block.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, row_number

from sondera.operators.skew import with_group_aggregates
from sondera.runtime import materialize_table, temporary_tables

# Caps task memory: a block holds two million edges at Spark's default Arrow batch size.
BATCHES_PER_BLOCK = 200
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _label_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each 0-based node index to the smallest in its component; ``edges`` has shape (2, m)."""
    parent = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return parent


def _find_block_roots(
    batches: Iterable[pa.RecordBatch], factor: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's root per block: the node with the smallest hash in its component.

    The hash multiplies by an odd ``factor`` with 64-bit wraparound, so it has no collisions.
    """
    for block in batched(batches, BATCHES_PER_BLOCK):
        edges = np.array(
            [endpoint.to_numpy() for endpoint in pa.Table.from_batches(block).columns]
        )
        hashes, first_indices, inverse_indices = np.unique(edges * factor, True, True)
        nodes = edges.ravel()[first_indices]
        roots = _label_components(inverse_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "draw": hashes[roots]}
        )


def _contract_edges(edges: DataFrame, factor: int) -> DataFrame:
    """Return each node's block roots, ranked from 1 in ``choice``, with the first as ``best``."""
    roots = edges.mapInArrow(
        partial(_find_block_roots, factor=factor),
        "node bigint, leader bigint, draw bigint",
    )
    window = Window.partitionBy("node").orderBy("draw")
    best_root = first("leader").over(window)
    root_rank = row_number().over(window)
    return roots.select(
        "node", "leader", best_root.alias("best"), root_rank.alias("choice")
    )


def _resolve_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each ``leader`` in the ``earlier`` level with its root in ``later``, if any."""
    joined = earlier.join(
        later.selectExpr("node AS leader", "leader AS last"), "leader", "left"
    )
    return joined.withColumn("leader", coalesce("last", "leader")).drop("last")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its component's root as ``leader``.

    Fewer blocks produce fewer cross-block edges, so those edges are coalesced to at most as many
    partitions as the blocks needed to hold them.
    """
    block_size = BATCHES_PER_BLOCK * max(
        int(edges.sparkSession.conf.get(_ARROW_BATCH_SIZE_CONF)), 1
    )
    levels = []
    edges = edges.select("source", "target")
    rng = Random(0)
    with temporary_tables() as keep:
        while True:
            contracted = materialize_table(
                _contract_edges(edges, rng.getrandbits(63) | 1)
            )
            levels.append(
                contracted.filter(col("choice") == 1).select("node", "leader")
            )
            cross_edges = contracted.filter(col("leader") != col("best")).select(
                "leader", "best"
            )
            if not (n_cross_edges := cross_edges.count()):
                return keep(materialize_table(reduce(_resolve_roots, reversed(levels))))
            rebalanced = cross_edges.hint("rebalance", "best").coalesce(
                ceil(n_cross_edges / block_size)
            )
            edges = rebalanced.sortWithinPartitions("best")


def connected_components(
    nodes: DataFrame, edges: DataFrame, name: str = "node"
) -> DataFrame:
    """Add each ``node``'s ``component`` (the minimum ``name`` in it) and ``component_size``.

    Edges are treated as undirected, and an isolated node forms its own component.
    """
    with temporary_tables() as keep:
        singletons = nodes.withColumn("leader", col("node"))
        members = keep(
            materialize_table(_resolve_roots(find_component_roots(edges), singletons))
        )
    aggregates = {"component": F.min(name), "component_size": count("*")}
    return with_group_aggregates(members, ["leader"], aggregates).drop("leader")
