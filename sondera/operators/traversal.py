"""Multi-source breadth-first search.

The search state is checkpointed to the shared folder every few hops. This bounds the query plan
size, tolerates executor loss, and allows pruning the links of settled nodes, so late hops are cheap.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit

from sondera.operators.ranking import top_n_per_group
from sondera.runtime import materialize_table

_HOPS_PER_PRUNING = 6

# A search still running after this many hops is traversing long chains, so shortcut edges are added.
# Building them costs about as much as those hops did, so it is not worth doing earlier.
_HOPS_PER_SHORTCUTS = 8 * _HOPS_PER_PRUNING
_LONGEST_SHORTCUT = 1 << 12


def _select_min_hops(candidates: DataFrame) -> DataFrame:
    """Keep the minimum ``(hops, origin)`` per node. A tie with its current value is not ``is_new``."""
    best = expr("min(struct(hops, origin, is_new)) AS best")
    return candidates.groupBy("node").agg(best).selectExpr("node", "best.*")


def _advance(reached: DataFrame, links: DataFrame) -> DataFrame:
    """Expand the frontier: the nodes that the previous step discovered or found a better path to.

    Every node is carried forward as the first element of its own target list. Each step therefore
    references the previous one only once, and several steps can form one linear query plan.
    """
    explode_targets = (
        "posexplode(if(is_new, concat(array(node), targets), array(node)))"
    )
    expanded = reached.join(links, "node").selectExpr(
        "hops", "origin", "length", explode_targets
    )
    hops = "if(pos > 0, hops + length, hops) AS hops"
    return _select_min_hops(
        expanded.selectExpr("col AS node", hops, "origin", "pos > 0 AS is_new")
    )


def _generate_shortcut_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8 and more hops along directed or bidirectional chains.

    Two non-backtracking walks start from each node and are repeatedly doubled. Each is a real walk
    and all original links are kept, so the choice of walks affects only how fast the search converges.
    """
    edges = (
        links.filter(col("length") == 1)
        .select("node", explode(array_distinct("targets")).alias("last"))
        .filter(col("node") != col("last"))
        .join(links.selectExpr("node AS last"), "last", "left_semi")
    )
    start_edges = top_n_per_group(edges, ["node"], ["last"], 2)
    walks = start_edges.selectExpr("node", "last AS second", "node AS previous", "last")
    length = 1
    while length < _LONGEST_SHORTCUT:
        extensions = walks.selectExpr(
            "node AS last", "second AS next", "struct(previous, last) AS end"
        )
        walks = materialize_table(
            walks.join(extensions, "last")
            .filter(col("next") != col("previous"))
            .groupBy("node", "second")
            .agg(F.min("end").alias("end"))
            .select("node", "second", "end.*")
        )
        if walks.isEmpty():
            return
        length *= 2
        yield walks.select("node", array("last"), lit(length))


def shortest_hops(
    links: DataFrame,
    seeds: DataFrame,
    max_hops: int | None = None,
    has_hubs: bool = False,
) -> DataFrame:
    """Return each ``node`` reachable from the seeds, with its minimum ``hops`` and its ``origin``.

    ``seeds`` has a ``node`` and an ``origin`` label; each node gets the smallest label among its
    nearest seeds. ``links`` is an adjacency list with an array of ``targets`` for every ``node``.
    A target without its own row may be omitted from the result.

    With one row per node, the links are shuffled once for several hops. Set ``has_hubs`` if the
    targets of high-degree nodes span many rows. Each hop then runs as a separate job, so Spark knows
    the size of the frontier and either broadcasts it or splits the skewed partitions.
    """
    links = links.selectExpr("node", "targets", "1 AS length")
    reached = seeds.selectExpr("node", "0 AS hops", "origin", "true AS is_new")
    settled, depth = [], 0
    while depth != max_hops:
        reached = _advance(reached, links if has_hubs else links.hint("merge"))
        depth += 1
        should_prune = depth % _HOPS_PER_PRUNING == 0
        if depth == max_hops or not (should_prune or has_hubs):
            continue
        reached = materialize_table(reached)
        if reached.filter("is_new").isEmpty():
            break
        if should_prune:
            settled.append(reached.filter(col("hops") < depth))
            reached = reached.filter(col("hops") >= depth)
            links = materialize_table(links.join(settled[-1], "node", "left_anti"))
        if max_hops is None and depth % _HOPS_PER_SHORTCUTS == 0:
            links = reduce(DataFrame.union, _generate_shortcut_edges(links), links)
    distances = (
        _select_min_hops(reduce(DataFrame.union, settled, reached))
        if settled
        else reached
    )
    return distances.drop("is_new")
