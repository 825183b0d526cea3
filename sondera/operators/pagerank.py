"""PageRank with a guaranteed bound on the relative error of every node.

A dangling node distributes its rank uniformly, just as teleportation does. The ranks are therefore
proportional to the solution of ``x = 1 + damping * A x``, which needs no global sum per iteration.
If no node's residual in that equation exceeds ``e``, no node's relative error exceeds ``e``.

Plain power iteration needs about sixty shuffles to converge. Here each round of iterations ends
with the linear combination of its iterates that minimises the residual (reduced rank
extrapolation), which avoids most of those shuffles.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from sondera.operators.skew import with_group_aggregates
from sondera.runtime import materialize_table, release

_ITERATIONS_PER_ROUND = 8

_ITERATE_COLUMNS = [f"x{step}" for step in range(_ITERATIONS_PER_ROUND + 1)]
_RESIDUALS = [f"(x{step + 1} - x{step})" for step in range(_ITERATIONS_PER_ROUND)]


class _Estimate(NamedTuple):
    """A weighted sum of iterates as an SQL ``formula``, with its residuals and mean node value."""

    total_residual: float
    largest_residual: float
    mean: float
    formula: str


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one round of power iterations from ``x0``, returning columns ``x0``, ``x1`` and so on.

    Earlier iterates are carried forward through each node's zero-weight self-loop, so each
    iteration references the previous one only once and the query plan stays linear. Transitions
    are shuffled once per round, and contributions to high-degree nodes are combined map-side.
    """
    # Spark would infer this filter for all but the last iteration and shuffle transitions twice.
    transitions = transitions.filter(isnotnull("target")).hint("merge")
    prior_iterates = []
    for current_col, next_col in zip(_ITERATE_COLUMNS, _ITERATE_COLUMNS[1:]):
        prior_iterates.append(
            expr(f"sum(if(weight = 0, {current_col}, NULL)) AS {current_col}")
        )
        next_iterate = expr(f"1 + sum(weight * {current_col}) AS {next_col}")
        contributions = transitions.join(ranks, "node").groupBy(expr("target AS node"))
        ranks = contributions.agg(*prior_iterates, next_iterate)
    return materialize_table(ranks)


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))


def _extrapolate(iterates: DataFrame) -> _Estimate:
    """Return the extrapolation or the last iterate, whichever has the lower total residual."""
    by_step = iterates.selectExpr(
        "*", f"posexplode(array({', '.join(_RESIDUALS)})) AS (step, r)"
    )
    products = by_step.groupBy("step").agg(
        *(expr(f"sum(r * {other})") for other in _RESIDUALS)
    )
    gram = np.array(sorted(products.collect()))[:, 1:]
    # The weights must sum to one, so express the solution as the last iterate plus deltas from it.
    last = np.eye(_ITERATIONS_PER_ROUND)[-1]
    deltas = np.eye(_ITERATIONS_PER_ROUND)[:-1] - last
    optimal = (
        last
        + np.linalg.lstsq(deltas @ gram @ deltas.T, -deltas @ gram @ last)[0] @ deltas
    )

    # Power iteration always reduces the total residual; extrapolate only if that does better.
    # Applying the weights to the next iterates gains one step, which cannot increase the error.
    formulas = [
        _weighted_sum_sql(weights, _ITERATE_COLUMNS[1:]) for weights in (optimal, last)
    ]
    errors = [
        f"abs({_weighted_sum_sql(weights, _RESIDUALS)})" for weights in (optimal, last)
    ]
    metric_exprs = (
        f"struct(sum({e}), max({e}), avg({x}))" for e, x in zip(errors, formulas)
    )
    results = iterates.selectExpr(*metric_exprs).first()
    return min(
        _Estimate(*metrics, formula) for metrics, formula in zip(results, formulas)
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s ``importance``, with mean 1 and relative error <= ``tolerance``."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    ranks = nodes.select("node", lit(1.0).alias("x0"))
    if nodes.isEmpty():
        return ranks.toDF("node", "importance")
    edges_with_degree = with_group_aggregates(edges, ["source"], {"n_out": count("*")})
    weighted_edges = edges_with_degree.select(
        "source", "target", damping / col("n_out")
    )
    self_loops = nodes.select("node", "node", lit(0.0))
    transitions = materialize_table(
        weighted_edges.union(self_loops).toDF("node", "target", "weight")
    )
    # Normalisation divides by the mean, whose relative error can be as large as any node's.
    residual_threshold = tolerance / (2 + tolerance)
    rounds = []
    while True:
        rounds.append(iterates := _run_power_iterations(ranks, transitions))
        release(*rounds[:-1])
        estimate = _extrapolate(iterates)
        ranks = iterates.selectExpr("node", f"{estimate.formula} AS x0")
        if estimate.largest_residual <= residual_threshold:
            release(transitions)
            return ranks.select("node", (col("x0") / estimate.mean).alias("importance"))
