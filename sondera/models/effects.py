"""Estimate the effect of each channel, product and shop on the score, controlling for the others.

The model is ridge regression: a score is the global mean plus one effect per dimension. It is
fitted on *cells*, the observed combinations of the three dimensions. Each cell has a response count
``n`` and an ``excess``, the sum of its mean-centred scores.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
)

from sondera.functions.columns import or_empty
from sondera.operators import gram
from sondera.operators.conform import union_by_name
from sondera.operators.skew import salted_join
from sondera.runtime import materialize, materialize_table

_LOW_CARDINALITY_FACTORS = ["canal", "producto"]
_SHOP = "tienda"
_FACTORS = [*_LOW_CARDINALITY_FACTORS, _SHOP]
_LEVEL_KEYS = ["dimension", "folded"]

# Backfitting stops once every effect is guaranteed to be within this distance of the optimum.
_TOLERANCE = 5e-4


def _aggregate_by_level(cells: DataFrame, factors: list[str]) -> DataFrame:
    """Sum ``n`` and ``excess`` for each level of each factor in ``factors``."""
    levels = cells.unpivot(["n", "excess"], factors, *_LEVEL_KEYS)
    return levels.groupBy(*_LEVEL_KEYS).agg(
        F.sum("n").alias("n"), F.sum("excess").alias("excess")
    )


def _solve_directly(
    cells: DataFrame, non_shop_levels: pa.Table, penalty: float
) -> DataFrame:
    """Solve exactly for a small number of channels and products and any number of shops.

    Each shop effect has a closed form given the other effects. Substituting it leaves a small
    system (the Schur complement), to which each cell and each shop contributes one outer product.
    """
    spark = cells.sparkSession
    n_levels = len(non_shop_levels)
    non_shop_levels = non_shop_levels.select(_LEVEL_KEYS).append_column(
        "index", pa.array(range(n_levels), pa.int32())
    )
    indexed_cells = cells
    for factor in _LOW_CARDINALITY_FACTORS:
        lookup = spark.createDataFrame(non_shop_levels).filter(
            col("dimension") == factor
        )
        lookup = lookup.select("folded", "index").toDF(factor, f"{factor}_index")
        indexed_cells = indexed_cells.join(broadcast(lookup), factor)
    indices = array(*(f"{factor}_index" for factor in _LOW_CARDINALITY_FACTORS))
    n = col("n")
    excess = col("excess")
    n_factors = len(_LOW_CARDINALITY_FACTORS)
    shops = materialize(
        indexed_cells.withColumn("index", explode(indices))
        .groupBy(_SHOP, "index")
        .agg(F.sum(n).alias("n"), F.sum(excess).alias("excess"))
        .groupBy(_SHOP)
        .agg(
            collect_list(struct("index", n)).alias("mix"),
            (F.sum(n) / n_factors + penalty).alias("stiffness"),
            (F.sum(excess) / n_factors).alias("excess"),
        )
    )

    def sum_outer_products(
        df: DataFrame, level_indices: Column, counts: Column, scale_col: str
    ):
        """Compute the scaled Gram matrix, augmented with ``excess`` to get the right-hand side."""
        values = array_append(counts.cast("array<double>"), excess)
        scaled_values = transform(values, lambda value: value / sqrt(scale_col))
        return gram.gram_matrix(
            df, array_append(level_indices, n_levels), scaled_values, n_levels + 1
        )

    system = sum_outer_products(indexed_cells, indices, array_repeat(n, n_factors), "n")
    system -= sum_outer_products(shops, col("mix.index"), col("mix.n"), "stiffness")
    solution = np.linalg.solve(
        system[:-1, :-1] + penalty * np.eye(n_levels), system[:-1, -1]
    )

    effects = lit(solution)
    explained = aggregate(
        "mix", lit(0.0), lambda acc, x: acc + x["n"] * effects[x["index"]]
    )
    shop_effects = shops.select(
        lit(_SHOP), _SHOP, (excess - explained) / col("stiffness")
    )
    non_shop_effects = spark.createDataFrame(
        non_shop_levels.select(_LEVEL_KEYS).append_column("effect", pa.array(solution))
    )
    return non_shop_effects.union(shop_effects)


def _backfit(cells: DataFrame, levels: DataFrame, penalty: float) -> DataFrame:
    """Solve by backfitting one dimension at a time. Supports any cardinality in all three."""
    initial_effects = levels.select(*_LEVEL_KEYS, lit(0.0).alias("effect"))
    effects = {
        factor: initial_effects.filter(col("dimension") == factor)
        for factor in _FACTORS
    }

    def compute_residuals(factors: list[str]) -> DataFrame:
        residuals_df = cells
        for factor in factors:
            lookup = effects[factor].select(col("folded").alias(factor), "effect")
            residual = col("excess") - col("n") * col("effect")
            residuals_df = salted_join(residuals_df, lookup, [factor], _FACTORS)
            residuals_df = residuals_df.withColumn("excess", residual).drop("effect")
        return residuals_df

    while True:
        for factor in _FACTORS:
            partial_residuals = _aggregate_by_level(
                compute_residuals([f for f in _FACTORS if f != factor]), [factor]
            )
            effect = col("excess") / (col("n") + penalty)
            effects[factor] = materialize_table(
                partial_residuals.select(*_LEVEL_KEYS, effect.alias("effect"))
            )

        # Shifting a constant between dimensions changes only the penalty, so backfitting converges
        # very slowly in that direction. Equalise the per-dimension sums to minimise the penalty.
        effect_stats = {
            f: df.agg(F.sum("effect"), count("*")).first() for f, df in effects.items()
        }
        target_sum = sum(s / n for s, n in effect_stats.values()) / sum(
            1 / n for _, n in effect_stats.values()
        )
        for factor, (effect_sum, n) in effect_stats.items():
            shifted_effect = col("effect") + (target_sum - effect_sum) / n
            effects[factor] = effects[factor].withColumn("effect", shifted_effect)

        fitted_effects = union_by_name(effects.values())
        gradient = col("excess") - penalty * col("effect")
        level_residuals = _aggregate_by_level(
            compute_residuals(_FACTORS), _FACTORS
        ).join(fitted_effects, _LEVEL_KEYS)
        if (
            level_residuals.agg(sqrt(F.sum(gradient * gradient))).first()[0]
            <= penalty * _TOLERANCE
        ):
            return fitted_effects


def compute_dimension_effects(clean: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute the raw and adjusted mean score of every channel, product and shop.

    ``penalty`` is the L2 regularisation strength: it shrinks each effect towards zero as if that
    many average responses were added. Null dimension values are treated as empty strings.
    """
    totals = materialize(
        clean.filter(isnotnull("satisfaccion"))
        .groupBy(*(or_empty(factor).alias(factor) for factor in _FACTORS))
        .agg(count("*").alias("n"), F.sum("satisfaccion").alias("score_sum"))
    )
    global_mean = totals.agg(F.sum("score_sum") / F.sum("n")).first()[0] or 0.0
    cells = totals.withColumn("excess", col("score_sum") - col("n") * global_mean)
    levels = materialize(_aggregate_by_level(cells, _FACTORS))
    non_shop_levels = (
        levels.filter(col("dimension") != _SHOP).limit(gram.MAX_WIDTH).toArrow()
    )
    if not len(non_shop_levels):
        effects = levels.select(*_LEVEL_KEYS, lit(0.0).alias("effect"))
    elif len(non_shop_levels) < gram.MAX_WIDTH:
        effects = _solve_directly(cells, non_shop_levels, penalty)
    else:
        effects = _backfit(cells, levels, penalty)
    return levels.join(effects, _LEVEL_KEYS).select(
        *_LEVEL_KEYS,
        col("n").alias("n_scores"),
        (col("excess") / col("n") + global_mean).alias("raw_mean"),
        (col("effect") + global_mean).alias("adjusted_mean"),
    )
