"""Satisfaction metrics per shop, and per agent and product within each shop.

Responses can be heavily skewed toward one shop, so every function aggregates first. Windows then
process one row per shop and month or day rather than individual responses.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    isnotnull,
    lead,
    size,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from sondera.functions.columns import or_empty, or_zero, total
from sondera.functions.dates import month_index, month_start
from sondera.functions.scores import HISTOGRAM, SCORES, histogram
from sondera.operators.layout import compute_once
from sondera.operators.ranking import POSITION, number_rows, top_n_per_group
from sondera.operators.skew import salted_join
from sondera.runtime import materialize
from sondera.surveys.indicators import merge_totals, tally, mean_from_totals


def filter_known_shops(df: DataFrame) -> DataFrame:
    """Keep rows whose normalized shop name is neither null nor empty."""
    # Predicate pushdown would move a plain filter below the normalization and evaluate it twice.
    return compute_once(df, tienda=col("tienda")).filter(col("tienda") != "")


def build_score_crosstab(clean_df: DataFrame) -> DataFrame:
    """Return the score distribution per shop and channel, with one column per score."""
    group_cols = [or_empty(name).alias(name) for name in ("tienda", "canal")]
    return clean_df.groupBy(*group_cols).agg(
        *histogram("satisfaccion"), F.count("*").alias("encuestas")
    )


def build_scorecard(clean_df: DataFrame) -> DataFrame:
    """Rank all shops by mean score, with volume, no-answer rate, median and standard error.

    The scale has only ten values, so the exact median is computed from a histogram without sorting.
    """
    counts = [col(name) for name in HISTOGRAM[: len(SCORES)]]
    shop_stats_df = (
        filter_known_shops(clean_df)
        .groupBy("tienda", "agente")
        .agg(*histogram("satisfaccion"), *tally())
        .groupBy("tienda")
        .agg(
            *(F.sum(name).alias(name) for name in HISTOGRAM),
            *merge_totals(),
            count_if(col("agente") != "").alias("n_agents"),
        )
        .withColumns(
            {"mean_score": mean_from_totals(), "at_most": array(*accumulate(counts))}
        )
    )
    n, mean = col("n_scored"), col("mean_score")

    def get_score_at_rank(rank: Column) -> Column:
        return SCORES[0] + size(
            F.filter("at_most", lambda cumulative_count: cumulative_count < rank)
        )

    median = (get_score_at_rank(n / 2) + get_score_at_rank((n + 1) / 2)) / 2
    sum_of_squares = total(
        count * (mean - score) ** 2 for count, score in zip(counts, SCORES)
    )
    scorecard_df = shop_stats_df.select(
        "tienda",
        "encuestas",
        (col("n_nsnc") / col("encuestas")).alias("nsnc_share"),
        "n_agents",
        mean,
        when(n > 0, median).alias("median_score"),
        when(n > 1, sqrt(sum_of_squares / (n - 1) / n)).alias("std_error"),
    )
    ranked_df = number_rows(
        scorecard_df, [], [mean.desc_nulls_last()], "shop_rank", F.rank
    )
    return ranked_df.withColumn("shop_rank", when(mean.isNotNull(), col("shop_rank")))


def rank_agents(clean_df: DataFrame, min_scores: int = 5) -> DataFrame:
    """Rank agents by mean score within each shop, including the mean of the shop's other agents."""
    totals_df = (
        clean_df.filter(isnotnull("satisfaccion"))
        .groupBy("tienda", "agente")
        .agg(*tally())
    )
    agents_df = materialize(totals_df).filter(
        (col("tienda") != "") & (col("agente") != "")
    )
    shop_totals_df = agents_df.groupBy("tienda").agg(
        F.sum("n_scored").alias("shop_n"), F.sum("score_sum").alias("shop_sum")
    )
    eligible_df = agents_df.filter(col("n_scored") >= min_scores).withColumn(
        "mean_score", mean_from_totals()
    )
    ranked_df = number_rows(
        eligible_df, ["tienda"], [desc("mean_score")], "agent_rank", F.rank
    )
    colleagues_mean = try_divide(
        col("shop_sum") - col("score_sum"), col("shop_n") - col("n_scored")
    )
    return salted_join(
        ranked_df, shop_totals_df, ["tienda"], ["agente"], skewed_like=eligible_df
    ).select(
        "tienda",
        "agente",
        col("n_scored").alias("n_scores"),
        "mean_score",
        colleagues_mean.alias("colleagues_mean"),
        col("agent_rank").cast("int"),
    )


def compare_months(clean_df: DataFrame) -> DataFrame:
    """Return monthly metrics per shop alongside the previous-month and year-ago values."""
    monthly_df = (
        filter_known_shops(clean_df)
        .groupBy("tienda", month_start("fecha").alias("mes"))
        .agg(F.count("*").alias("encuestas"), avg("satisfaccion").alias("mean_score"))
        .withColumn("month", month_index("mes"))
    )
    month_window = Window.partitionBy("tienda").orderBy("month")
    lag_cols = {}
    for prefix, months_back in (("prev", 1), ("year_ago", 12)):
        lag_window = month_window.rangeBetween(-months_back, -months_back)
        lag_cols[f"{prefix}_encuestas"] = or_zero(F.max("encuestas").over(lag_window))
        lag_cols[f"{prefix}_mean_score"] = F.max("mean_score").over(lag_window)
    return monthly_df.withColumns(lag_cols).drop("month")


def compute_rolling_satisfaction(clean_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute each shop's volume and mean over the calendar ``days`` ending on each active day."""
    window = Window.partitionBy("tienda").orderBy("day").rangeBetween(1 - days, 0)
    mean = try_divide(F.sum("score_sum").over(window), F.sum("n_scored").over(window))
    return (
        filter_known_shops(clean_df)
        .groupBy("tienda", col("fecha").cast("date").alias("dia"))
        .agg(*tally())
        .withColumn("day", unix_date("dia"))
        .select(
            "tienda",
            "dia",
            "encuestas",
            F.sum("encuestas").over(window).alias(f"encuestas_{days}d"),
            mean.alias(f"mean_score_{days}d"),
        )
    )


def lowest_rated_products(
    clean_df: DataFrame, per_shop: int = 3, min_scores: int = 5
) -> DataFrame:
    """Return each shop's lowest-rated products, with their mean score across all shops."""
    totals_df = (
        clean_df.filter(isnotnull("satisfaccion"))
        .groupBy("tienda", "producto")
        .agg(*tally())
    )
    products_df = materialize(totals_df).filter(col("producto") != "")
    overall_df = products_df.groupBy("producto").agg(
        (F.sum("score_sum") / F.sum("n_scored")).alias("overall_mean")
    )
    candidates_df = products_df.filter(
        (col("tienda") != "") & (col("n_scored") >= min_scores)
    ).select(
        "tienda",
        "producto",
        col("n_scored").alias("n_scores"),
        mean_from_totals().alias("mean_score"),
    )
    order_by = ["mean_score", desc("n_scores"), "producto"]
    lowest_df = top_n_per_group(candidates_df, ["tienda"], order_by, per_shop)
    return salted_join(
        lowest_df, overall_df, ["producto"], ["tienda"], skewed_like=candidates_df
    ).select("tienda", POSITION, "producto", "n_scores", "mean_score", "overall_mean")


def find_reporting_gaps(clean_df: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` between a shop's consecutive response dates."""
    active_days_df = filter_known_shops(clean_df).select(
        "tienda", col("fecha").cast("date").alias("dia")
    )
    next_active_day = lead("dia").over(Window.partitionBy("tienda").orderBy("dia"))
    return (
        active_days_df.distinct()
        .select(
            "tienda",
            date_add("dia", 1).alias("gap_start"),
            date_sub(next_active_day, 1).alias("gap_end"),
        )
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("n_days") >= min_days)
    )
