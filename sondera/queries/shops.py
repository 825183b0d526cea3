"""Satisfaction metrics by shop, agent and product."""

from pyspark.sql import DataFrame, SparkSession

from sondera.functions.scores import SCORES
from sondera.queries import inputs, sql
from sondera.surveys import shops


def shop_channel_score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by shop and channel, pivoted to one column per score.

    One row per observed shop and channel pair. A null shop or channel becomes an empty string.
    """
    return shops.build_score_crosstab(inputs.clean(spark, data_dir))


SHOP_CHANNEL_SCORE_CROSSTAB_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT coalesce(tienda, '') AS tienda, coalesce(canal, '') AS canal,
    {", ".join(f"count(*) FILTER (satisfaccion = {score}) AS n_{score}" for score in SCORES)},
    count(*) - count(satisfaccion) AS n_nsnc, count(*) AS encuestas
FROM clean GROUP BY 1, 2
"""


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by mean score, with response count, no-answer rate, median and standard error.

    One row per shop; ties share a rank. The standard error helps identify ranks based on small
    samples.
    """
    return shops.build_scorecard(inputs.clean(spark, data_dir))


SHOP_SCORECARD_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT tienda, count(*) AS encuestas, avg((satisfaccion IS NULL)::INT) AS nsnc_share,
    count(DISTINCT nullif(agente, '')) AS n_agents,
    sum(satisfaccion) / count(satisfaccion) AS mean_score,
    median(satisfaccion)::DOUBLE AS median_score,
    stddev_samp(satisfaccion) / sqrt(count(satisfaccion)) AS std_error,
    CASE WHEN mean_score IS NOT NULL THEN rank() OVER (ORDER BY mean_score DESC NULLS LAST) END
        AS shop_rank
FROM clean WHERE tienda <> '' GROUP BY tienda
"""


def agent_ranking_in_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by mean score within each shop and compare them with their colleagues.

    One row per shop and agent with at least five scores in that shop; ties share a rank.
    """
    return shops.rank_agents(inputs.clean(spark, data_dir))


AGENT_RANKING_IN_SHOP_SQL = f"""
WITH {sql.LAYER_CTES},
agents AS (
    SELECT tienda, agente, count(*) AS n_scores, sum(satisfaccion) AS score_sum FROM clean
    WHERE satisfaccion IS NOT NULL AND tienda <> '' AND agente <> '' GROUP BY ALL)
SELECT tienda, agente, n_scores, score_sum / n_scores AS mean_score,
    (SELECT sum(score_sum) / sum(n_scores) FROM agents AS others
        WHERE others.tienda = agents.tienda AND others.agente <> agents.agente) AS colleagues_mean,
    rank() OVER (PARTITION BY tienda ORDER BY mean_score DESC)::INT AS agent_rank
FROM agents WHERE n_scores >= 5
"""


def shop_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's monthly metrics month over month and year over year.

    One row per shop and month with responses. A comparison month without responses has a count of
    zero and a null mean.
    """
    return shops.compare_months(inputs.clean(spark, data_dir))


SHOP_MONTH_COMPARISON_SQL = f"""
WITH {sql.LAYER_CTES},
months AS (
    SELECT tienda, date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS encuestas,
        avg(satisfaccion) AS mean_score
    FROM clean WHERE tienda <> '' GROUP BY ALL)
SELECT m.*, coalesce(p.encuestas, 0) AS prev_encuestas, p.mean_score AS prev_mean_score,
    coalesce(y.encuestas, 0) AS year_ago_encuestas, y.mean_score AS year_ago_mean_score
FROM months AS m
LEFT JOIN months AS p ON p.tienda = m.tienda AND p.mes = m.mes - INTERVAL 1 MONTH
LEFT JOIN months AS y ON y.tienda = m.tienda AND y.mes = m.mes - INTERVAL 1 YEAR
"""


def shop_rolling_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's mean satisfaction over a 30-day rolling window.

    One row per shop and day with responses. All responses in the window are weighted equally.
    """
    return shops.compute_rolling_satisfaction(inputs.clean(spark, data_dir))


SHOP_ROLLING_SATISFACTION_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT DISTINCT tienda, fecha::DATE AS dia, count(*) OVER (PARTITION BY tienda, dia) AS encuestas,
    count(*) OVER w AS encuestas_30d, avg(satisfaccion) OVER w AS mean_score_30d
FROM clean WHERE tienda <> ''
WINDOW w AS (PARTITION BY tienda ORDER BY fecha::DATE RANGE INTERVAL 29 DAY PRECEDING)
"""


def lowest_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's three lowest-rated products, along with their overall mean scores.

    A product needs at least five scores in the shop. A high overall mean suggests a shop-specific
    problem.
    """
    return shops.lowest_rated_products(inputs.clean(spark, data_dir))


LOWEST_RATED_PRODUCTS_SQL = f"""
WITH {sql.LAYER_CTES},
scored AS (
    SELECT *, avg(satisfaccion) OVER (PARTITION BY producto) AS overall_mean FROM clean
    WHERE satisfaccion IS NOT NULL AND producto <> ''),
rated AS (
    SELECT tienda, producto, count(*) AS n_scores, sum(satisfaccion) / count(*) AS mean_score,
        overall_mean
    FROM scored WHERE tienda <> '' GROUP BY ALL HAVING n_scores >= 5)
SELECT tienda, row_number() OVER (
        PARTITION BY tienda ORDER BY mean_score, n_scores DESC, producto)::INT AS position,
    * EXCLUDE tienda
FROM rated QUALIFY position <= 3
"""


def shop_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least seven days in which a shop reported no valid responses.

    One row per shop and gap. A gap more often indicates a failed export than a closed shop.
    """
    return shops.find_reporting_gaps(inputs.clean(spark, data_dir))


SHOP_REPORTING_GAPS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT tienda, lag(fecha::DATE) OVER (PARTITION BY tienda ORDER BY fecha) + 1 AS gap_start,
    fecha::DATE - 1 AS gap_end, (gap_end - gap_start + 1)::INT AS n_days
FROM clean WHERE tienda <> '' QUALIFY n_days >= 7
"""
