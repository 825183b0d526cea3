"""Tests for the physical plan properties that determine cost at scale."""

import re

import pytest
from pyspark.sql.functions import col, count, desc, length, spark_partition_id, struct

from sondera.operators import skew
from sondera.operators.ranking import NEXT, PREVIOUS, number_rows
from sondera.queries import indicators, inputs, listings, search
from sondera.runtime import by_default
from sondera.schema import VERSION_COLUMNS
from sondera.sources.folders import list_files
from sondera.surveys.history import build_version_history
from tests.support import assert_same_rows, write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, name):
    return re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE)


def test_cleaning_deduplicates_map_side_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(inputs.clean(spark, sample_dir))
    assert len(nodes(plan, "Exchange")) == 1
    assert len(nodes(plan, "WindowGroupLimit")) == 2
    assert not nodes(plan, r"\w*(Python|Arrow|Pandas)")


def test_monthly_trend_prunes_columns_and_parses_dates_once(spark, sample_dir, plan_of):
    plan = plan_of(indicators.monthly_trend(spark, sample_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "fecha",
        "id_respuesta",
        "satisfaccion",
        *VERSION_COLUMNS,
    }
    assert plan.count("regexp_replace(fecha") == 1


def test_recent_pages_feed_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(listings.recent_pages_feed(spark, sample_dir))
    assert nodes(plan, "TakeOrderedAndProject") and not nodes(plan, "Exchange")


def test_large_folder_listing_is_not_broadcast(spark, tmp_path, plan_of):
    files = list_files(
        spark, write_files(tmp_path, {f"{n**9}.md": "" for n in range(2000)})
    )
    with by_default(spark, "spark.sql.autoBroadcastJoinThreshold", "5000"):
        plan = plan_of(
            spark.range(10**9).join(files, col("id") == length("file_path"), "left")
        )
    assert not nodes(plan, "BroadcastExchange")


@pytest.mark.parametrize("query", [search.page_prefix_search, search.page_tag_search])
def test_search_shuffles_only_matches_and_top_results(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert len(exchanges) == 3 and not any(
        re.search("text|token", line) for line in exchanges
    )
    assert len(nodes(plan, "WindowGroupLimit")) == 2


def test_tag_search_filters_pages_before_tokenizing(spark, sample_dir, plan_of):
    plan = plan_of(search.page_tag_search(spark, sample_dir))
    # A formatted plan lists operator details bottom-up, starting from the scans.
    assert plan.index("Join type: LeftSemi") < plan.index(
        "posexplode(regexp_extract_all"
    )


def test_version_history_shuffles_once_without_hot_keys(spark, sample_dir, plan_of):
    assert (
        len(
            nodes(
                plan_of(build_version_history(inputs.raw(spark, sample_dir))),
                "Exchange",
            )
        )
        == 1
    )


def test_hot_keys_are_detected_without_counting_every_row(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    assert [row.key for row in skew.find_hot_keys(df, ["key"]).collect()] == [-1]
    assert skew.find_hot_keys(df.where("key >= 0"), ["key"]) is None


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame in which key 0 has 90% of the rows."""
    return spark.range(2000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, one_hot_key, how
):
    lookup_df = spark.range(0, 2000, 20).toDF("key").withColumn("value", -col("key"))
    joined_df = skew.salted_join(one_hot_key, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, one_hot_key.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_group_aggregates_keep_hot_key_spread_across_partitions(one_hot_key):
    counts_df = skew.with_group_aggregates(one_hot_key, ["key"], {"n": count("*")})
    assert {row.n for row in counts_df.collect()} == {1, 1801}
    assert largest_task_share(counts_df) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_hot_key_slices(one_hot_key):
    numbered_df = number_rows(
        one_hot_key, ["key"], [desc("id")], neighbours=struct("id")
    )
    window = "OVER (PARTITION BY key ORDER BY id DESC)"
    assert_same_rows(
        numbered_df.select("id", "position", col(PREVIOUS)["id"], col(NEXT)["id"]),
        one_hot_key.selectExpr(
            "id", *(f"{f} {window}" for f in ("rank()", "lag(id)", "lead(id)"))
        ),
    )
