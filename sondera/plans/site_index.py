"""Persist a site's search index and edge table, and run single queries against the index."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from sondera.functions.text import words
from sondera.sinks.tables import replace_parquet
from sondera.site import graph, search

POSTINGS = "postings.parquet"
EDGES = "edges.parquet"


def store_postings(pages: DataFrame, folder: str) -> DataFrame:
    """Overwrite the search index under ``folder`` and return it."""
    return replace_parquet(search.build_postings(pages), f"{folder}/{POSTINGS}")


def store_edges(pages: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table of link and tag edges under ``folder`` and return it."""
    return replace_parquet(graph.build_site_edges(pages), f"{folder}/{EDGES}")


def search_index(query: str, pages: DataFrame, folder: str) -> DataFrame:
    """Run a keyword or tag query against the index under ``folder`` and return hits in rank order.

    Query terms are pushed down to Parquet as prefix filters, so most of the index is never read.
    """
    spark = pages.sparkSession
    query_df = spark.sql("SELECT 0 AS search_id, ? AS search_text", [query])
    terms = query_df.select(words(lower(lit(query.removeprefix("#"))))).first()[0]
    prefix_filter = reduce(or_, map(col("token").startswith, terms), lit(False))
    postings = spark.read.parquet(f"{folder}/{POSTINGS}").filter(prefix_filter)
    if query.startswith("#"):
        hits = search.search_by_tag(pages, query_df, postings)
    else:
        hits = search.search_by_words(postings, query_df)
    return hits.drop("search_id").orderBy("position")
