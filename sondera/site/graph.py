"""The graph of a site's pages and tags. Pages are keyed by simple slug, the form used in links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from sondera.functions.columns import or_zero, reusable
from sondera.functions.paths import HOME, parent, prefixes, simple_slug
from sondera.operators.components import connected_components
from sondera.operators.conform import union_by_name
from sondera.operators.graph import both_ways, compute_ego_network_sizes
from sondera.operators.pagerank import pagerank
from sondera.operators.skew import salted_join
from sondera.operators.traversal import shortest_hops
from sondera.runtime import materialize, materialize_table

LINK_EDGE = "link"
TAG_EDGE = "tag"


@reusable
def _explode_link_targets() -> Column:
    return explode(array_distinct(array_compact("links"))).alias("target")


@reusable
def _explode_tag_targets() -> Column:
    tags = array_distinct(array_compact("tags"))
    return explode(transform(tags, lambda tag: concat(lit("tags/"), tag))).alias(
        "target"
    )


@reusable
def _node_slug(name: str) -> Column:
    return simple_slug("slug").alias(name)


def find_backlinks(pages_df: DataFrame) -> DataFrame:
    """Return each page's backlinks. A page with none gets one row with a null source."""
    links_df = pages_df.select(
        col("slug").alias("source_slug"),
        col("title").alias("source_title"),
        _explode_link_targets(),
    )
    counts_df = links_df.groupBy("target").agg(count("*").alias("n_backlinks"))
    targets_df = materialize(
        pages_df.select("slug", _node_slug("target")).join(counts_df, "target", "left")
    )
    backlinks_df = salted_join(
        links_df, targets_df, ["target"], spread_by=["source_slug"]
    )
    orphans_df = targets_df.filter(isnull("n_backlinks"))
    return union_by_name([backlinks_df, orphans_df]).select(
        "slug",
        "source_slug",
        "source_title",
        or_zero("n_backlinks").alias("n_backlinks"),
    )


def find_dangling_links(pages_df: DataFrame) -> DataFrame:
    """Find link targets that match no page, classified as folder listing, tag listing or missing."""
    nested_pages_df = pages_df.filter(col("slug").contains("/"))
    folders = transform(
        prefixes(parent("slug")), lambda folder: concat(folder, lit("/"))
    )
    targets_df = union_by_name(
        [
            pages_df.select(_explode_link_targets(), col("slug").alias("source")),
            pages_df.select(_node_slug("target"), lit(True).alias("is_page")),
            nested_pages_df.select(
                explode(folders).alias("target"), lit(True).alias("is_folder")
            ),
            pages_df.select(_explode_tag_targets(), lit(True).alias("is_tag")),
        ]
    )
    kind = (
        when(F.max("is_folder"), "folder")
        .when(F.max("is_tag"), TAG_EDGE)
        .otherwise("missing")
    )
    return (
        targets_df.groupBy("target")
        .agg(
            kind.alias("kind"),
            count("source").alias("n_sources"),
            F.min("source").alias("first_source"),
            F.max("is_page").alias("is_page"),
        )
        .filter((col("n_sources") > 0) & isnull("is_page"))
        .drop("is_page")
    )


def build_link_edges(pages_df: DataFrame) -> DataFrame:
    """Build an edge from each page to each distinct existing page it links to."""
    links_df = pages_df.select(_node_slug("source"), "links").select(
        "source", _explode_link_targets()
    )
    targets_df = pages_df.select(_node_slug("target"))
    valid_links_df = salted_join(
        links_df, targets_df, ["target"], spread_by=["source"], how="left_semi"
    )
    return valid_links_df.select("source", "target")


def build_site_edges(pages_df: DataFrame) -> DataFrame:
    """Union the link edges and page-to-tag edges, with the edge type in ``kind``."""
    tag_edges_df = pages_df.select(_node_slug("source"), "tags").select(
        "source", _explode_tag_targets()
    )
    edges_by_kind = {LINK_EDGE: build_link_edges(pages_df), TAG_EDGE: tag_edges_df}
    return union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in edges_by_kind.items()
    )


def compute_node_degrees(pages_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Compute the in, out and total degree of each page and edge endpoint. Self-loops count once."""
    endpoints_df = union_by_name(
        [
            pages_df.select(_node_slug("node"), lit(True).alias("is_page")),
            edges_df.select(col("source").alias("node"), lit(True).alias("leaves")),
            edges_df.select(
                col("target").alias("node"), col("source").alias("enters_from")
            ),
        ]
    )
    non_loop_in_degree = count_if(col("enters_from") != col("node"))
    return endpoints_df.groupBy("node").agg(
        (count("is_page") > 0).alias("is_page"),
        count("leaves").alias("n_out"),
        count("enters_from").alias("n_in"),
        (count("leaves") + non_loop_in_degree).alias("degree"),
    )


def get_neighbourhood(
    pages_df: DataFrame, seed: str = HOME, depth: int = 2
) -> DataFrame:
    """Return the edges among nodes within ``depth`` hops of ``seed``, ignoring edge direction.

    A negative depth returns the whole graph, with null hops for nodes unreachable from the seed.
    """
    edges_df = materialize_table(build_site_edges(pages_df))
    seed_df = pages_df.sparkSession.range(1, numPartitions=1).select(
        lit(seed).alias("node"), lit(seed).alias("origin")
    )
    adjacency_df = both_ways(edges_df).selectExpr(
        "source AS node", "array(target) AS targets"
    )
    max_hops, how = (depth, "inner") if depth >= 0 else (None, "left")
    hops_df = materialize_table(
        shortest_hops(adjacency_df, seed_df, max_hops, has_hubs=True)
    )
    sources_df, targets_df = (
        hops_df.selectExpr(f"node AS {endpoint}", f"hops AS {endpoint}_hops")
        for endpoint in ("source", "target")
    )
    subgraph_df = salted_join(edges_df, targets_df, ["target"], ["source"], how).join(
        sources_df, "source", how
    )
    return subgraph_df.select("source", "target", "kind", "source_hops", "target_hops")


def compute_local_graph_sizes(pages_df: DataFrame) -> DataFrame:
    """Count the nodes and edges of the one-hop graph shown on each page."""
    sizes_df = pages_df.select("slug", _node_slug("node")).join(
        compute_ego_network_sizes(build_site_edges(pages_df)), "node", "left"
    )
    return sizes_df.select(
        "slug",
        (or_zero("n_neighbours") + 1).alias("n_nodes"),
        or_zero("n_edges").alias("n_edges"),
    )


def compute_click_depth(pages_df: DataFrame) -> DataFrame:
    """Compute each page's click depth from the nearest entry page, or null if it is unreachable.

    Entry pages are the home page and the index pages of the top-level folders.
    """
    entry_pages_df = pages_df.filter(col("slug").rlike(r"\A(?:[^/]*+/)?index\z"))
    seeds_df = entry_pages_df.select(_node_slug("node"), col("slug").alias("origin"))
    hops_df = shortest_hops(
        pages_df.select(_node_slug("node"), col("links").alias("targets")), seeds_df
    )
    return (
        pages_df.select("slug", _node_slug("node"))
        .join(hops_df, "node", "left")
        .selectExpr("slug", "hops AS clicks", "origin AS entry_slug")
    )


def _build_indexed_graph(pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each ``slug`` an integer ``node`` ID, and return the nodes and ID-based link edges.

    Iterative jobs then shuffle eight-byte IDs instead of slugs. The IDs are nondeterministic, so
    they are materialized before anything depends on them.
    """
    node_id = monotonically_increasing_id().alias("node")
    nodes_df = materialize_table(pages_df.select("slug", "links", node_id))
    links_df = nodes_df.select(col("node").alias("source"), _explode_link_targets())
    edges_df = salted_join(
        links_df, nodes_df.select(_node_slug("target"), "node"), ["target"], ["source"]
    )
    return nodes_df.drop("links"), materialize_table(
        edges_df.selectExpr("source", "node AS target")
    )


def find_page_components(pages_df: DataFrame) -> DataFrame:
    """Find the weakly connected component of each page in the link graph."""
    return connected_components(*_build_indexed_graph(pages_df), name="slug").drop(
        "node"
    )


def importance(pages_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank, normalized to a mean of 1, and its in- and out-degree."""
    nodes_df, edges_df = _build_indexed_graph(pages_df)
    degrees_df = (
        edges_df.unpivot([], ["source", "target"], "end", "node")
        .groupBy("node")
        .pivot("end", ["target", "source"])
        .count()
        .toDF("node", "n_in", "n_out")
    )
    ranked_df = nodes_df.join(pagerank(nodes_df, edges_df, damping), "node").join(
        degrees_df, "node", "left"
    )
    return ranked_df.drop("node").fillna(0, ["n_in", "n_out"])
