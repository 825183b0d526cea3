"""Queries over the link graph of a documentation site."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.site_index import store_edges
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.site import graph


def page_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the backlinks of each page and identify orphan pages.

    One row per page and linking page. A page with no backlinks has one row with a null source.
    """
    return graph.find_backlinks(inputs.pages(spark, data_dir))


PAGE_BACKLINKS_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT page.slug, origin.slug AS source_slug, origin.title AS source_title,
    count(origin.slug) OVER (PARTITION BY page.slug) AS n_backlinks
FROM nodes AS page LEFT JOIN links ON target = page.node
LEFT JOIN nodes AS origin ON origin.node = source
"""


def page_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets with no matching page and count the pages that link to each.

    One row per target. ``kind`` indicates whether it resolves to a folder or tag listing, or is
    missing.
    """
    return graph.find_dangling_links(inputs.pages(spark, data_dir))


PAGE_DANGLING_LINKS_SQL = f"""
WITH {sql.GRAPH_CTES},
wanted AS (
    SELECT target, count(DISTINCT slug) AS n_sources, min(slug) AS first_source
    FROM nodes, unnest(nodes.links) AS l(target)
    WHERE target NOT IN (SELECT node FROM nodes) GROUP BY target)
SELECT target,
    CASE WHEN ends_with(target, '/') AND EXISTS (FROM nodes WHERE starts_with(slug, target))
        THEN 'folder'
        WHEN target IN (SELECT target FROM edges WHERE kind = 'tag') THEN 'tag'
        ELSE 'missing' END AS kind,
    n_sources, first_source
FROM wanted
"""


def page_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges between pages and tags and compute the degree of each node.

    One row per page or tag. The degree determines the node's size when the graph is rendered.
    """
    pages = inputs.pages(spark, data_dir)
    edges = store_edges(pages, new_scratch_dir(spark, "graph"))
    return graph.compute_node_degrees(pages, edges)


PAGE_LINK_GRAPH_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT name AS node, name IN (SELECT node FROM nodes) AS is_page,
    count(*) FILTER (source = name) AS n_out, count(*) FILTER (target = name) AS n_in,
    count(source) AS degree
FROM (SELECT node AS name FROM nodes UNION SELECT target FROM edges)
LEFT JOIN edges ON name IN (source, target) GROUP BY name
"""


def page_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph within two hops of the home page.

    One row per edge, with the distance to both endpoints. Traversal is undirected and may pass
    through tags.
    """
    return graph.get_neighbourhood(inputs.pages(spark, data_dir))


PAGE_NEIGHBOURHOOD_SQL = f"""
WITH RECURSIVE {sql.GRAPH_CTES},
steps AS (SELECT source, target FROM edges UNION SELECT target, source FROM edges),
walks(node, hops) AS (
    SELECT '/', 0
    UNION SELECT target, hops + 1 FROM walks JOIN steps ON source = node WHERE hops < 2),
near AS (SELECT node, min(hops) AS hops FROM walks GROUP BY node)
SELECT edges.*, a.hops AS source_hops, b.hops AS target_hops
FROM edges JOIN near AS a ON a.node = source JOIN near AS b ON b.node = target
"""


def page_local_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges in the one-hop graph shown on each page.

    One row per page. High counts identify pages whose graph is too crowded to render.
    """
    return graph.compute_local_graph_sizes(inputs.pages(spark, data_dir))


PAGE_LOCAL_GRAPH_SIZES_SQL = f"""
WITH {sql.GRAPH_CTES},
members AS (
    SELECT node AS centre, node AS member FROM nodes
    UNION SELECT source, target FROM edges UNION SELECT target, source FROM edges),
inside AS (
    SELECT a.centre FROM edges JOIN members AS a ON a.member = source
    JOIN members AS b ON b.member = target AND b.centre = a.centre)
SELECT slug, (SELECT count(*) FROM members WHERE centre = node) AS n_nodes,
    (SELECT count(*) FROM inside WHERE centre = node) AS n_edges
FROM nodes
"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from an entry page and identify unreachable pages.

    One row per page, with the nearest entry page: the home page or the index of a top-level folder.
    """
    return graph.compute_click_depth(inputs.pages(spark, data_dir))


def page_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the page link graph.

    One row per page, with its component's smallest slug and size.
    """
    return graph.find_page_components(inputs.pages(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page.

    One row per page. Scores are scaled to a mean of 1.
    """
    return graph.importance(inputs.pages(spark, data_dir))
