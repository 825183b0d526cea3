"""Tests for graph traversal, summaries and snippets against Python reference implementations."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from sondera.operators import traversal
from sondera.operators.components import connected_components
from sondera.queries import graph, inputs, listings, search, sql
from sondera.site import graph as site_graph
from sondera.site import search as site_search
from sondera.sources.tables import read_table
from tests.brute_force.notes import simple
from tests.support import assert_same_rows, load, run_sql, to_sorted_tuples


@pytest.fixture
def pages(data_dir):
    return {page["slug"]: page for page in load(data_dir, "site_pages")}


@pytest.fixture
def edges(pages):
    slug_lookup = {simple(slug): slug for slug in pages}
    return {
        (slug, slug_lookup[t])
        for slug, page in pages.items()
        for t in page["links"]
        if t in slug_lookup
    }


def test_click_depth(spark, data_dir, pages, edges):
    visited = {
        slug: (0, slug) for slug in pages if re.fullmatch("([^/]*/)?index", slug)
    }
    while candidates := [
        (t, visited[s]) for s, t in edges if s in visited and t not in visited
    ]:
        visited |= {
            t: (clicks + 1, entry)
            for t, (clicks, entry) in sorted(candidates, reverse=True)
        }
    expected = [(slug, *visited.get(slug, (None, None))) for slug in pages]
    assert_same_rows(graph.page_click_depth(spark, data_dir), expected)


@pytest.mark.parametrize("steps", [(1,), (-1, 1)], ids=["one_way", "both_ways"])
def test_long_cycle_traversal_needs_far_fewer_iterations_than_hops(
    spark, monkeypatch, steps
):
    size = 3000
    calls = []
    original_advance = traversal._advance
    monkeypatch.setattr(traversal, "_HOPS_PER_SHORTCUTS", 24)
    monkeypatch.setattr(
        traversal, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    adjacency = {node: [(node + step) % size for step in steps] for node in range(size)}
    adjacency[700].append(1200)
    visited, frontier = {}, {0: "b", 2000: "a"}
    for hops in range(size):
        visited |= {node: (hops, origin) for node, origin in frontier.items()}
        candidates = [
            (t, origin) for node, origin in frontier.items() for t in adjacency[node]
        ]
        frontier = {
            node: origin
            for node, origin in sorted(candidates)[::-1]
            if node not in visited
        }

    links = spark.createDataFrame(adjacency.items(), ["node", "targets"])
    seeds = spark.createDataFrame([(0, "b"), (2000, "a")], ["node", "origin"])
    result = traversal.shortest_hops(links, seeds)
    assert_same_rows(result, [(node, *nearest) for node, nearest in visited.items()])
    assert len(calls) <= 48


def test_components(spark, data_dir, pages, edges):
    components = {slug: {slug} for slug in pages}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (slug, min(members), len(members)) for slug, members in components.items()
    ]
    assert_same_rows(graph.page_components(spark, data_dir), expected)


def test_long_chain_is_one_component(spark):
    nodes = spark.range(5000).toDF("node")
    edges = spark.range(4999).selectExpr("id AS source", "id + 1 AS target")
    assert to_sorted_tuples(
        connected_components(nodes, edges).drop("node").distinct()
    ) == [(0, 5000)]


@pytest.mark.usefixtures("as_if_large")
def test_components_merge_across_partitions(spark):
    edge_exprs = "id AS source", "id + 1 AS target"
    chains = (
        spark.range(2999)
        .filter("id % 1000 < 999")
        .selectExpr(*edge_exprs)
        .repartition(7, "source")
    )
    result = connected_components(spark.range(3001).toDF("node"), chains)
    expected = [(node, node - node % 1000, 1000) for node in range(3000)]
    assert_same_rows(result, [*expected, (3000, 3000, 1)])


def test_pagerank_is_within_tolerance_of_exact_solution(spark, data_dir, pages, edges):
    node_index = {slug: i for i, slug in enumerate(pages)}
    n = len(pages)
    out_degree = Counter(s for s, _ in edges)
    in_degree = Counter(t for _, t in edges)
    transition_matrix = np.zeros((n, n))
    for source, target in edges:
        transition_matrix[node_index[target], node_index[source]] = (
            1 / out_degree[source]
        )
    for slug in set(pages) - set(out_degree):
        transition_matrix[:, node_index[slug]] = 1 / n
    exact_ranks = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15)
    )

    result = to_sorted_tuples(graph.page_importance(spark, data_dir))
    assert len(result) == n
    for slug, importance, *degrees in result:
        assert importance == pytest.approx(exact_ranks[node_index[slug]], rel=0.001)
        assert degrees == [in_degree[slug], out_degree[slug]]


def test_negative_depth_returns_full_graph(spark, odd_dir):
    full_graph = site_graph.get_neighbourhood(
        inputs.pages(spark, odd_dir), seed="c/0", depth=-1
    )
    edges = run_sql(odd_dir, f"WITH {sql.GRAPH_CTES} FROM edges")
    assert_same_rows(full_graph.select("source", "target", "kind"), edges)
    distant_edge = ("c/12", "c/13", "link", 12, 13)
    unreachable_edge = ("sola", "sola", "link", None, None)
    assert {distant_edge, unreachable_edge} < {*to_sorted_tuples(full_graph)}


def shorten_urls_reference(text):
    return re.sub(r"https?://(\S*)", lambda match: match[1].split("?")[0], text)


def test_summaries(spark, data_dir, pages):
    def summarize(text):
        sentences = []
        escaped = html.escape(text).replace("&#x27;", "&#039;")
        for fragment in re.sub(r"\s+", " ", shorten_urls_reference(escaped)).split(
            ". "
        ):
            sentence = fragment.removesuffix(".") + "."
            if not fragment or (
                sentences and len(" ".join([*sentences, sentence])) > 150
            ):
                break
            sentences.append(sentence)
        summary = " ".join(sentences)
        return summary if len(summary) <= 300 else summary[:300] + "..."

    def build_expected_row(page):
        desc = page["description"]
        return (
            page["slug"],
            shorten_urls_reference(desc) if desc else summarize(page["page_text"]),
            bool(desc),
        )

    assert_same_rows(
        listings.page_summary(spark, data_dir), map(build_expected_row, pages.values())
    )


def test_snippets(spark, data_dir, pages):
    search_texts = {
        row["search_id"]: row["search_text"] for row in load(data_dir, "saved_searches")
    }

    def highlight(word, tokens):
        token = max(
            (token for token in tokens if token in word.lower()), key=len, default=None
        )
        span = r'<span class="highlight">\g<0></span>'
        return (
            re.sub(re.escape(token), span, word, flags=re.IGNORECASE) if token else word
        )

    def build_expected_row(search_id, slug):
        tokens = search_texts[search_id].lower().split()
        words = pages[slug]["page_text"].split()
        hits = [word.lower().startswith(tuple(tokens)) for word in words]
        _, best_start = max(
            ((sum(hits[i : i + 30]), i) for i in range(len(words) - 30)), default=(0, 0)
        )
        start = max(best_start - 30, 0)
        snippet = " ".join(
            highlight(word, tokens) for word in words[:-1][start : start + 60]
        )
        return (
            search_id,
            slug,
            start,
            "..." * (start > 0) + snippet + "..." * bool(words),
        )

    hits = to_sorted_tuples(run_sql(data_dir, search.PAGE_PREFIX_SEARCH_SQL))
    assert_same_rows(
        search.search_snippets(spark, data_dir),
        [build_expected_row(h[0], h[2]) for h in hits],
    )


def test_search_over_postings_matches_search_over_pages(spark, odd_dir):
    postings = site_search.build_postings(inputs.pages(spark, odd_dir))
    result = site_search.search_by_words(
        postings, read_table(spark, odd_dir, "saved_searches")
    )
    assert_same_rows(result, run_sql(odd_dir, search.PAGE_PREFIX_SEARCH_SQL))


def test_postings_partition_size_stays_bounded_as_site_grows(spark, monkeypatch):
    monkeypatch.setattr(site_search, "TEXT_BYTES_PER_TASK", 20_000, raising=False)
    text = " ".join(f"word{n}" for n in range(30))

    def get_max_partition_size(n_pages):
        pages = spark.range(n_pages).selectExpr(
            "string(id) AS slug",
            "'' AS title",
            f"'{text}' AS page_text",
            "array('a') AS tags",
        )
        partition_ids = site_search.build_postings(pages).selectExpr(
            "spark_partition_id() AS task"
        )
        sizes = [
            size for _, size in to_sorted_tuples(partition_ids.groupBy("task").count())
        ]
        assert sum(sizes) == 31 * n_pages
        return max(sizes)

    assert get_max_partition_size(4000) < 1.5 * get_max_partition_size(400)


def test_vocabulary_sorts_only_partial_aggregates_and_breaks_ties_across_them(
    spark, capsys
):
    rows = [("title", "a", slug, 2, 1) for slug in ("é", "z", "b", "c", "d", "B", "e")]
    rows += [
        ("title", "a", "A", 3, 5),
        ("tags", "a", "x", 1, 2),
        ("tags", "a", None, 1, 1),
    ]
    schema = "field string, token string, slug string, place int, n bigint"
    vocabulary = site_search.build_vocabulary(spark.createDataFrame(rows, schema))
    vocabulary.explain()
    # The plan is printed from root to scan, so operators below the last Exchange run first.
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    assert to_sorted_tuples(vocabulary) == [
        ("tags", "a", 2, 3, None, 1),
        ("title", "a", 8, 12, "B", 2),
    ]
