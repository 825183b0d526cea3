"""Expand embedded notes, sections and blocks to any depth.

Embedded parts form a directed graph. Cycles are detected first, and cyclic embeds are left
unexpanded. Both steps double the depth reached on each iteration, so a chain of 1,000 embeds takes
ten iterations. Expansion cost scales with the size of the expanded text; cycle detection is
quadratic in the cycle length.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from sondera.functions import wiki
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table, release
from sondera.site.wiki import Wiki, extract_note_parts

MISSING_NOTE = "missing_note"
MISSING_PART = "missing_part"
CYCLE = "cycle"
EXPANDED = "expanded"

_EMBED_KEY = ["file_path", "target"]


class Embeds(NamedTuple):
    """Note embeds as ``rows`` with a ``status``, and the ``parts`` they reference."""

    rows: DataFrame
    parts: DataFrame


def _part_key(file_col: str) -> Column:
    return concat(file_col, lit("#"), "anchor")


def _compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all reachable ``(origin, end)`` pairs among nodes with incoming and outgoing edges."""
    pruned = edges.join(edges.selectExpr("origin AS end"), "end", "left_semi")
    pruned = pruned.join(edges.selectExpr("end AS origin"), "origin", "left_semi")
    paths = materialize_table(
        pruned.select("origin", "end", lit(1).alias("hops")).distinct()
    )
    for max_hops in (2**iteration for iteration in count()):
        frontier = paths.filter(col("hops") == max_hops).selectExpr(
            "origin", "end AS via"
        )
        if frontier.isEmpty():
            return paths
        extensions = paths.selectExpr(
            "origin AS via", "end", f"hops + {max_hops} AS hops"
        )
        extended_paths = salted_join(frontier, extensions, ["via"], ["origin"]).drop(
            "via"
        )
        pairs = paths.unionByName(extended_paths).groupBy("origin", "end")
        paths, previous_paths = (
            materialize_table(pairs.agg(F.min("hops").alias("hops"))),
            paths,
        )
        release(previous_paths)


def _find_cyclic_embeds(embed_rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Find embeds whose target has a path back to a part that contains the embed."""
    targets = explode(array_distinct(wiki.split_at_embeds("text")["target"])).alias(
        "target"
    )
    references = parts.select(col("part").alias("origin"), "file_path", targets)
    edges = materialize_table(
        references.join(
            embed_rows.selectExpr(*_EMBED_KEY, "part AS end").dropna(), _EMBED_KEY
        )
    )
    return_paths = _compute_transitive_closure(edges).selectExpr(
        "end AS origin", "origin AS end"
    )
    return (
        edges.join(return_paths, ["origin", "end"], "left_semi")
        .select(*_EMBED_KEY)
        .distinct()
    )


def find_embeds(site: Wiki, checked_embeds: DataFrame) -> Embeds:
    """Resolve each note embed from ``check_embeds`` to its target part and assign a status."""
    embed_rows = checked_embeds.filter(col("kind") == wiki.NOTE).select(
        *_EMBED_KEY, "target_file"
    )
    embed_rows = embed_rows.withColumn("anchor", wiki.embed_anchor(col("target")))
    embed_rows = materialize_table(
        embed_rows.withColumn("part", _part_key("target_file"))
    )
    target_notes = site.notes.join(
        embed_rows.selectExpr("target_file AS file_path"), "file_path", "left_semi"
    )
    title = when(col("kind") == wiki.NOTE, format_string("# %s\n\n", "title"))
    parts = extract_note_parts(target_notes, "title").select(
        _part_key("file_path").alias("part"), "file_path", title.alias("lead"), "text"
    )
    parts = materialize_table(
        parts.join(embed_rows.select("part").distinct(), "part", "left_semi")
    )
    is_note = coalesce(col("target_file").endswith(".md"), lit(False))
    status = (
        when(~is_note, MISSING_NOTE)
        .when(isnull("exists"), MISSING_PART)
        .when(col("is_cycle"), CYCLE)
        .otherwise(EXPANDED)
    )
    existing = parts.select("part", lit(True).alias("exists"))
    cycles = _find_cyclic_embeds(embed_rows, parts).withColumn("is_cycle", lit(True))
    classified = salted_join(
        embed_rows.fillna({"part": ""}), existing, ["part"], _EMBED_KEY, "left"
    )
    classified = classified.join(cycles, _EMBED_KEY, "left").select(
        *embed_rows.columns, status.alias("status")
    )
    return Embeds(materialize_table(classified), parts)


def _make_fragment(text: Column, child: Column, depth: Column) -> Column:
    """Build a struct of ``text``, an optional trailing ``child`` part and the nesting ``depth``."""
    return struct(
        text.alias("text"), child.cast("string").alias("child"), depth.alias("depth")
    )


def _merge_fragments(df: DataFrame, fragments: Column) -> DataFrame:
    """Concatenate each part's fragments in ``place`` order, collapsing them if none has a child."""
    ordered = sort_array(collect_list(struct("place", fragments.alias("run"))))
    aggregated = df.groupBy("part").agg(flatten(ordered["run"]).alias("pieces"))
    has_children = exists("pieces.child", isnotnull)
    collapsed = _make_fragment(
        array_join("pieces.text", ""), lit(None), array_max("pieces.depth")
    )
    merged = (
        when(has_children, col("pieces")).otherwise(array(collapsed)).alias("pieces")
    )
    return materialize_table(
        aggregated.select("part", merged, has_children.alias("is_open"))
    )


def _split_into_fragments(parts: DataFrame, embed_rows: DataFrame) -> DataFrame:
    """Split each ``part`` at its expandable embeds, storing the fragments in ``pieces``."""
    children = embed_rows.filter(col("status") == EXPANDED).selectExpr(
        *_EMBED_KEY, "part AS child"
    )
    exploded = parts.select(
        "*", posexplode(wiki.split_at_embeds("text")).alias("place", "at")
    )
    joined = exploded.select("part", "file_path", "lead", "place", "at.*").join(
        children, _EMBED_KEY, "left"
    )
    prefix = when(col("place") == 0, col("lead"))
    has_no_child = isnull("child")
    text = concat_ws("", prefix, "prose", when(has_no_child, col("written")))
    return _merge_fragments(joined, array(_make_fragment(text, col("child"), lit(1))))


def _substitute_children(pending: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace each child reference in ``pending`` with that child's current fragments."""
    fragments = pending.select("part", posexplode("pieces").alias("place", "piece"))
    fragments = fragments.select("part", "place", "piece.*")
    children = parts.selectExpr("part AS child", "pieces")
    joined = salted_join(
        fragments.dropna(subset="child"), children, ["child"], ["part", "place"]
    )
    parent_fragment = array(_make_fragment(col("text"), lit(None), col("depth")))
    child_fragments = transform(
        "pieces", lambda x: _make_fragment(x.text, x.child, x.depth + col("depth"))
    )
    combined = joined.unionByName(
        fragments.filter(isnull("child")), allowMissingColumns=True
    )
    return _merge_fragments(
        combined, concat(parent_fragment, coalesce(child_fragments, array()))
    )


def expand_parts(embeds: Embeds) -> DataFrame:
    """Expand nested embeds until every embedded ``part`` is a single text fragment."""
    current = _split_into_fragments(embeds.parts, embeds.rows)
    expanded = current.filter("NOT is_open")
    while not (pending := current.filter("is_open")).isEmpty():
        current = _substitute_children(pending, expanded.union(pending))
        expanded = expanded.union(current.filter("NOT is_open"))
    return expanded


def get_expanded_embeds(embeds: Embeds, expanded: DataFrame) -> DataFrame:
    """Return each embed with its status, plus ``depth`` and ``text`` from :func:`expand_parts`."""
    joined = salted_join(embeds.rows, expanded, ["part"], _EMBED_KEY, "left")
    fragment = when(col("status") == EXPANDED, col("pieces")[0])
    content_cols = (fragment[name].alias(name) for name in ("depth", "text"))
    return joined.select(*_EMBED_KEY, "target_file", "anchor", "status", *content_cols)


def expand_bodies(notes: DataFrame, embeds: Embeds, expanded: DataFrame) -> DataFrame:
    """Expand the embeds in each note's ``body`` using the output of :func:`expand_parts`."""
    may_have_embeds = col("body").contains("![[")
    parts = notes.filter(may_have_embeds).selectExpr(
        "*", "file_path part", "'' lead", "body text"
    )
    substituted = _substitute_children(
        _split_into_fragments(parts, embeds.rows), expanded
    )
    bodies = substituted.selectExpr("part AS file_path", "pieces[0].text AS body")
    return bodies.union(notes.filter(~may_have_embeds).select("file_path", "body"))
