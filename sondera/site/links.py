"""Extract links from notes and resolve them to target pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from sondera.functions import markdown
from sondera.functions.columns import ColumnOrName
from sondera.functions.paths import (
    file_name,
    is_index,
    parent,
    percent_decode,
    segments,
    simple_slug,
    slug_path,
)
from sondera.operators.layout import compute_once
from sondera.operators.skew import salted_join
from sondera.runtime import materialize

STRATEGIES = ("absolute", "relative", "shortest")


def extract_links(notes: DataFrame, targets: ColumnOrName | None = None) -> DataFrame:
    """Return each note's distinct links with their ``kind``, count ``n`` and ``first_place``.

    Links are parsed from ``body`` unless a precomputed ``targets`` array column is given. Anchors
    are stripped from internal targets; targets are otherwise unchanged.
    """
    targets = markdown.link_targets("body") if targets is None else targets
    exploded = notes.select(
        "file_path", "slug", posexplode(targets).alias("place", "target")
    )
    links = exploded.withColumn("kind", markdown.link_kind("target"))
    page = when(col("kind") == markdown.INTERNAL, substring_index("target", "#", 1))
    target = coalesce(page, "target").alias("target")
    return links.groupBy("file_path", "slug", "kind", target).agg(
        count("*").alias("n"), F.min("place").alias("first_place")
    )


def _with_literal_targets(links: DataFrame) -> DataFrame:
    """Resolve each target against the site root and its note's folder, without a file lookup."""
    decoded = compute_once(links, decoded=percent_decode("target"))
    parts = segments("decoded")
    normalized = compute_once(
        decoded,
        path=slug_path(
            array_join(F.filter(parts, lambda part: ~part.isin(".", "..")), "/")
        ),
        n_up=size(F.filter(parts, lambda part: part == "..")),
        home=segments(parent("slug")),
    )
    page_path = regexp_replace("path", r"(?:\A|/)index\z", "")
    is_folder = col("decoded").endswith("/") | (col("path") == "") | is_index("path")

    def build_address(base: Column) -> Column:
        path = concat_ws("/", base, nullif(page_path, lit("")))
        return concat(path, when(is_folder, "/").otherwise(""))

    relative_base = F.slice("home", 1, greatest(size("home") - col("n_up"), lit(0)))
    return normalized.select(
        *links.columns,
        build_address(array().cast("array<string>")).alias("absolute_target"),
        build_address(relative_base).alias("relative_target"),
        when(col("n_up") == 0, page_path).otherwise("/").alias("name"),
    )


def resolve_links(links: DataFrame, files: DataFrame) -> DataFrame:
    """Return the internal ``links`` with a resolved target column for each of the ``STRATEGIES``.

    ``files`` contains the ``slug`` of every site file. The shortest strategy resolves a bare name
    if exactly one slug ends in it, and otherwise falls back to the absolute target.
    """
    internal_links = links.filter(col("kind") == markdown.INTERNAL)
    unique_names = (
        files.groupBy(file_name("slug").alias("name"))
        .agg(F.min("slug").alias("first"), F.max("slug").alias("last"))
        .filter(col("first") == col("last"))
        .select("name", simple_slug("first").alias("named_page"))
    )
    literal_targets = materialize(_with_literal_targets(internal_links))
    return (
        salted_join(literal_targets, unique_names, ["name"], ["file_path"], "left")
        .withColumn("shortest_target", coalesce("named_page", "absolute_target"))
        .drop("name", "named_page")
    )


def with_found_flag(
    resolved: DataFrame, files: DataFrame, strategy: str = "shortest"
) -> DataFrame:
    """Add ``found``, which is true if the target resolved by ``strategy`` exists in ``files``."""
    join_key = f"{strategy}_target"
    pages = files.select(
        simple_slug("slug").alias(join_key), lit(True).alias("found")
    ).distinct()
    joined = salted_join(
        materialize(resolved), pages, [join_key], ["file_path"], "left"
    )
    return joined.withColumn("found", isnotnull("found"))


def collect_outgoing_links(
    resolved: DataFrame, strategy: str = "shortest"
) -> DataFrame:
    """Collect each note's distinct target pages into ``links``, ordered by first occurrence."""
    if strategy not in STRATEGIES:
        raise ValueError(f"The strategy must be one of {STRATEGIES}, not {strategy}")
    link = struct("first_place", col(f"{strategy}_target").alias("page"))
    sorted_pages = sort_array(collect_list(link))["page"]
    return resolved.groupBy("file_path").agg(
        array_distinct(sorted_pages).alias("links")
    )
