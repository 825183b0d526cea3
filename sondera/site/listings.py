"""Build a site's tag listings, folder listings, recent-page lists and breadcrumbs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    row_number,
    rtrim,
    struct,
    transform,
    translate,
    when,
)

from sondera.functions.dates import timestamp_literal
from sondera.functions.paths import (
    file_name,
    is_index,
    parent,
    prefixes,
    segments,
    simple_slug,
)
from sondera.operators.ranking import POSITION, number_rows, top_n_per_group
from sondera.operators.skew import salted_join
from sondera.runtime import materialize


def _newest_first(tiebreaker: str) -> list[Column]:
    return [desc_nulls_last("modified_at"), lower("title"), col(tiebreaker)]


def explode_tag_memberships(pages: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per page and ``tag``, including ancestor tags.

    A page tagged ``a/b`` also gets a row for ``a``; ``is_direct`` is false for inherited tags.
    """
    all_tags = array_distinct(flatten(transform(array_compact("tags"), prefixes)))
    return (
        pages.withColumn("tag", explode(all_tags))
        .withColumn("is_direct", array_contains(array_compact("tags"), col("tag")))
        .drop("tags")
    )


def tag_pages(pages: DataFrame) -> DataFrame:
    """Return all pages for each tag."""
    return explode_tag_memberships(pages.select("slug", "title", "modified_at", "tags"))


def tag_index(memberships: DataFrame, per_tag: int = 10) -> DataFrame:
    """Return the page counts and top pages for each tag in the output of :func:`tag_pages`.

    Folder index pages rank first, followed by the most recently modified pages.
    """
    counts = memberships.groupBy("tag").agg(
        count("*").alias("n_pages"), count_if("is_direct").alias("n_direct")
    )
    order_by = [is_index("slug").desc(), *_newest_first("slug")]
    top_n = top_n_per_group(memberships, ["tag"], order_by, per_tag)
    return top_n.join(counts, "tag").select(
        "tag", POSITION, "slug", "title", "n_pages", "n_direct"
    )


def _build_subfolder_entries(nested_pages: DataFrame, run_time: datetime) -> DataFrame:
    """Build a listing entry for each subfolder from its index page, or else from its contents."""
    path = col("path")
    page = struct("title", "modified_at")
    listing_folder = when(is_index("slug"), parent(parent("slug"))).otherwise(
        parent("slug")
    )
    folders = (
        nested_pages.withColumn("shown_in", listing_folder)
        .withColumn("path", explode(prefixes(parent("slug"))))
        .filter(path.contains("/"))
        .groupBy(path)
        .agg(
            F.max(when(col("slug") == concat(path, lit("/index")), page)).alias(
                "index"
            ),
            F.max(when(col("shown_in") == path, col("modified_at"))).alias("latest"),
        )
    )
    fallback_page = struct(
        file_name(path).alias("title"),
        coalesce("latest", timestamp_literal(run_time)).alias("modified_at"),
    )
    return folders.withColumn("page", coalesce("index", fallback_page)).select(
        parent(path).alias("folder"),
        concat(path, lit("/index")).alias("child"),
        lit(True).alias("is_folder"),
        "page.*",
    )


def folder_listing(pages: DataFrame, run_time: datetime) -> DataFrame:
    """List the children of each folder except the root and ``tags``.

    Subfolders sort first, followed by the most recently modified pages.
    """
    nested_pages = pages.filter(col("slug").contains("/"))
    files = nested_pages.filter(~is_index("slug")).select(
        parent("slug").alias("folder"),
        col("slug").alias("child"),
        lit(False).alias("is_folder"),
        "title",
        "modified_at",
    )
    children = files.unionByName(
        _build_subfolder_entries(nested_pages, run_time)
    ).filter(col("folder") != "tags")
    order_by = [desc("is_folder"), *_newest_first("child")]
    ranked = number_rows(materialize(children), ["folder"], order_by)
    return ranked.select(*children.columns, col(POSITION).cast("int"))


def build_breadcrumbs(pages: DataFrame, home_label: str = "Home") -> DataFrame:
    """Build the breadcrumbs from the home page to each page, with one row per level.

    A folder is labelled with the title of its index page, falling back to its name on disk.
    """
    slug, path = col("slug"), col("path")
    path_prefixes = array_remove(prefixes(rtrim(simple_slug("slug"), lit("/"))), "")
    exploded_paths = posexplode(array_prepend(path_prefixes, "")).alias("i", "path")
    breadcrumbs = pages.select(slug, "title", "file_path", exploded_paths)
    index_pages = pages.filter(is_index("slug")).select(
        parent("slug").alias("path"), col("title").alias("folder_title")
    )
    is_page = (path == slug) & ~is_index("slug")
    title = when(is_page, col("title")).otherwise(col("folder_title"))
    folder_name = when(~is_page, get(segments(parent("file_path")), col("i") - 1))
    label = coalesce(nullif(title, lit("index")), folder_name, file_name(path))
    return salted_join(
        breadcrumbs, index_pages, ["path"], spread_by=["slug"], how="left"
    ).select(
        slug,
        (col("i") + 1).alias(POSITION),
        when(is_page, path).otherwise(concat(path, lit("/"))).alias("target"),
        when(path == "", home_label)
        .otherwise(translate(label, "-", " "))
        .alias("label"),
    )


def get_recent_pages(
    pages: DataFrame, feed_limit: int = 10, recent_limit: int = 3
) -> DataFrame:
    """Return the latest pages for the feed, flagging the first ``recent_limit`` as recent notes."""
    order_by = _newest_first("slug")
    latest = (
        pages.select("slug", "title", "modified_at")
        .orderBy(*order_by)
        .limit(feed_limit)
    )
    ranked = latest.select(
        row_number().over(Window.orderBy(*order_by)).alias(POSITION), "*"
    )
    return ranked.withColumn("in_recent_notes", col(POSITION) <= recent_limit)
