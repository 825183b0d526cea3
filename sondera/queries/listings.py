"""Page summary and listing queries for a documentation site."""

from pyspark.sql import DataFrame, SparkSession

from sondera.operators.layout import ensure_parallelism
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.sinks.tables import replace_parquet
from sondera.site import listings, summaries
from sondera.sources.tables import read_table


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each page using its description, falling back to its first sentences.

    One row per page, for listings and link previews. URLs are shortened to their host and path.
    """
    return summaries.build_page_summaries(
        ensure_parallelism(inputs.pages(spark, data_dir))
    )


def document_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count and reading time in minutes of each document.

    One row per document. Reading time assumes 200 words per minute and is rounded up.
    """
    reading_time_df = summaries.with_reading_time(
        read_table(spark, data_dir, "documents"), "text"
    )
    return reading_time_df.select("doc_id", "n_words", "minutes")


DOCUMENT_READING_TIME_SQL = f"""
SELECT doc_id, coalesce(len({sql.words("text")}), 0) AS n_words,
    ceil(n_words / 200)::BIGINT AS minutes
FROM documents
"""


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tag-to-page mapping and return each tag's page count and first ten pages.

    One row per tag and listed page. A page tagged ``a/b`` is also listed under ``a``.
    """
    tag_pages_df = listings.tag_pages(inputs.pages(spark, data_dir))
    return listings.tag_index(
        replace_parquet(tag_pages_df, new_scratch_dir(spark, "tag_pages"))
    )


TAG_INDEX_SQL = """
WITH tagged AS (SELECT *, string_split(unnest(tags), '/') AS parts FROM site_pages),
members AS (
    SELECT array_to_string(parts[:depth], '/') AS tag, slug, title, modified_at,
        bool_or(depth = len(parts)) AS is_direct
    FROM tagged, generate_series(1, len(parts)) AS d(depth) GROUP BY 1, 2, 3, 4)
SELECT tag, row_number() OVER (PARTITION BY tag
        ORDER BY ends_with('/' || slug, '/index') DESC, modified_at DESC NULLS LAST, lower(title),
            slug)::INT AS position,
    slug, title, count(*) OVER (PARTITION BY tag) AS n_pages,
    count(*) FILTER (is_direct) OVER (PARTITION BY tag) AS n_direct
FROM members QUALIFY position <= 10
"""


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct children of each folder.

    One row per folder and child, numbered in display order. A subfolder without an index page
    takes its date from its contents.
    """
    return listings.folder_listing(
        inputs.pages(spark, data_dir), inputs.run_time(spark)
    )


FOLDER_LISTING_SQL = f"""
WITH split AS (SELECT *, string_split(slug, '/') AS parts FROM site_pages),
folders AS (
    SELECT DISTINCT parts[:depth] AS path FROM split, range(2, len(parts)) AS d(depth)),
children AS (
    SELECT parts[:-2] AS home, slug AS child, false AS is_folder, title, modified_at FROM split
    WHERE len(parts) > 1 AND parts[-1] <> 'index'
    UNION ALL
    SELECT path[:-2], array_to_string(path, '/') || '/index', true, coalesce(own.title, path[-1]),
        CASE WHEN own.slug IS NOT NULL THEN own.modified_at ELSE coalesce(
            (SELECT max(modified_at) FROM split
                WHERE if(parts[-1] = 'index', parts[:-3], parts[:-2]) = path),
            TIMESTAMP '{inputs.RUN_TIME}') END
    FROM folders LEFT JOIN split AS own ON own.parts = path || ['index'])
SELECT array_to_string(home, '/') AS folder, * EXCLUDE home, row_number() OVER (PARTITION BY home
    ORDER BY is_folder DESC, modified_at DESC NULLS LAST, lower(title), child)::INT AS position
FROM children WHERE home <> ['tags']
"""


def page_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's breadcrumbs: the home page, its ancestor folders and the page itself.

    One row per page and breadcrumb, with its label and link target.
    """
    return listings.build_breadcrumbs(inputs.pages(spark, data_dir))


PAGE_BREADCRUMBS_SQL = """
WITH split AS (SELECT *, string_split(slug, '/') AS parts FROM site_pages),
steps AS (
    SELECT page.slug, depth, array_to_string(page.parts[:depth], '/') || '/' AS target,
        folder.title,
        coalesce(string_split(page.file_path, '/')[:-2][depth], page.parts[depth]) AS name
    FROM (SELECT *, unnest(range(1, len(parts))) AS depth FROM split) AS page
    LEFT JOIN split AS folder ON folder.parts = page.parts[:depth] || ['index']
    UNION ALL SELECT slug, len(parts), slug, title, parts[-1] FROM split WHERE parts[-1] <> 'index')
SELECT slug, depth::INT + 1 AS position, target,
    replace(coalesce(nullif(title, 'index'), name), '-', ' ') AS label
FROM steps UNION ALL SELECT slug, 1, '/', 'Home' FROM split
"""


def recent_pages_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently modified pages for the site's feed.

    Undated pages sort last. The first three are flagged for the recent notes list.
    """
    return listings.get_recent_pages(inputs.pages(spark, data_dir))


RECENT_PAGES_FEED_SQL = """
SELECT row_number() OVER (ORDER BY modified_at DESC NULLS LAST, lower(title), slug)::INT
        AS position,
    slug, title, modified_at, position <= 3 AS in_recent_notes
FROM site_pages QUALIFY position <= 10
"""
