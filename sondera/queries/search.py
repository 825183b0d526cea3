"""Full-text search queries for a documentation site."""

from pyspark.sql import DataFrame, SparkSession

from sondera.plans.site_index import store_postings
from sondera.queries import inputs, sql
from sondera.runtime import new_scratch_dir
from sondera.site import search
from sondera.sources.tables import read_table

_TOKEN_CTES = f"""
fields AS (
    SELECT slug, tags, field, {sql.words("lower(text)")} AS pieces FROM site_pages,
    (VALUES ('title', title), ('content', page_text), ('tags', array_to_string(tags, ' ')))
        AS f(field, text)),
tokens AS (
    SELECT slug, tags, field, unnest(pieces) AS token, generate_subscripts(pieces, 1) - 1 AS place
    FROM fields)
"""

# Runs the searches in the `asked` CTE, which provides search_id, terms, fields and a nullable tag.
_SEARCH_RESULTS_SQL = """
matches AS (
    SELECT search_id, field, slug,
        row_number() OVER (PARTITION BY search_id, field ORDER BY min(place), slug) AS rank
    FROM (SELECT *, unnest(terms) AS term FROM asked) JOIN tokens ON starts_with(token, term)
    WHERE list_contains(fields, field) AND (tag IS NULL OR list_contains(tags, tag))
    GROUP BY search_id, field, slug, terms HAVING list_has_all(list(term), terms)
    QUALIFY rank <= 8),
listed AS (
    FROM matches QUALIFY field = max(field) OVER (PARTITION BY search_id, slug))
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY field DESC, rank)::INT AS position,
    slug, field
FROM listed
"""


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of titles, content and tags, and return its vocabulary.

    One row per field and token, with page and occurrence counts and the page in which the token
    has the lowest position.
    """
    postings_df = store_postings(
        inputs.pages(spark, data_dir), new_scratch_dir(spark, "index")
    )
    return search.build_vocabulary(postings_df)


SEARCH_INDEX_BUILD_SQL = f"""
WITH {_TOKEN_CTES}
SELECT field, token, count(DISTINCT slug) AS n_pages, count(*) AS n_occurrences,
    first(slug ORDER BY place, slug) AS first_slug, min(place)::INT AS first_position
FROM tokens GROUP BY field, token
"""


def page_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved keyword searches with prefix matching, ranking title hits above content hits.

    One row per search and matching page, up to eight per field. All search terms must match within
    the same field.
    """
    tokens_df = search.tokenize_pages(
        inputs.pages(spark, data_dir), [search.TITLE, search.CONTENT]
    )
    return search.search_by_words(tokens_df, _read_saved_searches(spark, data_dir))


PAGE_PREFIX_SEARCH_SQL = f"""
WITH {_TOKEN_CTES},
asked AS (
    SELECT search_id, {sql.words("lower(search_text)")} AS terms, ['title', 'content'] AS fields,
        NULL::VARCHAR AS tag
    FROM saved_searches WHERE NOT starts_with(search_text, '#')),
{_SEARCH_RESULTS_SQL}
"""


def page_tag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved tag searches and tag-filtered keyword searches.

    One row per search and matching page. ``#pre`` matches tags by prefix; ``#tag words`` searches
    the pages with exactly that tag.
    """
    return search.search_by_tag(
        inputs.pages(spark, data_dir), _read_saved_searches(spark, data_dir)
    )


PAGE_TAG_SEARCH_SQL = f"""
WITH {_TOKEN_CTES},
asked AS (
    SELECT search_id, {sql.trim("search_text[2:]")} AS rest, strpos(rest, ' ') AS gap,
        {sql.words("lower(rest[gap + 1:])")} AS terms,
        if(gap > 0, ['title', 'content'], ['tags']) AS fields,
        if(gap > 0, rest[:gap - 1], NULL) AS tag
    FROM saved_searches WHERE starts_with(search_text, '#')),
{_SEARCH_RESULTS_SQL}
"""


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best snippet for each saved keyword search hit and highlight the matching terms.

    One row per search and matching page, with an HTML snippet of up to 60 words.
    """
    hits_df = page_prefix_search(spark, data_dir)
    return search.build_snippets(
        hits_df, _read_saved_searches(spark, data_dir), inputs.pages(spark, data_dir)
    )
