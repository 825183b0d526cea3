"""Build an inverted index over pages and run batches of prefix searches against it.

All searches in a batch are evaluated in a single join. Text is lower-cased and split on whitespace
into tokens, preserving accents and punctuation.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from sondera.functions.text import trim, words
from sondera.operators.layout import repartition_by_key, compute_once
from sondera.operators.ranking import POSITION, top_n_per_group
from sondera.runtime import materialize_table

TITLE = "title"
CONTENT = "content"
TAGS = "tags"

HITS_PER_FIELD = 8

# Grouping and sorting tokens uses about 60 times the size of the input text in memory.
TEXT_BYTES_PER_TASK = 8 << 20

# Maximum rows sorted per vocabulary task, reached only if no token repeats.
POSTINGS_PER_TASK = 4_000_000

# Maximum length of the prefix used as the term-token join key. Full terms are checked afterwards.
_STEM_LENGTH = 3

# Sentinel tag for searches across all pages. It cannot be specified in a query.
_ANY_TAG = ""

_SNIPPET_WINDOW = 30
_HIGHLIGHT = '<span class="highlight">$0</span>'


def tokenize_pages(
    pages: DataFrame,
    fields: Sequence[str] = (TITLE, CONTENT, TAGS),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per token in each page's ``fields``, with its 0-based position as ``place``.

    The result can replace stored postings to search without an index. Tokenization needs no
    shuffle, and only matching tokens are passed downstream.
    """
    texts = {
        TITLE: col("title"),
        CONTENT: col("page_text"),
        TAGS: array_join("tags", " "),
    }
    structs = (
        struct(lit(name).alias("field"), texts[name].alias("text")) for name in fields
    )
    tokens = posexplode(words(lower("text"))).alias("place", "token")
    by_field = pages.select("slug", *keep, inline(array(*structs)))
    return by_field.select("field", "slug", *keep, tokens)


def build_postings(pages: DataFrame) -> DataFrame:
    """Return one row per field, token and page, with the token's first ``place`` and count ``n``.

    Sorting each file by field and token lets lookups skip most data using Parquet statistics. The
    number of tasks and files scales with the site, so their size stays bounded.
    """
    row_bytes = octet_length(concat_ws(" ", "slug", "title", "page_text", "tags"))
    return (
        tokenize_pages(
            repartition_by_key(pages, "slug", row_bytes, TEXT_BYTES_PER_TASK)
        )
        .groupBy("field", "token", "slug")
        .agg(F.min("place").alias("place"), count("*").alias("n"))
        .sortWithinPartitions("field", "token")
    )


def _preaggregate_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by field and token, keeping the earliest posting and summing counts."""
    order_by = [(name, "ascending") for name in ("place", "has_slug", "slug")]
    first_slug = ("slug", "first", pc.ScalarAggregateOptions(skip_nulls=False))
    aggregates = [first_slug, ("place", "min"), ("n", "sum"), ("n_pages", "sum")]
    columns = ["field", "token", *(f"{name}_{func}" for name, func, *_ in aggregates)]
    for batch in batches:
        rows = (
            pa.table(batch)
            .append_column("has_slug", batch["slug"].is_valid())
            .sort_by(order_by)
        )
        aggregated = rows.group_by(["field", "token"], use_threads=False).aggregate(
            aggregates
        )
        yield from aggregated.select(columns).rename_columns(
            batch.schema.names
        ).to_batches()


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Return the frequencies of each token per field, and the page where it occurs earliest.

    Spark uses sort-based aggregation for a minimum over strings, which sorts a task's entire input.
    Postings are stored in token order, so they are pre-aggregated per batch and only the partial
    aggregates are sorted.
    """
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(postings.count() / POSTINGS_PER_TASK))
    counts = postings.selectExpr(
        "field", "token", "slug", "place", "n", "1L AS n_pages"
    )
    partial_aggs = counts.mapInArrow(_preaggregate_postings, counts.schema.toNullable())
    by_token = partial_aggs.repartition(n_partitions, "field", "token").groupBy(
        "field", "token"
    )
    earliest = F.min(struct("place", "slug"))
    return by_token.agg(
        F.sum("n_pages").alias("n_pages"),
        F.sum("n").alias("n_occurrences"),
        earliest["slug"].alias("first_slug"),
        earliest["place"].alias("first_position"),
    )


def _find_matches(
    postings: DataFrame, searches: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Find pages where one of a search's ``fields`` prefix-matches every term in its ``text``.

    ``within`` lists additional join keys. There is no broadcast hint: Spark broadcasts the searches
    when they are small enough, and otherwise shuffles by stem and splits skewed partitions.
    """
    terms = (
        searches.withColumn("terms", array_distinct(words(lower("text"))))
        .withColumn("field", explode("fields"))
        .withColumn("term", explode("terms"))
        .withColumns(
            {"n_terms": size("terms"), "stem": substring("term", 1, _STEM_LENGTH)}
        )
    )
    stem_lengths = sequence(lit(1), least(length("token"), lit(_STEM_LENGTH)))
    return (
        postings.withColumn("stem_length", explode(stem_lengths))
        .withColumn("stem", left("token", "stem_length"))
        .join(terms, [*within, "field", "stem"])
        .filter(col("token").startswith(col("term")))
        .groupBy("search_id", "n_terms", "field", "slug")
        .agg(collect_set("term").alias("found"), F.min("place").alias("place"))
        .filter(size("found") == col("n_terms"))
    )


def _listed(matches: DataFrame, per_field: int) -> DataFrame:
    """Rank each search's top hits per field, title matches first, deduplicated by page."""
    top_n = top_n_per_group(
        matches, ["search_id", "field"], ["place", "slug"], per_field, "rank"
    )
    sort_key = struct((col("field") != TITLE).alias("is_later"), "rank", "field")
    position = row_number().over(Window.partitionBy("search_id").orderBy("hit"))
    return (
        top_n.repartition("search_id")
        .groupBy("search_id", "slug")
        .agg(F.min(sort_key).alias("hit"))
        .select("search_id", position.alias(POSITION), "slug", "hit.field")
    )


def search_by_words(
    postings: DataFrame, searches: DataFrame, per_field: int = HITS_PER_FIELD
) -> DataFrame:
    """Run the searches that do not start with ``#``, ranking earlier matches higher."""
    queries = searches.filter(~col("search_text").startswith("#")).select(
        "search_id",
        col("search_text").alias("text"),
        lit([TITLE, CONTENT]).alias("fields"),
    )
    return _listed(_find_matches(postings, queries), per_field)


def search_by_tag(
    pages: DataFrame,
    searches: DataFrame,
    postings: DataFrame | None = None,
    per_field: int = HITS_PER_FIELD,
) -> DataFrame:
    """Run tag searches: ``#prefix`` matches tags, and ``#tag words`` searches pages with that tag.

    Without stored ``postings``, titles and content are tokenized only for pages with a queried tag.
    """
    query = trim(regexp_replace("search_text", r"\A#", ""))
    has_words = query.contains(" ")
    queries = searches.filter(col("search_text").startswith("#")).select(
        "search_id",
        regexp_replace(query, r"\A[^ ]*+ ", "").alias("text"),
        when(has_words, lit([TITLE, CONTENT])).otherwise(lit([TAGS])).alias("fields"),
        when(has_words, substring_index(query, " ", 1))
        .otherwise(_ANY_TAG)
        .alias("tag"),
    )
    by_tag = pages.withColumn("tag", explode(array_distinct("tags")))
    tagged_pages = by_tag.join(
        queries.filter(col("tag") != _ANY_TAG), "tag", "left_semi"
    )
    if postings is None:
        text_tokens = tokenize_pages(tagged_pages, [TITLE, CONTENT], keep=["tag"])
        tag_tokens = tokenize_pages(pages, [TAGS])
    else:
        postings = postings.select("field", "slug", "place", "token")
        text_tokens = postings.join(tagged_pages.select("slug", "tag"), "slug")
        tag_tokens = postings.filter(col("field") == TAGS)
    tokens = text_tokens.unionByName(tag_tokens.withColumn("tag", lit(_ANY_TAG)))
    return _listed(_find_matches(tokens, queries, within=["tag"]), per_field)


def _best_window_start(is_hit: Column) -> Column:
    """Return the start index of the window with the most hits, preferring the last on ties.

    Only the final window and windows that start at a hit need to be scored.
    """
    max_start = greatest(size(is_hit) - _SNIPPET_WINDOW - 1, lit(0))
    starts = array_compact(
        transform(is_hit, lambda hit, i: when(hit & (i < max_start), i))
    )

    def score_window(start: Column) -> Column:
        n_hits = size(array_remove(F.slice(is_hit, start + 1, _SNIPPET_WINDOW), False))
        return struct(n_hits.alias("n_hits"), start.alias("start"))

    return array_max(transform(array_append(starts, max_start), score_window))["start"]


def _highlight(word: Column, terms_longest_first: Column) -> Column:
    term = get(
        F.filter(terms_longest_first, lambda term: lower(word).contains(term)), 0
    )
    escaped = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return coalesce(
        regexp_replace(word, concat(lit("(?iu)"), escaped), _HIGHLIGHT), word
    )


def build_snippets(hits: DataFrame, searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a highlighted snippet for each hit from the passage with the most matching words.

    The hits are materialized first so that Spark knows their size and, when they are small enough,
    broadcasts them instead of shuffling all page text.
    """
    by_length = array_sort(
        words(lower("search_text")), lambda a, b: length(b) - length(a)
    )
    hit_terms = hits.join(searches, "search_id").select(
        "search_id", "slug", by_length.alias("terms")
    )
    hit_pages = materialize_table(hit_terms).join(
        pages.select("slug", "page_text"), "slug"
    )
    terms, start = col("terms"), col("start_word")
    is_hit = transform(
        words(lower("page_text")), lambda word: exists(terms, word.startswith)
    )
    tokenized = compute_once(hit_pages, words=words("page_text"), is_hit=is_hit)
    snippet_start = greatest(
        _best_window_start(col("is_hit")) - _SNIPPET_WINDOW, lit(0)
    )
    n_remaining = greatest(size("words") - 1 - start, lit(0))
    passage = F.slice("words", start + 1, least(n_remaining, lit(2 * _SNIPPET_WINDOW)))
    snippet = concat_ws(
        "",
        when(start > 0, "..."),
        array_join(transform(passage, lambda word: _highlight(word, terms)), " "),
        when(size("words") > 0, "..."),
    )
    return compute_once(tokenized, start_word=snippet_start).select(
        "search_id", "slug", start, snippet.alias("snippet")
    )
