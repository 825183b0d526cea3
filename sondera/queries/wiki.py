"""Queries over wiki notes: inline tags, embeds and links through aliases."""

from pyspark.sql import DataFrame, SparkSession

from sondera.operators.layout import ensure_parallelism
from sondera.plans.wiki_publish import expand_embeds
from sondera.runtime import new_scratch_dir
from sondera.site import notes, wiki
from sondera.sources.tables import read_table


def _read_wiki_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "wiki_files"))


def note_inline_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's front matter tags, followed by the inline ``#tags`` in its body.

    One row per note and distinct tag, with its occurrence count in the body. Code, comments, links
    and plain numbers such as ``#2025`` are ignored.
    """
    return wiki.extract_note_tags(
        wiki.strip_note_comments(notes.parse_notes(_read_wiki_files(spark, data_dir)))
    )


def note_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's embeddable parts: the whole note, its sections and its marked blocks.

    One row per note and anchor, with the part's text. For duplicate markers, the first is used.
    """
    return wiki.extract_note_parts(
        wiki.strip_note_comments(notes.split_notes(_read_wiki_files(spark, data_dir)))
    )


def note_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve internal links through aliases to distinguish renamed targets from broken links.

    One row per note and target. A target is a file, a redirect, a listing, a draft or unresolved.
    """
    return wiki.check_links(wiki.parse_wiki(_read_wiki_files(spark, data_dir)))


def note_embed_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve embedded images, media and notes to site files and check whether they exist.

    One row per note, kind and internal target. Missing targets would render as broken embeds.
    """
    return wiki.check_embeds(wiki.parse_wiki(_read_wiki_files(spark, data_dir)))


def note_transclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published notes with their embeds expanded and return each embed's result.

    One row per note and embedded note, section or block, with its expanded text and depth or the
    reason it could not be expanded. Circular embeds are left unexpanded.
    """
    parsed_wiki = wiki.parse_wiki(_read_wiki_files(spark, data_dir))
    return expand_embeds(parsed_wiki, new_scratch_dir(spark, "expanded"))
