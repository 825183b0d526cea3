"""Extract tags, links and embeds from wiki notes, and validate link and embed targets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline_outer,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from sondera.functions import markdown, wiki
from sondera.functions.paths import parent, prefixes, simple_slug
from sondera.operators.conform import union_by_name
from sondera.operators.layout import compute_once
from sondera.operators.ranking import POSITION
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table
from sondera.site import links, notes

DIRECT = "direct"
REDIRECT = "redirect"
LISTING = "listing"
DRAFT = "draft"
DEAD = "dead"
FOUND = "found"
MISSING = "missing"


class Wiki(NamedTuple):
    """A parsed wiki: ``notes`` with comments stripped, attachments and alias redirects."""

    notes: DataFrame
    attachments: DataFrame
    aliases: DataFrame

    def published(self) -> DataFrame:
        """Return the notes that are not drafts."""
        return self.notes.filter(notes.is_published())


def strip_note_comments(notes_df: DataFrame) -> DataFrame:
    """Remove ``%%``-delimited comments from each note's ``body``."""
    return compute_once(notes_df, body=markdown.strip_comments("body"))


def parse_wiki(files: DataFrame) -> Wiki:
    """Parse a wiki's files once, materializing the notes for reuse by downstream queries."""
    parsed = materialize_table(
        strip_note_comments(notes.parse_notes(files)).drop(notes.FIELDS)
    )
    attachments = (
        notes.site_files(files).filter(~notes.is_note()).select("file_path", "slug")
    )
    return Wiki(
        parsed,
        attachments,
        notes.build_alias_redirects(parsed.filter(notes.is_published())),
    )


def extract_note_tags(notes_df: DataFrame) -> DataFrame:
    """Return each note's distinct tags in order, with front-matter tags before inline tags."""
    exploded_tags = posexplode(concat("tags", wiki.inline_tags("body"))).alias(
        "place", "tag"
    )
    occurrences = notes_df.select(
        "file_path", size("tags").alias("n_stated"), exploded_tags
    )
    is_inline = col("place") >= col("n_stated")
    position = row_number().over(
        Window.partitionBy("file_path").orderBy(F.min("place"))
    )
    return (
        occurrences.repartition("file_path")
        .groupBy("file_path", "tag")
        .agg(
            position.alias(POSITION),
            F.max(~is_inline).alias("in_front_matter"),
            count_if(is_inline).alias("n_inline"),
        )
    )


def extract_note_parts(notes_df: DataFrame, *keep: str) -> DataFrame:
    """Return each note's embeddable parts by ``anchor``: the full note, its sections and blocks."""
    with_parts = notes_df.select("file_path", *keep, wiki.parts("body").alias("parts"))
    return with_parts.select("file_path", *keep, inline_outer("parts"))


def _resolve_targets(references: DataFrame, site: Wiki) -> DataFrame:
    """Add the resolved ``address`` of each internal target, treating aliases like file slugs."""
    slug_dfs = (
        site.notes,
        site.attachments,
        site.aliases.withColumnRenamed("alias", "slug"),
    )
    resolved = links.resolve_links(
        references, union_by_name(df.select("slug") for df in slug_dfs)
    )
    return resolved.select(*references.columns, col("shortest_target").alias("address"))


def _look_up(
    references: DataFrame, lookups: list[tuple[str, DataFrame]], default: str
) -> DataFrame:
    """Add ``status`` and ``target_file`` from the first of ``lookups`` that contains each address.

    Ties are broken by the greatest file path. Unmatched references get the ``default`` status.
    """
    ranked = union_by_name(
        df.withColumns({"precedence": lit(-index), "status": lit(status)})
        for index, (status, df) in enumerate(lookups)
    )
    best = F.max(struct("precedence", "status", col("file_path").alias("target_file")))
    targets = ranked.groupBy("address").agg(
        *(best[c].alias(c) for c in ("status", "target_file"))
    )
    references, targets = map(materialize_table, (references, targets))
    joined = salted_join(references, targets, ["address"], ["file_path"], "left")
    return joined.fillna({"status": default})


def _address(slug_col: str = "slug") -> Column:
    return simple_slug(slug_col).alias("address")


def _published_files(site: Wiki) -> DataFrame:
    file_dfs = (site.published(), site.attachments)
    return union_by_name(df.select(_address(), "file_path") for df in file_dfs)


def _draft_addresses(site: Wiki) -> DataFrame:
    return site.notes.filter("is_draft").select(_address())


def _listing_addresses(site: Wiki) -> DataFrame:
    """Return the addresses of the generated folder and tag listing pages."""
    folders = transform(
        prefixes(parent("slug")), lambda folder: concat(folder, lit("/"))
    )
    tags = flatten(transform(array_union("tags", wiki.inline_tags("body")), prefixes))
    addresses = array_union(
        when(col("slug").contains("/"), folders).otherwise(array()),
        transform(tags, lambda tag: concat(lit("tags/"), tag)),
    )
    return site.published().select(explode(addresses).alias("address"))


def check_links(site: Wiki) -> DataFrame:
    """Resolve each internal link and classify it as direct, redirect, listing, draft or dead."""
    lookups = [
        (DIRECT, _published_files(site)),
        (REDIRECT, site.aliases.select(_address("alias"), "file_path")),
        (LISTING, _listing_addresses(site)),
        (DRAFT, _draft_addresses(site)),
    ]
    checked = _look_up(
        _resolve_targets(links.extract_links(site.notes), site), lookups, DEAD
    )
    return checked.select(
        "file_path", "target", "n", "address", "status", "target_file"
    )


def check_embeds(site: Wiki) -> DataFrame:
    """Return each internal embed's ``kind`` and whether it resolves to a published file.

    Targets keep their anchor, and an anchor-only target refers to the containing note. Redirects
    have no content to embed, so an embed of a renamed note is reported as missing.
    """
    raw_embeds = compute_once(site.notes, defined=wiki.link_definitions("body")).select(
        "file_path", "slug", "defined", explode(wiki.embeds("body")).alias("embed")
    )
    embed, target = col("embed"), col("shown")
    embed_counts = (
        compute_once(raw_embeds, shown=wiki.embed_target(embed, col("defined")))
        .filter((target != "") & (markdown.link_kind(target) != markdown.EXTERNAL))
        .groupBy(
            "file_path", "slug", wiki.embed_kind(embed, target).alias("medium"), target
        )
        .agg(count("*").alias("n"))
        .withColumns(
            {"kind": lit(markdown.INTERNAL), "target": substring_index(target, "#", 1)}
        )
    )
    address = when(target.startswith("#"), simple_slug("slug")).otherwise(
        col("address")
    )
    resolved = _resolve_targets(embed_counts, site).withColumn("address", address)
    checked = _look_up(
        resolved,
        [(FOUND, _published_files(site)), (DRAFT, _draft_addresses(site))],
        MISSING,
    )
    return checked.selectExpr(
        "file_path",
        "medium AS kind",
        "shown AS target",
        "n",
        "address",
        "status",
        "target_file",
    )
