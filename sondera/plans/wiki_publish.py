"""Pre-publish jobs for a wiki: validate the notes folder and expand embeds."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from sondera.functions.paths import simple_slug
from sondera.operators.conform import union_by_name
from sondera.operators.skew import with_group_aggregates
from sondera.runtime import run_concurrently, temporary_tables
from sondera.sinks.tables import replace_parquet
from sondera.site import notes, transclusions, wiki
from sondera.sources.note_folder import find_site_files, read_texts

FINDINGS = "findings.parquet"
FINDING_COUNTS = "finding_counts.parquet"
EMBEDS = "embeds.parquet"
CYCLES = "embed_cycles.parquet"
BODIES = "expanded_notes.parquet"

_log = logging.getLogger(__name__)


def read_wiki(spark: SparkSession, notes_folder: str) -> wiki.Wiki:
    """Parse the wiki in a folder, reading each note once."""
    files = find_site_files(spark, notes_folder)
    attachments = files.filter(~notes.is_note()).select("file_path", "slug")
    return wiki.parse_wiki(read_texts(files))._replace(attachments=attachments)


def _to_findings(df: DataFrame, problem: Column | str, detail_col: str) -> DataFrame:
    return df.select(
        "file_path", lit(problem).alias("problem"), col(detail_col).alias("detail")
    )


def _find_unused_attachments(site: wiki.Wiki, *reference_dfs: DataFrame) -> DataFrame:
    """Find attachments that would be published but are not referenced by any published note."""
    references = union_by_name(
        df.select("file_path", "address") for df in reference_dfs
    )
    note_references = references.join(
        site.notes.select("file_path", "is_draft"), "file_path"
    )
    usage = note_references.groupBy("address").agg(
        F.min("is_draft").alias("only_by_drafts")
    )
    files = site.attachments.withColumn("address", simple_slug("slug")).join(
        usage, "address", "left"
    )
    problem = when(isnull("only_by_drafts"), "unused_asset").otherwise("draft_asset")
    return _to_findings(files.filter("only_by_drafts IS NOT FALSE"), problem, "slug")


def findings(site: wiki.Wiki) -> DataFrame:
    """Return every distinct ``problem`` and ``detail`` per file; checks are independent."""
    spark = site.notes.sparkSession
    published = site.published()
    status = col("status")
    links, embeds = run_concurrently(
        spark, lambda: wiki.check_links(site), lambda: wiki.check_embeds(site)
    )
    parts = transclusions.find_embeds(site, embeds).rows
    is_unexpanded = status.isin(transclusions.MISSING_PART, transclusions.CYCLE)
    reference_findings = (
        _to_findings(
            links.filter(status.isin(wiki.DEAD, wiki.DRAFT)), "dead_link", "target"
        ),
        _to_findings(
            embeds.filter(status.isin(wiki.MISSING, wiki.DRAFT)),
            "broken_embed",
            "target",
        ),
        _to_findings(parts.filter(is_unexpanded), status, "target"),
    )
    slugs = published.select("file_path", "slug")
    slugs_with_winner = with_group_aggregates(
        slugs, ["slug"], {"winner": F.max("file_path")}
    )
    all_findings = (
        union_by_name(reference_findings).join(
            site.notes.filter("is_draft"), "file_path", "left_anti"
        ),
        _to_findings(published.filter("NOT valid"), "invalid_front_matter", "slug"),
        _to_findings(
            slugs_with_winner.filter("file_path < winner"), "slug_taken", "slug"
        ),
        _to_findings(
            site.aliases.filter("n_claims > 1 OR shadows_note"),
            "alias_conflict",
            "alias",
        ),
        _find_unused_attachments(site, links, embeds),
    )
    return union_by_name(all_findings).distinct()


@temporary_tables()
def check_site(spark: SparkSession, notes_folder: str, output_folder: str) -> DataFrame:
    """Validate a wiki, overwrite its findings and per-problem counts, and return the findings."""
    findings_df = replace_parquet(
        findings(read_wiki(spark, notes_folder)), f"{output_folder}/{FINDINGS}"
    )
    counts = findings_df.groupBy("problem").agg(F.count("*").alias("n_findings"))
    replace_parquet(counts, f"{output_folder}/{FINDING_COUNTS}")
    return findings_df


@temporary_tables()
def expand_embeds(site: wiki.Wiki, output_folder: str) -> DataFrame:
    """Overwrite the embeds, cycles and expanded published notes, and return the embeds."""
    embeds = transclusions.find_embeds(site, wiki.check_embeds(site))
    expanded = transclusions.expand_parts(embeds)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return replace_parquet(df, f"{output_folder}/{name}")

    cyclic_embeds = embeds.rows.filter(col("status") == transclusions.CYCLE).drop(
        "part", "status"
    )
    embeds_df, cycles_df, _ = run_concurrently(
        expanded.sparkSession,
        lambda: write_output(
            EMBEDS, transclusions.get_expanded_embeds(embeds, expanded)
        ),
        lambda: write_output(CYCLES, cyclic_embeds),
        lambda: write_output(
            BODIES, transclusions.expand_bodies(site.published(), embeds, expanded)
        ),
    )
    if count := cycles_df.count():
        _log.warning(
            "%d embeds lie on a cycle; see %s/%s", count, output_folder, CYCLES
        )
    return embeds_df
