"""Read the source folder of a documentation site as a file table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sondera import filesystem
from sondera.runtime import materialize_table
from sondera.schema import NOTE_FILES_SCHEMA
from sondera.site import ignore
from sondera.site.notes import IGNORED_FOLDERS, is_note, site_files
from sondera.sources.folders import (
    Record,
    repartition_by_size,
    flat_map_rows,
    list_files,
    open_content,
)

_NOTES_PER_BATCH = 500


def _read_file_text(file: Record) -> Iterator[Record]:
    text = ""
    if file["is_wanted"]:
        with open_content(file) as stream:
            text = stream.read().decode(errors="replace")
    yield {**file, "file_text": text}


def find_site_files(
    spark: SparkSession,
    folder: str,
    ignored_folders: Sequence[str] = IGNORED_FOLDERS,
    patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively list the site's files with their slugs, without opening any notes.

    Passing glob ``patterns``, even an empty list, also applies the folder's ``.gitignore`` files.
    """
    if not filesystem.exists(filesystem.qualify_path(spark, folder)):
        raise FileNotFoundError(f"The notes folder does not exist: {folder}")
    files_df = list_files(spark, folder)
    if patterns is not None:
        included_df = check_ignored_files(files_df, patterns).filter(
            col("status") == ignore.INCLUDED
        )
        files_df = materialize_table(
            files_df.join(included_df, "file_path", "left_semi")
        )
    return site_files(files_df, ignored_folders)


def check_ignored_files(
    files_df: DataFrame, patterns: Sequence[str] = ignore.COMMON_IGNORE_PATTERNS
) -> DataFrame:
    """Check whether glob ``patterns`` or a ``.gitignore`` exclude each file from the site."""
    rules_files_df = read_texts(
        files_df.filter(ignore.is_rules_file()), ignore.is_rules_file()
    )
    other_files_df = files_df.filter(~ignore.is_rules_file())
    combined_df = materialize_table(rules_files_df).unionByName(
        other_files_df, allowMissingColumns=True
    )
    return ignore.evaluate_ignore_rules(combined_df, patterns)


def read_texts(files_df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Read the text of files matching ``predicate`` (notes by default). Others get an empty string.

    Existing timestamp columns are preserved, so join them first to avoid shuffling the text.
    """
    flagged_df = repartition_by_size(files_df).withColumn(
        "is_wanted", is_note() if predicate is None else predicate
    )
    return flat_map_rows(
        flagged_df, _read_file_text, NOTE_FILES_SCHEMA, _NOTES_PER_BATCH
    )
