"""Handling of stale output files, written by a previous run but not by the current one.

Stale files are never deleted. They are renamed in place with a ``.superseded`` suffix, contents
intact, so that they are not mistaken for current output. Only paths recorded in the write manifest
are considered, so unrelated files in the directory are unaffected.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sondera import filesystem
from sondera.sources.folders import Record, flat_map_rows, list_files

# Manifest subdirectory to which each run appends its output file paths.
WRITE_MANIFEST = "_written"
SUPERSEDED_SUFFIX = ".superseded"


@contextmanager
def superseding(folder: str, files: DataFrame) -> Iterator[None]:
    """Wrap a block that writes each ``file_path`` in ``files``, then mark stale files superseded.

    Paths are added to the manifest before the write, so files from interrupted runs are tracked too.
    """
    spark = files.sparkSession
    run_id = uuid.uuid4().hex[:8]
    root = filesystem.qualify_path(spark, folder)
    is_rerun = filesystem.exists(f"{root}/{WRITE_MANIFEST}")
    files.write.parquet(f"{root}/{WRITE_MANIFEST}", "append")
    yield
    if not is_rerun:
        return

    def mark_superseded(file: Record) -> Iterator[Record]:
        if filesystem.exists(file["file_uri"]):
            filesystem.move(
                file["file_uri"], f"{file['file_uri']}.{run_id}{SUPERSEDED_SUFFIX}"
            )
        yield file

    manifest_df = spark.read.schema(files.schema).parquet(f"{root}/{WRITE_MANIFEST}")
    stale_paths_df = manifest_df.join(files, "file_path", "left_anti")
    stale_files_df = list_files(spark, root).join(
        stale_paths_df, "file_path", "left_semi"
    )
    flat_map_rows(stale_files_df, mark_superseded, "file_path string", 1000).write.save(
        format="noop", mode="append"
    )
