"""Single-file operations on shared storage, using the same paths and URIs that Spark accepts."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI so Spark and Python tasks resolve it alike."""
    if not _URI.fullmatch(location):
        default_fs = spark.sql("SET fs.defaultFS").first().value
        if _URI.fullmatch(default_fs) and not default_fs.startswith("file:"):
            if not location.startswith("/"):
                raise ValueError(
                    f"Give an absolute path or a URI on a cluster: {location}"
                )
            location = default_fs.rstrip("/") + location
        elif spark.sparkContext.master.startswith("local"):
            location = "file:" + os.path.abspath(location)
        else:
            raise ValueError(
                f"{location} would be another folder on each executor. Give a URI, which may be "
                "a file: URI if every machine mounts that folder."
            )
    return location.rstrip("/")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to an Arrow filesystem and a path within it."""
    uri = _URI.fullmatch(location)
    if uri is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}/")
    return filesystem, root.rstrip("/") + (uri["path"] or "")


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def entries(folder: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the relative path and file info of each file and subfolder in ``folder``."""
    filesystem, path = resolve_filesystem(folder)
    path = path.rstrip("/")
    for info in filesystem.get_file_info(fs.FileSelector(path, True, recursive)):
        yield info.path[len(path) + 1 :], info


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def move(source: str, target: str) -> None:
    """Move a file within the same filesystem."""
    (filesystem, src_path), (_, dst_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    filesystem.create_dir(posixpath.dirname(dst_path))
    filesystem.move(src_path, dst_path)


@contextmanager
def replacing(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and move it to ``location`` on success.

    Readers never see a partial file, and a retried task simply overwrites its earlier attempt.
    """
    filesystem, path = resolve_filesystem(location)
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def read_text(location: str) -> str:
    """Read a small UTF-8 file into a string."""
    with open_file(location) as stream:
        return stream.read().decode()


def write_text(location: str, text: str) -> None:
    """Atomically overwrite a small UTF-8 file."""
    with replacing(location) as stream:
        stream.write(text.encode())
