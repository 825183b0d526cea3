"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

Each row is one chunk of a record's payload:

- ``record_id``, zero-based ``chunk_no`` and ``is_last``; an empty payload has one empty chunk;
- on the first chunk only, the WARC ``headers`` and the ``http_head`` that precedes the payload;
- ``data``, and the record's ``payload_length``.

Reading adds the ``archive``, the ``running_digest`` of the payload up to the end of each chunk, and
``digest_matches`` on the last chunk. The reader and writer buffer a bounded number of chunks.
Each record is a separate gzip member, so reading can start at any record boundary.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sondera import filesystem
from sondera.operators.layout import compute_once
from sondera.runtime import materialize_table

CHUNK_BYTES = 1 << 20
# Target size of a segment, a byte range of an archive that a task can read independently.
SEGMENT_BYTES = 32 << 20
ARCHIVE_BYTES = 1 << 30
# Headers larger than this are treated as corrupt.
MAX_HEADER_BYTES = 16 << 20

_BATCH_BYTES = 8 << 20
_GZIP_OPTIONS = {"level": 3, "wbits": 16 + zlib.MAX_WBITS}
_BLANK_LINES = (b"\r\n", b"\n")

_CHUNK_FIELDS = [
    ("record_id", pa.string()),
    ("chunk_no", pa.int32()),
    ("is_last", pa.bool_()),
    ("headers", pa.map_(pa.string(), pa.string())),
    ("http_head", pa.binary()),
    ("data", pa.binary()),
    ("payload_length", pa.int64()),
]
_READ_SCHEMA = pa.schema(
    _CHUNK_FIELDS
    + [
        ("running_digest", pa.string()),
        ("digest_matches", pa.bool_()),
        ("archive", pa.string()),
    ]
)
_SEGMENTS_SCHEMA = pa.schema(
    [("archive", pa.string())]
    + [(name, pa.int64()) for name in ("offset", "length", "n_records")]
)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows of ``record_id``, ``headers``, ``http_head`` and ``payload`` into chunks.

    A null payload is treated as empty.
    """
    records = records.select("record_id", "headers", "http_head", "payload")
    records = compute_once(records, payload=coalesce("payload", lit(b"")))
    last_chunk_no = greatest(ceil(F.length("payload") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    chunk_no = col("chunk_no")
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (chunk_no == last_chunk_no).alias("is_last"),
        *(
            when(chunk_no == 0, col(name)).alias(name)
            for name in ("headers", "http_head")
        ),
        substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
        F.length("payload").cast("bigint").alias("payload_length"),
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a step that has shuffled them."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def _write_record(
    stream: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    http_head = first_chunk["http_head"] or b""
    remaining_bytes = first_chunk["payload_length"]
    derived_headers = {
        "WARC-Record-ID": first_chunk["record_id"],
        "Content-Length": len(http_head) + remaining_bytes,
    }
    reserved_names = {name.lower() for name in derived_headers}
    input_headers = {
        k: v
        for k, v in first_chunk["headers"] or ()
        if v is not None and k.lower() not in reserved_names
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in (input_headers | derived_headers).items()
        ),
        "",
        "",
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(
            f"A header of record {first_chunk['record_id']!r} holds a line break."
        )
    compressor = zlib.compressobj(**_GZIP_OPTIONS)
    stream.write(compressor.compress("\r\n".join(lines).encode() + http_head))
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        stream.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if chunk["is_last"] and remaining_bytes == 0:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"The chunks of record {first_chunk['record_id']} are incomplete or out of order."
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    segment_bytes: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for start in range(0, len(batch), 16)
        for chunk in batch.slice(start, 16).to_pylist()
    )
    for archive_no, initial_chunk in enumerate(chunks):
        archive_path = f"{folder}/part-{TaskContext.get().partitionId():05}-{archive_no:03}.warc.gz"
        segments, segment_start, n_records = [], 0, 0
        with filesystem.replacing(archive_path) as stream:
            for first_chunk in chain([initial_chunk], chunks):
                if stream.tell() - segment_start >= segment_bytes:
                    segments.append(
                        (
                            archive_path,
                            segment_start,
                            stream.tell() - segment_start,
                            n_records,
                        )
                    )
                    segment_start, n_records = stream.tell(), 0
                _write_record(stream, first_chunk, chunks)
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
            segments.append(
                (archive_path, segment_start, stream.tell() - segment_start, n_records)
            )
        yield _to_record_batch(segments, _SEGMENTS_SCHEMA)


def write_archives(
    chunks: DataFrame,
    folder: str,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files. Each record's chunks must be contiguous and in order.

    Returns the segments written: ``archive``, ``offset``, ``length`` and ``n_records``. Archives
    are written atomically, and a retried task overwrites its own. Empty input produces no files.
    """
    write_partition = partial(
        _write_partition,
        folder=filesystem.qualify_path(chunks.sparkSession, folder),
        segment_bytes=segment_bytes,
        archive_bytes=archive_bytes,
    )
    projected_df = chunks.select(*(name for name, _ in _CHUNK_FIELDS))
    return materialize_table(
        projected_df.mapInArrow(write_partition, from_arrow_schema(_SEGMENTS_SCHEMA))
    )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, or up to ``max_bytes``."""
    raw_headers = bytearray()
    while line := stream.readline(min(max_bytes, MAX_HEADER_BYTES) - len(raw_headers)):
        raw_headers += line
        if line in _BLANK_LINES:
            return bytes(raw_headers)
    if len(raw_headers) < max_bytes:
        raise ValueError("a header does not end")
    return bytes(raw_headers)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated headers with commas."""
    headers, name = {}, None
    for line in raw_headers.decode(errors="replace").rstrip("\r\n").split("\n"):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            name, _, value = map(str.strip, line.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    headers = _parse_headers(_read_head(stream, MAX_HEADER_BYTES + 1))
    header_lookup = {name.lower(): value for name, value in headers.items()}
    if not header_lookup.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    length = int(header_lookup["content-length"])
    http_head = None
    if header_lookup.get("content-type", "").startswith("application/http"):
        http_head = _read_head(stream, length)
        length -= len(http_head)
    # Skip verification for revisit records, whose digest refers to another record's payload.
    digest_header = (
        ""
        if header_lookup.get("warc-type") == "revisit"
        else header_lookup.get("warc-payload-digest", "")
    )
    algorithm, _, expected_digest = digest_header.upper().partition(":")

    sha1 = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        data = stream.read(read_size := min(chunk_bytes, length - start))
        if len(data) < read_size:
            raise ValueError("a record is cut off")
        sha1.update(data)
        digest = base64.b32encode(sha1.digest()).decode()
        is_last = start + read_size == length
        should_verify = is_last and algorithm == "SHA1"
        digest_matches = (
            expected_digest in (digest, sha1.hexdigest().upper())
            if should_verify
            else None
        )
        header_fields = (None, None) if chunk_no else (headers, http_head)
        yield header_lookup.get(
            "warc-record-id"
        ), chunk_no, is_last, *header_fields, data, length, digest, digest_matches


def _read_segment(segment: dict, chunk_bytes: int) -> Iterator[tuple]:
    with filesystem.open_file(segment["archive"]) as file:
        offset = segment.get("offset") or 0
        content = file.get_stream(offset, segment.get("length") or file.size() - offset)
        if file.read_at(2, offset) == b"\x1f\x8b":
            content = pa.CompressedInputStream(content, "gzip")
        stream = io.BufferedReader(content, 1 << 16)
        while line := stream.readline(16):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif line not in _BLANK_LINES:
                raise ValueError("a record does not start with its version")


def _read_partition(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        try:
            for chunk in _read_segment(segment, chunk_bytes):
                rows.append((*chunk, segment["archive"]))
                n_bytes += 1024 + sum(
                    len(value) for value in chunk if isinstance(value, bytes)
                )
                if n_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(rows, _READ_SCHEMA)
                    rows, n_bytes = [], 0
        except (ValueError, OSError) as error:
            raise OSError(f"Cannot read {segment['archive']}: {error}") from error
    if rows:
        yield _to_record_batch(rows, _READ_SCHEMA)


def read_archives(segments: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read each ``archive``, uncompressed or gzipped, as chunks of at most ``chunk_bytes``.

    If a row has ``offset`` and ``length``, as returned by :func:`write_archives`, only that segment
    is read, so several tasks can read one archive in parallel. A corrupt archive raises an error
    instead of returning partial results.
    """
    locations = segments.select(
        *(c for c in ("archive", "offset", "length") if c in segments.columns)
    )
    read_partition = partial(_read_partition, chunk_bytes=chunk_bytes)
    return locations.repartition(max(locations.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )
