"""Tests that validating a CSV drop by byte range matches a single-pass parse."""

import csv
import io
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from sondera.sources import csv_drops, csv_layout
from tests.support import HEADER, to_sorted_tuples, write_files


def parse_whole_file(content):
    """Return a file's separator and records using Python's CSV reader, or None if invalid."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    for name, separator in csv_drops.SEPARATORS.items():
        lines = [*io.StringIO(text, newline=""), "end"]
        *records, last = filter(None, csv.reader(lines, delimiter=separator))
        if (
            last == ["end"]
            and records[1:]
            and 1 < len(records[0]) == max(map(len, records))
        ):
            return name, records
    return None


def parse_in_ranges(content, chunk_bytes):
    (file,) = csv_drops.inspect_drop({"file_bytes": content}, chunk_bytes)
    if "problem" in file:
        return None
    blocks = (
        block
        for chunk in file["chunks"]
        for block in csv_drops.read_chunk(file | chunk)
    )
    return file["separator"], [
        file["header"],
        *(r for block in blocks for r in block["records"]),
    ]


CSV_PREFIXES = [
    "",
    "\N{BOM}",
    "a;b;c;d\n",
    '\N{BOM}"a\n";"b",c,d;e\r\n',
    "\r\n\r\nñ|b|c|d\r",
]
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ";",
    ",",
    "|",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "ñ🙂",
    " ",
    '"x;\n"',
]


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(CSV_PREFIXES),
    st.lists(st.sampled_from(CSV_FRAGMENTS)),
    st.integers(1, 40),
    st.booleans(),
)
def test_chunked_parse_matches_single_pass(
    prefix, fragments, chunk_bytes, is_truncated
):
    content = "".join([prefix, *fragments, "\n"]).encode()
    content = content[:-2] if is_truncated else content
    # An opening quote at the end of the file would consume the sentinel line.
    assert parse_in_ranges(content, chunk_bytes) == parse_whole_file(content + b"\n")


def test_unclosed_quote_uses_bounded_memory(tmp_path):
    write_files(tmp_path, {"a.csv": f'{HEADER}\n"' + "1/1/2025;A\n" * 2_000_000})
    tracemalloc.start()
    (file,) = csv_drops.inspect_drop({"file_uri": str(tmp_path / "a.csv")}, 1 << 16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert "never closed" in file["problem"] and peak_bytes < 2_000_000


def test_large_drop_is_validated_across_multiple_tasks(spark, tmp_path, monkeypatch):
    content = HEADER + '\n1/1/2025;A;;;;"dos\nlíneas"' * 5000
    files = csv_drops.find_drops(spark, write_files(tmp_path, {"a.csv": content}))
    range_summaries = csv_drops.summarize_ranges(files, 4096)
    assert range_summaries.select(spark_partition_id()).distinct().count() > 1

    def fail_if_called(*_):
        raise AssertionError("the task that chains the outlines made one itself")

    # Patch inside the task function so the stub is serialized to the executors with it.
    def inspect_without_rescan(file, chunk_bytes, inspect=csv_drops.inspect_drop):
        original, csv_layout.outline = csv_layout.outline, fail_if_called
        try:
            return inspect(file, chunk_bytes)
        finally:
            csv_layout.outline = original

    monkeypatch.setattr(csv_drops, "inspect_drop", inspect_without_rescan)
    manifest = csv_drops.validate_drops(files, 4096).select("status", "n_rows")
    assert to_sorted_tuples(manifest) == [("accepted", 5000)]
