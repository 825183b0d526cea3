"""Find the record boundaries of a CSV file, one byte range at a time and in bounded memory.

The only state a range needs is whether it starts inside a quoted field. Tasks can therefore
summarize a file's ranges in parallel, for both quote states, and the summaries are merged later.
Fields are never materialized. As in Python's reader, a quote opens a field only at its start.
"""

import codecs
import re
from collections.abc import Callable, Iterable
from typing import BinaryIO, NamedTuple

import numpy as np

# End ranges after a non-quote ASCII byte to avoid splitting a multibyte character or escaped quote.
_SAFE_BOUNDARY = re.compile(rb'[^"\x80-\xff]')


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed as a table with the given separator."""


class RangeSummary(NamedTuple):
    """Record boundaries and separator counts for one byte range.

    ``n_records`` records end in the range, at offsets from ``first_end`` to ``last_end``.
    ``n_leading`` counts the separators before ``first_end``, ``n_most`` is the maximum in any
    later record, and ``n_trailing`` counts those after ``last_end``.
    """

    ends_quoted: bool
    n_records: int
    first_end: int
    last_end: int
    n_leading: int
    n_most: int
    n_trailing: int


class Layout(NamedTuple):
    """Header end offset, row count and data chunks (``start``, ``size``, ``rows_before``)."""

    header_end: int
    n_rows: int
    chunks: list[dict[str, int]]


def _find_range_boundary(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the first safe range boundary at or after ``offset``."""
    if offset == 0:
        stream.seek(0)
        return len(codecs.BOM_UTF8) * (
            stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        )
    for start in range(offset - 1, size - 1, 4096):
        stream.seek(start)
        if match := _SAFE_BOUNDARY.search(stream.read(4096)):
            return start + match.end()
    return size


def outline(
    stream: BinaryIO, span: range, size: int, separator: str, is_quoted: bool
) -> RangeSummary:
    """Summarize ``span``, aligned to safe boundaries, in a file of ``size`` bytes.

    Raises ``UnicodeDecodeError`` on invalid UTF-8.
    """
    start = _find_range_boundary(stream, span.start, size)
    end = _find_range_boundary(stream, span.stop, size)
    stream.seek(start - bool(span.start))
    # Prepend one byte of context and treat EOF as a line break.
    previous_byte = stream.read(1).replace(b'"', b"'") if span.start else b"\n"
    content = stream.read(end - start)
    content.decode()
    data = b"".join(
        [b'"' if is_quoted else previous_byte, content, b"\n" * (span.stop >= size)]
    )

    quoted_field_pattern = (
        rb'"(?<![^%b\r\n]")(?:[^"]++|"")*+("?)' % re.escape(separator).encode()
    )
    quote_offsets, ends_quoted = [], False
    for match in re.finditer(quoted_field_pattern, data):
        quote_offsets += match.span()
        ends_quoted = not match[1]

    def find_unquoted_offsets(mask: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(mask) + 1
        return offsets[np.searchsorted(quote_offsets, offsets, "right") % 2 == 0]

    byte_values = np.frombuffer(data, np.uint8)
    is_newline = (byte_values == ord("\n")) | (byte_values == ord("\r"))
    record_ends = find_unquoted_offsets(is_newline[1:] & ~is_newline[:-1])
    separators = find_unquoted_offsets(byte_values[1:] == ord(separator))
    if not len(record_ends):
        return RangeSummary(ends_quoted, 0, 0, 0, 0, 0, len(separators))
    cumulative_counts = np.searchsorted(separators, record_ends)
    counts = (
        cumulative_counts[0],
        np.diff(cumulative_counts).max(initial=0),
        len(separators) - cumulative_counts[-1],
    )
    return RangeSummary(
        ends_quoted,
        len(record_ends),
        *map(int, (*(start + record_ends[[0, -1]] - 1), *counts)),
    )


def build_layout(
    spans: Iterable[range], get_summary: Callable[[range, bool], RangeSummary]
) -> Layout | None:
    """Merge ordered range summaries into a layout, or return ``None`` for a single-field header.

    Chunks are contiguous, and the first one starts at the end of the header.
    """
    is_quoted = False
    pending_separators = 0
    max_separators = 0
    header_end = 0
    start = 0
    n_rows = 0
    chunks = []
    for span in spans:
        summary = get_summary(span, is_quoted)
        is_quoted = summary.ends_quoted
        n_records = summary.n_records
        if n_records:
            if not header_end:
                header_end = start = summary.first_end
                max_separators = pending_separators + summary.n_leading
                n_records = n_records - 1
                if not max_separators:
                    return None
            if (
                max(pending_separators + summary.n_leading, summary.n_most)
                > max_separators
            ):
                record_range = f"records {n_rows + 1} to {n_rows + n_records}"
                raise MalformedCsvError(
                    f"one of {record_range} has more fields than the header"
                )
            if n_records:
                chunks.append(
                    {
                        "start": start,
                        "size": summary.last_end - start,
                        "rows_before": n_rows,
                    }
                )
            start = summary.last_end
            n_rows = n_rows + n_records
            pending_separators = 0
        pending_separators += summary.n_trailing
    if is_quoted:
        raise MalformedCsvError("a quote is never closed")
    if header_end and not n_rows:
        raise MalformedCsvError("there is no record after the header")
    return Layout(header_end, n_rows, chunks) if header_end else None
