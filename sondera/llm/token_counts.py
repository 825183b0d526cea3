"""Token counts per document section, attributed by character offset.

Encoding each section separately miscounts, because a token such as `` The`` can cross a sentence
boundary. Instead, each document is encoded once in full, and its token spans are interval-joined to
its section spans. Both are sorted and belong to the same row, so the join is a binary search within
the task, and neither tokens nor texts are shuffled.

A token contained in a section counts towards that section. A token that crosses a boundary is
counted once, in the partially overlapping section selected by ``rule``:

- ``largest``: the section with the largest overlap, with ties going to the first;
- ``first`` or ``last``: the section where the token starts or ends.

Every result has ``doc_id``, the ``section`` index, its ``start`` and ``end`` as zero-based code
point offsets, ``n_tokens``, ``n_crossing`` (the subset allocated by the rule) and ``doc_tokens``
(the document total). Null text is treated as empty, long texts are not truncated, rows are counted
independently regardless of ``doc_id``, other columns are ignored, and empty input returns no rows.
"""

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from sondera.functions.columns import ColumnOrName, column
from sondera.llm.blocks import (
    map_blocks,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    cache_per_worker,
    concat_ranges,
    to_struct_array,
)
from sondera.llm.chunks import ChunkCache
from sondera.llm.corpus import readable
from sondera.llm.tokenizer_files import read_tokenizer

ALLOCATION_RULES = ("largest", "first", "last")

# Delimiter patterns. Each match ends a section and is included in it.
SENTENCE_END = r"[.!?\n](?:\s+|(?<=\n))"
LINE_END = r"\n"

_COUNTS_SCHEMA = (
    "doc_tokens bigint, "
    "sections array<struct<start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"
)

# Parallel arrays of start and end offsets.
Spans = tuple[np.ndarray, np.ndarray]


def _span_cache(definition: str) -> ChunkCache:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def compute_token_spans(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat_offsets, counts = [], []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            spans = tokenizer.encode(chunk, add_special_tokens=False).offsets
            flat_offsets += chain.from_iterable(spans)
            counts.append(len(spans))
        return np.array(flat_offsets, np.int32).reshape(-1, 2), np.array(
            counts, np.int64
        )

    return ChunkCache(compute_token_spans)


def allocate_tokens(
    token_spans: Spans, section_spans: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate sorted ``token_spans`` and return total and boundary-crossing counts per section."""
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    overlapping_lo = np.searchsorted(token_ends, starts, "right")
    overlapping_hi = np.where(
        ends > starts, np.searchsorted(token_starts, ends), overlapping_lo
    )
    contained_lo = np.searchsorted(token_starts, starts).clip(
        overlapping_lo, overlapping_hi
    )
    contained_hi = np.searchsorted(token_ends, ends, "right").clip(
        contained_lo, overlapping_hi
    )

    boundary_counts = np.concatenate(
        [contained_lo - overlapping_lo, overlapping_hi - contained_hi]
    )
    token_idx = concat_ranges(
        np.concatenate([overlapping_lo, contained_hi]), boundary_counts
    )
    section_idx = np.tile(np.arange(len(starts)), 2).repeat(boundary_counts)
    overlap_starts = np.maximum(token_starts[token_idx], starts[section_idx])
    overlap_ends = np.minimum(token_ends[token_idx], ends[section_idx])
    sort_key = {
        "largest": overlap_starts - overlap_ends,
        "first": overlap_starts,
        "last": -overlap_ends,
    }[rule]
    order = np.lexsort((section_idx, overlap_starts, sort_key, token_idx))
    assigned_sections = section_idx[order][np.diff(token_idx[order], prepend=-1) > 0]
    n_crossing = np.bincount(assigned_sections, minlength=len(starts))
    return contained_hi - contained_lo + n_crossing, n_crossing


def _count_by_part(
    docs: DataFrame,
    columns: Sequence[Column],
    find_sections: Callable[..., tuple[np.ndarray, Spans]],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    """Count tokens in the sections defined by ``find_sections``.

    ``find_sections`` takes a block of ``columns`` and returns the number of sections in each row
    and their spans.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    get_cache = cache_per_worker(
        docs.sparkSession, _span_cache, read_tokenizer(tokenizer_path)
    )

    def count_block_tokens(texts: pa.StringArray, *extra_columns: pa.Array) -> pa.Array:
        # Convert spans to block-relative offsets so that one join covers every text in the block.
        encoded = get_cache().tokenise(texts)
        chunk_starts = lengths_to_offsets(pc.utf8_length(encoded.chunks).to_numpy())[
            :-1
        ].repeat(encoded.counts)
        token_spans = (
            chunk_starts + encoded.tokens[:, 0],
            chunk_starts + encoded.tokens[:, 1],
        )
        n_sections, (starts, ends) = find_sections(texts, *extra_columns)
        lengths = pc.utf8_length(texts).to_numpy()
        row_idx = parent_indices(n_sections)
        starts = starts.clip(0, lengths[row_idx])
        ends = ends.clip(starts, lengths[row_idx])
        row_offsets = lengths_to_offsets(lengths)[row_idx]
        n_tokens, n_crossing = allocate_tokens(
            token_spans, (starts + row_offsets, ends + row_offsets), rule
        )
        section_structs = to_struct_array(
            start=starts, end=ends, n_tokens=n_tokens, n_crossing=n_crossing
        )
        sections = to_list_array(lengths_to_offsets(n_sections), section_structs)
        return to_struct_array(doc_tokens=np.diff(encoded.offsets), sections=sections)

    counts = docs.select(
        "doc_id",
        map_blocks(count_block_tokens, _COUNTS_SCHEMA, *columns).alias("counts"),
    )
    exploded_sections = posexplode_outer("counts.sections").alias("section", "part")
    return counts.select("doc_id", "counts.doc_tokens", exploded_sections).select(
        "doc_id", "section", "part.*", "doc_tokens"
    )


def count_by_section(
    docs: DataFrame,
    tokenizer_path: str,
    section_end: str = SENTENCE_END,
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per section, splitting each text after every match of ``section_end``.

    Sections cover the text without gaps or overlaps, so their counts sum to ``doc_tokens``. An
    empty text has one section.
    """
    pattern = re.compile(section_end)

    def find_sections(texts: pa.StringArray) -> tuple[np.ndarray, Spans]:
        counts, starts, ends = [], [], []
        for text in texts.to_pylist():
            boundaries = [
                end
                for end in map(re.Match.end, pattern.finditer(text))
                if end < len(text)
            ]
            counts.append(len(boundaries) + 1)
            starts += [0, *boundaries]
            ends += [*boundaries, len(text)]
        return np.array(counts), (np.array(starts), np.array(ends))

    return _count_by_part(docs, [readable()], find_sections, tokenizer_path, rule)


def count_by_span(
    docs: DataFrame, spans: ColumnOrName, tokenizer_path: str, rule: str = "largest"
) -> DataFrame:
    """Count tokens for each of a document's ``spans``, an array of (start, end) structs.

    Spans may have gaps, be nested and appear in any order. They are clipped to the text, and a null
    bound is treated as 0. A document without spans produces one row reporting only ``doc_tokens``.
    """

    def flatten_spans(
        _: pa.StringArray, span_lists: pa.ListArray
    ) -> tuple[np.ndarray, Spans]:
        starts, ends = (
            bound.fill_null(0).to_numpy() for bound in span_lists.flatten().flatten()
        )
        return span_lists.value_lengths().fill_null(0).to_numpy(), (starts, ends)

    def cast_bounds(span: Column) -> Column:
        return struct(
            *(span[name].cast("bigint").alias(name) for name in ("start", "end"))
        )

    columns = [readable(), transform(column(spans), cast_bounds)]
    return _count_by_part(docs, columns, flatten_spans, tokenizer_path, rule)


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per ``field`` for rows whose ``fields`` are concatenated for training.

    Each separator belongs to the preceding field, and null fields are treated as empty.
    """
    field_texts = [concat(readable(name), lit(separator)) for name in fields[:-1]]
    field_texts.append(readable(fields[-1]))
    start, spans = lit(0), []
    for field_text in field_texts:
        end = start + length(field_text)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end
    docs = df.select(
        "doc_id", concat(*field_texts).alias("text"), array(*spans).alias("spans")
    )
    counts = count_by_span(docs, "spans", tokenizer_path, rule)
    return counts.withColumn("field", lit(list(fields))[col("section")])
