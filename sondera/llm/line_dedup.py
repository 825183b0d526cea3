"""Remove blocks of lines duplicated from earlier documents, using pairwise alignment.

A *seed* is the shortest block that meets the size threshold and starts or ends at a non-blank line:
one long line, or a few short ones. Seeds cover all non-blank lines of any larger block. A seed's
source is the smallest ``doc_id`` that contains it, so even a very common seed yields only one pair
per document. Each pair is aligned by patience diff over line hashes. Shared seeds that the alignment
misses, because they were moved or are not unique, are matched afterwards. As a result, every block
that appears in an earlier document is removed, and the first occurrence of every line is kept. Blank
lines at a block boundary are removed only if they also match the source.

Lines are split on ``\\n`` and compared with surrounding whitespace trimmed. Null and empty texts are
unchanged, long texts are aligned in full, and duplicates within a document are kept. Rows with a
null ``doc_id`` pass through unchanged. Rows that share a ``doc_id`` are treated as copies of one
document and get the same edits. Empty input produces an empty result.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from sondera.llm.blocks import map_blocks
from sondera.llm.corpus import unique_column_name
from sondera.llm.id_filter import split_by_ids
from sondera.llm.patience import common_blocks
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table, temporary_tables

_LINES_PER_BLOCK = 50_000


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap settings. Blocks shorter than ``min_block_chars`` are ignored as coincidental."""

    min_block_chars: int = 40

    def seed_hashes(self, hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        """Return the 128-bit hashes of each document's distinct seeds."""
        digests = []
        for doc_hashes, line_sizes in zip(hashes.to_pylist(), sizes.to_pylist()):
            seeds = {
                b"".join(doc_hashes[start:end])
                for start, end in self._seeds(line_sizes)
            }
            digests.append(
                sorted(md5(seed, usedforsecurity=False).digest() for seed in seeds)
            )
        return pa.array(digests, pa.list_(pa.binary()))

    def copied_lines(
        self, hashes: pa.Array, sizes: pa.Array, sources: pa.Array
    ) -> pa.Array:
        """Return the line numbers to remove from the later document of each pair."""
        duplicates = []
        for doc_hashes, line_sizes, source_scalar in zip(
            hashes.to_pylist(), sizes.to_pylist(), sources
        ):
            source_hashes = source_scalar.as_py()
            blocks = common_blocks(doc_hashes, source_hashes)
            large_blocks = (
                b
                for b in blocks
                if sum(line_sizes[line] for line in b) >= self.min_block_chars
            )
            aligned = {line for block in large_blocks for line in block}
            duplicates.append(
                sorted(
                    aligned.union(
                        self._unaligned(doc_hashes, line_sizes, source_hashes, aligned)
                    )
                )
            )
        return pa.array(duplicates, pa.list_(pa.int32()))

    def _seeds(self, sizes: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` range of each seed given the line sizes, at most two per line."""
        min_chars = max(self.min_block_chars, 1)
        offsets = [0, *accumulate(sizes)]
        for line, size in enumerate(sizes):
            if size >= min_chars:
                yield line, line + 1
            elif size:
                if (end := bisect_left(offsets, offsets[line] + min_chars)) < len(
                    offsets
                ):
                    yield line, end
                if (
                    start := bisect_right(offsets, offsets[line + 1] - min_chars) - 1
                ) >= 0:
                    yield start, line + 1

    def _unaligned(
        self,
        doc_hashes: list[bytes],
        sizes: list[int],
        source_hashes: list[bytes],
        aligned: set[int],
    ) -> Iterator[int]:
        """Yield the lines of shared seeds not fully ``aligned``, plus adjacent matching blank lines."""
        source_set = set(source_hashes)
        if all(
            i in aligned
            for i, line_hash in enumerate(doc_hashes)
            if sizes[i] and line_hash in source_set
        ):
            return
        # Lines found only in the source cannot be in a shared seed, so their size is arbitrary.
        size_by_hash = dict(zip(doc_hashes, sizes))
        source_seeds = self._seeds(
            [
                size_by_hash.get(line_hash, self.min_block_chars)
                for line_hash in source_hashes
            ]
        )
        source_starts = {
            tuple(source_hashes[start:end]): start for start, end in source_seeds
        }
        for start, end in self._seeds(sizes):
            source_start = source_starts.get(tuple(doc_hashes[start:end]))
            if source_start is None or aligned.issuperset(range(start, end)):
                continue
            yield from range(start, end)
            for line, step in ((start - 1, -1), (end, 1)):
                while 0 <= line < len(doc_hashes) and 0 <= (
                    source_line := line - start + source_start
                ) < len(source_hashes):
                    if sizes[line] or doc_hashes[line] != source_hashes[source_line]:
                        break
                    yield line
                    line += step


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return each document's ``lines`` as structs of a 128-bit ``hash`` and a ``size``."""

    def fingerprint(line: Column) -> Column:
        return struct(unhex(F.md5(line)).alias("hash"), length(line).alias("size"))

    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(" \t\v\f\r")))
    valid_docs = docs.dropna(subset=["doc_id", "text"])
    return valid_docs.select("doc_id", transform(trimmed, fingerprint).alias("lines"))


def _find_candidate_pairs(fingerprints: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Pair each ``doc_id`` with the earlier ``source`` of each of its seeds, and materialize them."""
    input_cols = map(col, ("lines.hash", "lines.size"))
    seeds = map_blocks(
        overlap.seed_hashes, "array<binary>", *input_cols, block=_LINES_PER_BLOCK
    )
    with temporary_tables() as keep:
        doc_seeds = materialize_table(
            fingerprints.select("doc_id", seeds.alias("seeds"))
        )
        occurrences = doc_seeds.select("doc_id", explode("seeds").alias("hash"))
        id_ranges = occurrences.groupBy("hash").agg(
            F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
        )
        shared_seeds = materialize_table(
            id_ranges.filter(col("source") < col("last")).drop("last")
        )
        duplicates = salted_join(
            occurrences, shared_seeds, ["hash"], ["doc_id"]
        ).filter("source < doc_id")
        return keep(materialize_table(duplicates.select("doc_id", "source").distinct()))


def _find_aligned_lines(
    fingerprints: DataFrame, pairs: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each ``line`` a ``doc_id`` duplicates from a source, without shuffling unpaired documents."""
    later_docs, _ = split_by_ids(fingerprints, pairs)
    earlier_docs, _ = split_by_ids(
        fingerprints, pairs.select(col("source").alias("doc_id"))
    )
    sources = earlier_docs.select("doc_id", "lines.hash").toDF(
        "source", "source_hashes"
    )
    joined = salted_join(
        pairs.join(later_docs, "doc_id"),
        sources,
        ["source"],
        ["doc_id"],
        "inner",
        pairs,
    )
    input_cols = map(col, ("lines.hash", "lines.size", "source_hashes"))
    duplicate_lines = map_blocks(
        overlap.copied_lines, "array<int>", *input_cols, block=_LINES_PER_BLOCK
    )
    aligned = joined.select("doc_id", duplicate_lines.alias("copied"))
    return aligned.select("doc_id", explode("copied").alias("line"))


def find_duplicate_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each affected ``doc_id`` with its sorted, zero-based line numbers as ``removed_lines``."""
    removed_lines = sort_array(collect_set("line")).alias("removed_lines")
    with temporary_tables() as keep:
        fingerprints = materialize_table(_fingerprint_lines(docs))
        pairs = _find_candidate_pairs(fingerprints, overlap)
        lines = _find_aligned_lines(fingerprints, pairs, overlap)
        return keep(materialize_table(lines.groupBy("doc_id").agg(removed_lines)))


def remove_duplicate_lines(
    docs: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    report: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns.

    The removed line numbers are written to the ``report`` column, overwriting it if it exists.
    A fully duplicated document ends up with empty text. Texts ruled out by the id filter are not
    shuffled. The rest are shuffled once and matched to their edits with a shuffle hash join, which
    avoids a sort that would spill a second copy of them to disk.
    """
    removed_col = unique_column_name(docs, f"{report}_found")
    duplicates = find_duplicate_lines(docs, overlap).toDF("doc_id", removed_col)
    candidates, unaffected = split_by_ids(docs, duplicates)
    joined = candidates.join(duplicates.hint("shuffle_hash"), "doc_id", "left")
    annotated = joined.unionByName(unaffected, allowMissingColumns=True)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_col
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    rebuilt = transform(array(_split_lines()), rebuild_text)[0]
    text = when(isnull(removed_col), col("text")).otherwise(rebuilt)
    return annotated.withColumns(
        {"text": text, report: coalesce(removed_col, array())}
    ).drop(removed_col)
