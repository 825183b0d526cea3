"""Shingle sets, MinHash LSH bands, and odd sketches for fast Jaccard similarity checks.

An odd sketch is a bitmap in which every element of a set flips one bit. Shared elements cancel in
the XOR of two sketches, so their Hamming distance depends only on the symmetric difference of the
sets, and the estimate is most accurate for highly similar sets (Mitzenmacher, Pagh and Pham,
"Efficient estimation for high similarities using odd sketches", 2014).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sondera.llm import blocks

SKETCH_BITS = 512

# Probability that LSH banding, or the sketch filter, misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_digest binary, bands array<bigint>, sketch binary"
)

_SKETCH_WORDS = SKETCH_BITS // 64
# Number of shingles permuted per batch, chosen so that a batch stays in the CPU cache.
_SHINGLE_BATCH_SIZE = 50_000


def _parity_bitmaps(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build a bitmap per row, setting the bits that its ``hashes`` hit an odd number of times."""
    bit_indices = row_indices * SKETCH_BITS + (hashes % SKETCH_BITS).astype(np.int64)
    flip_counts = np.bincount(bit_indices.ravel(), minlength=n_rows * SKETCH_BITS)
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(n_rows, _SKETCH_WORDS)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, or none if it has no words. Shingles are 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    n_samples: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 10 <= self.percent <= 100
            or self.n_samples < 192
        ):
            raise ValueError(
                "Give at least 1 word, 10 to 100 percent and at least 192 samples."
            )

    def banding(self) -> tuple[int, int]:
        """Return the count and width of the widest LSH bands that meet ``FALSE_NEGATIVE_RATE``."""
        return next(
            (n_bands, width)
            for width in range(self.n_samples, 0, -1)
            for n_bands in range(1, self.n_samples // width + 1)
            if (1 - (self.percent / 100) ** width) ** n_bands <= FALSE_NEGATIVE_RATE
        )

    def max_distance(self) -> int:
        """Return the Hamming distance cutoff for sketches that meets ``FALSE_NEGATIVE_RATE``.

        Each MinHash sample differs with probability 1 - J and then flips two random bits, which
        gives the exact distribution of the distance.
        """
        clear_probs = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * clear_probs, -1) + np.roll(
                probs * (1 - clear_probs), 1
            )

        probs, match_prob = (clear_probs == 0).astype(float), self.percent / 100
        for _ in range(self.n_samples):
            probs = match_prob * probs + (1 - match_prob) * flip_bit(flip_bit(probs))
        return int(np.searchsorted(probs.cumsum(), 1 - FALSE_NEGATIVE_RATE))

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = blocks.split_words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        windows = blocks.window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(
                    blocks.window_hashes(hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_hashes = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def _samples(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the MinHash samples of each set. Each permutation multiplies by an odd factor."""
        factors = blocks.mix(np.arange(self.n_samples)).astype(np.uint32) | 1
        values = (shingles >> 32).astype(np.uint32) | 1
        offsets = blocks.lengths_to_offsets(sizes[sizes > 0])
        min_hashes = np.empty((self.n_samples, len(offsets) - 1), np.uint32)
        for batch in blocks.slice_by_budget(np.diff(offsets), _SHINGLE_BATCH_SIZE):
            batch_values = values[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            for factor, row in zip(factors, min_hashes[:, batch]):
                np.minimum.reduceat(batch_values * factor, starts, out=row)
        samples = np.zeros((len(sizes), self.n_samples), np.int64)
        samples[sizes > 0] = min_hashes.T
        return blocks.mix(samples * self.n_samples + np.arange(self.n_samples))

    def signatures(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute the signature of each text as a ``SIGNATURE_SCHEMA`` struct.

        The ``sketch`` field packs the odd sketch of the MinHash samples, the odd sketch of the
        full shingle set, and the set size.
        """
        sets, (n_bands, width) = self.shingle_sets(texts), self.banding()
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        samples = self._samples(shingles, sizes)
        row_indices = np.arange(len(sets) + 1)
        bands = (
            samples[:, : n_bands * width].reshape(-1, width).sum(axis=1).view(np.int64)
        )
        sample_sketches = _parity_bitmaps(samples, row_indices[:-1, None], len(sets))
        set_sketches = _parity_bitmaps(
            shingles >> 16, blocks.parent_indices(sizes), len(sets)
        )
        sketches = np.column_stack(
            [sample_sketches, set_sketches, sizes.astype(np.uint64)]
        )
        return blocks.to_struct_array(
            n_shingles=sizes,
            set_digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            bands=blocks.to_list_array(row_indices * n_bands, bands),
            sketch=blocks.to_binary_array(
                row_indices * sketches.shape[1], sketches.ravel()
            ),
        )

    def screen(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a candidate mask and Hamming distances for pairs of :func:`unpack_sketches` rows.

        The MinHash sample sketches filter sets of any size. The distance between full-set sketches
        is a lower bound on the number of differing shingles, which prunes short texts just below
        the threshold without adding false negatives.
        """
        bit_counts = np.bitwise_count(left[:, :-1] ^ right[:, :-1])
        distance, n_differing = (
            bit_counts.reshape(-1, 2, _SKETCH_WORDS).sum(axis=2, dtype=np.int64).T
        )
        left_size = left[:, -1].astype(np.int64)
        right_size = right[:, -1].astype(np.int64)
        n_differing = np.maximum(n_differing, abs(left_size - right_size))
        is_candidate = (100 + self.percent) * n_differing <= (100 - self.percent) * (
            left_size + right_size
        )
        return is_candidate & (distance <= max_distance), distance

    def confirm(
        self, left_texts: pa.StringArray, right_texts: pa.StringArray
    ) -> pa.BooleanArray:
        """Check whether the exact Jaccard similarity of each text pair meets the threshold."""
        sets = self.shingle_sets(pa.concat_arrays([left_texts, right_texts]))
        is_similar = []
        for left, right in zip(sets, sets[len(left_texts) :]):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            union_size = len(left) + len(right) - intersection_size
            is_similar.append(
                intersection_size > 0
                and 100 * intersection_size >= self.percent * union_size
            )
        return pa.array(is_similar)


def unpack_sketches(sketches: pa.BinaryArray) -> np.ndarray:
    """Unpack the ``sketch`` field of each signature into a row of 64-bit words."""
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint64).reshape(-1, 2 * _SKETCH_WORDS + 1)
