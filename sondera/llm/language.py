"""Word-level language identification with a linear-chain conditional random field.

A word's features are its affixes, character n-grams and lexicon membership. Learned transition
weights favour the same language for adjacent words, and forward-backward computes each word's
marginal probability per language. Only document-level labels are required: the model is trained on
synthetic code-switched text built by concatenating word spans from those documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    col,
    greatest,
    left,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from sondera.llm import blocks, crf
from sondera.llm.corpus import WORD, readable
from sondera.operators.layout import compute_once
from sondera.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Feature hashing keeps a model at 0.5 MB per language; these two limits cap the broadcast size.
N_FEATURES = 1 << 17
MAX_LANGUAGES = 256

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_PUNCTUATION = ".,;:!?¿¡\"'()[]{}«»“”„#*$%&|<>"
_MIN_LEXICON_COUNT = 3

# Training sequences are 50 words long and may switch language about every 20 words.
_MEAN_SPAN_WORDS = 20
_SEQUENCE_WORDS = 50
_N_BATCHES = 16

_SPANS_TYPE = "array<struct<lang: string, first_word: bigint, n_words: bigint>>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, spans {_SPANS_TYPE}"


class LanguageModel(NamedTuple):
    """A trained tagger. ``listings`` holds a hash of each ``lexicon`` word's set of languages."""

    languages: list[str]
    lexicon: pa.StringArray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def _normalise_words(texts: pa.StringArray) -> blocks.EncodedWords:
    """Split texts into lowercase words with surrounding punctuation stripped."""
    words = blocks.split_words(texts)
    vocab = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _PUNCTUATION
    ).dictionary_encode()
    return blocks.EncodedWords(
        vocab.dictionary, vocab.indices.to_numpy()[words.codes], words.offsets
    )


def _has_letter(words: pa.StringArray) -> np.ndarray:
    return blocks.matches(words, r"\pL")


def _extract_features(
    vocab: pa.StringArray, lexicon: pa.StringArray, lexicon_hashes: np.ndarray
) -> crf.SparseFeatures:
    """Extract features per distinct word. Words without letters get none and are tagged by context."""
    alpha_indices = np.flatnonzero(_has_letter(vocab))
    words = vocab.take(alpha_indices)
    lengths = pc.utf8_length(words).to_numpy()
    offsets = blocks.lengths_to_offsets(lengths)
    char_to_word = blocks.parent_indices(lengths)
    utf32_bytes = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    char_hashes = blocks.mix(np.frombuffer(utf32_bytes, "<u4"))
    ngrams = {
        n: blocks.window_hashes(char_hashes, n) for n in {*_NGRAM_SIZES, *_AFFIX_SIZES}
    }

    windows = [
        (n, blocks.concat_ranges(offsets[:-1], (lengths - n + 1).clip(0)))
        for n in _NGRAM_SIZES
    ]
    windows += [(n, offsets[:-1][lengths >= n]) for n in _AFFIX_SIZES]
    windows += [(n, offsets[1:][lengths >= n] - n) for n in _AFFIX_SIZES]
    feature_groups = [
        (char_to_word[starts], ngrams[n][starts]) for n, starts in windows
    ]
    lexicon_index = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
    feature_groups.append(
        (
            np.flatnonzero(lexicon_index >= 0),
            lexicon_hashes[lexicon_index[lexicon_index >= 0]],
        )
    )

    word_indices = np.concatenate([indices for indices, _ in feature_groups])
    hashes = np.concatenate(
        [
            (hashes >> 32) + group_id
            for group_id, (_, hashes) in enumerate(feature_groups)
        ]
    )
    feature_indices = (hashes % N_FEATURES).astype(np.int32)
    return crf.SparseFeatures(
        alpha_indices[word_indices].astype(np.int32), feature_indices, len(vocab)
    )


def _sample_excerpts(docs: DataFrame, max_documents: int, max_words: int) -> pa.Table:
    """Return a deterministic sample of ``lang`` and ``text``, with an equal quota per language."""
    labelled = docs.filter(col("lang").isNotNull() & readable().rlike(r"\p{L}"))
    labelled = labelled.select("lang", readable().alias("text"))
    n_texts = approx_count_distinct("text")
    sizes = dict(labelled.groupBy("lang").agg(n_texts).take(MAX_LANGUAGES + 1))
    if len(sizes) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"At most {min(MAX_LANGUAGES, max_documents)} languages can be learned."
        )
    quota = max_documents // max(len(sizes), 1)

    # Pre-sample twice the quota during the scan, so few texts need to be tokenised and ranked.
    rates = [min(2 * quota / size, 1.0) for size in sizes.values()]
    rate = map_from_arrays(lit(list(sizes)).cast("array<string>"), lit(rates))[
        col("lang")
    ]
    sample_hash = pmod(xxhash64("text"), lit(1 << 30))
    presampled = labelled.withColumn("draw", sample_hash).filter(
        col("draw") < rate * (1 << 30)
    )
    tokenised = compute_once(presampled, words=regexp_extract_all("text", lit(WORD), 0))
    start = col("draw") % greatest(F.size("words") - max_words + 1, lit(1)) + 1
    excerpt = array_join(F.slice("words", start.cast("int"), max_words), " ")
    excerpts = tokenised.select(
        "lang", "draw", left(excerpt, lit(16 * max_words)).alias("text")
    )
    sample = top_n_per_group(
        excerpts.distinct(), ["lang"], ["draw", "text"], quota
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("position", "ascending")])


def _code_switched_order(offsets: np.ndarray) -> np.ndarray:
    """Return a permutation of word indices that randomly interleaves spans from different excerpts."""
    rng = np.random.default_rng(0)
    is_span_start = rng.random(offsets[-1] + 1) < 1 / _MEAN_SPAN_WORDS
    is_span_start[offsets] = True
    boundaries = np.flatnonzero(is_span_start)
    order = rng.permutation(len(boundaries) - 1)
    return blocks.concat_ranges(boundaries[order], np.diff(boundaries)[order])


def train(
    docs: DataFrame, max_documents: int = 4000, max_words: int = 64
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a bounded sample of documents.

    The sample has at most ``max_documents`` distinct texts, with an equal quota per language. Each
    contributes a random span of ``max_words`` words, truncated to ``16 * max_words`` characters.
    Rows with no language or no letters are ignored. If no rows remain, the model has no languages.
    """
    sample = _sample_excerpts(docs, max_documents, max_words)
    if not len(sample):
        empty = np.zeros((0, 0))
        return LanguageModel([], pa.array([], pa.string()), empty.ravel(), empty, empty)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    n_languages = len(languages.dictionary)
    vocab, codes, offsets = _normalise_words(sample["text"].combine_chunks())
    labels = languages.indices.to_numpy().repeat(np.diff(offsets))

    word_lang_keys, counts = np.unique(
        codes.astype(np.int64) * n_languages + labels, return_counts=True
    )
    word_codes, lang_codes = np.divmod(
        word_lang_keys[counts >= _MIN_LEXICON_COUNT], n_languages
    )
    lexicon_codes, group_starts = np.unique(word_codes, return_index=True)
    lexicon = vocab.take(lexicon_codes)
    lexicon_hashes = np.add.reduceat(blocks.mix(lang_codes), group_starts)

    batches = []
    for word_indices in np.array_split(_code_switched_order(offsets), _N_BATCHES):
        unique_codes, local_codes = np.unique(codes[word_indices], return_inverse=True)
        sequence_offsets = np.append(
            np.arange(0, len(word_indices), _SEQUENCE_WORDS), len(word_indices)
        )
        features = _extract_features(vocab.take(unique_codes), lexicon, lexicon_hashes)
        batches.append(
            crf.Batch(features, local_codes, labels[word_indices], sequence_offsets)
        )
    weights, transitions = crf.fit(batches, n_languages, N_FEATURES)
    return LanguageModel(
        languages.dictionary.to_pylist(), lexicon, lexicon_hashes, weights, transitions
    )


def _label(model: LanguageModel, texts: pa.StringArray) -> pa.StructArray:
    vocab, codes, offsets = _normalise_words(texts)
    scores = _extract_features(vocab, model.lexicon, model.listings).scores(
        model.weights
    )
    marginals = crf.Lattice(scores, codes, offsets, model.transitions).marginals()
    label_names = pa.array([*model.languages, UNDETERMINED])

    expected_counts = blocks.row_sums(marginals * _has_letter(vocab)[codes], offsets)
    total = expected_counts.sum(axis=0)
    doc_labels = np.where(
        total > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    score = (expected_counts.max(axis=0) / total.clip(1)).round(6)

    word_labels = np.where(
        (total > 0).repeat(np.diff(offsets)),
        marginals.argmax(axis=0),
        len(label_names) - 1,
    )
    boundaries = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, offsets)
    span_offsets = np.searchsorted(boundaries, offsets)
    spans = blocks.to_struct_array(
        lang=label_names.take(word_labels[boundaries[:-1]]),
        first_word=boundaries[:-1] - offsets[:-1].repeat(np.diff(span_offsets)),
        n_words=np.diff(boundaries),
    )
    spans = blocks.to_list_array(span_offsets, spans)
    return blocks.to_struct_array(
        lang_pred=label_names.take(doc_labels), score=score, spans=spans
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, based only on its text.

    ``spans`` are runs of words with the same most likely language, and cover the full text at any
    length. ``lang_pred`` has the largest expected fraction of the words that contain a letter, and
    ``score`` is that fraction; ties are broken alphabetically. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model has no languages. Rows are labelled
    independently, without a shuffle; other columns are ignored.
    """
    if not model.languages:
        unknown = docs.select(
            "doc_id", lit(UNDETERMINED), lit(0.0), array().cast(_SPANS_TYPE)
        )
        return unknown.toDF("doc_id", "lang_pred", "score", "spans")
    get_model = blocks.cache_per_worker(docs.sparkSession, LanguageModel, *model)
    # The lattice grows with the number of languages, so reduce the block size to compensate.
    block_size = 8 * blocks.BLOCK_BYTES // max(len(model.languages), 4)
    prediction = blocks.map_blocks(
        lambda t: _label(get_model(), t),
        _PREDICTION_SCHEMA,
        readable(),
        block=block_size,
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")
