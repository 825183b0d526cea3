"""Document quality filtering with weak supervision.

Quality signals are computed for each text in a single pass. Rules then vote on those signals or
abstain, a label model estimates each rule's accuracy from the whole corpus, and a document is kept
if it is more likely good than bad. A single failed rule can therefore be outweighed by the others.

Two hard filters override the votes and are reported as ``base_failed``: fewer than 10 words, or
more than 20% of the words in repeated 5-grams. Null and empty texts therefore fail, with all
signals 0. Texts are never truncated. Each row is scored separately regardless of its ``doc_id``,
and the threshold is inclusive. Empty input returns no rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, struct, try_divide, when

from sondera.llm import blocks
from sondera.llm.corpus import readable
from sondera.llm.label_model import LabelModel, VotingRule, fit_label_model
from sondera.runtime import materialize_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SIGNALS = (
    "n_words",  # tokens delimited by ASCII whitespace
    "word_chars",  # code points in words
    "n_symbols",  # characters matching _SYMBOLS
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in a repeated n-gram, including its first occurrence
    "n_lines",  # non-blank lines
    "n_plain_words",  # alphabetic words, optionally surrounded by ordinary punctuation
    "n_letterless_words",
    "n_capital_words",  # all-caps words of at least two characters
    "n_stop_words",
    "n_sentence_ends",
    "n_echo_words",  # words equal to either of the two preceding words
)

_SYMBOLS = "[#*$%&|<>]"
_PLAIN_WORD = r"""^[("'«“„¿¡]*[\pL\pM]+(['’-][\pL\pM]+)*[)"'»”“]*[.,;:!?]?[)"'»”“]*$"""
_SENTENCE_END = r"""[^.!?][.!?。।؟][)"'»”“]*$"""

# The most common function words in English, Spanish, French and German.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from at have
    de la que el en y los del se las por un para con no una su al lo
    le les des et du une est dans qui pour pas sur au avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine
""".split()


def _line_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    n_lines, n_distinct = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_lines[row], n_distinct[row] = len(lines), len(set(lines))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _word_features(words: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute each distinct word's contribution to the signals."""
    length = pc.utf8_length(words).to_numpy()
    is_uppercase = pc.utf8_is_upper(words).to_numpy(zero_copy_only=False)
    is_stop_word = pc.is_in(pc.ascii_lower(words), pa.array(STOP_WORDS))
    return {
        "word_chars": length,
        "n_symbols": pc.count_substring_regex(words, _SYMBOLS).to_numpy(),
        "n_plain_words": blocks.matches(words, _PLAIN_WORD),
        "n_letterless_words": ~blocks.matches(words, r"\pL"),
        "n_capital_words": is_uppercase & (length > 1),
        "n_stop_words": is_stop_word.to_numpy(zero_copy_only=False),
        "n_sentence_ends": blocks.matches(words, _SENTENCE_END),
    }


def _repetition_flags(words: blocks.EncodedWords) -> dict[str, np.ndarray]:
    """Flag words in a repeated n-gram, and words equal to either of the two preceding words."""
    row_indices = blocks.parent_indices(np.diff(words.offsets))
    hashes = blocks.mix(row_indices << 32 | words.codes)
    ngram_hashes = blocks.window_hashes(hashes, REPEAT_WINDOW)
    # An n-gram that crosses a text boundary includes two row indices, so it matches no other.
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    in_repeated_ngram, repeats_recent_word = np.zeros((2, len(hashes)), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[starts + offset] = True
    for lag in (1, 2):
        repeats_recent_word[lag:] |= hashes[lag:] == hashes[:-lag]
    return {"n_repeat_words": in_repeated_ngram, "n_echo_words": repeats_recent_word}


def _compute_signals(texts: pa.StringArray) -> pa.StructArray:
    words = blocks.split_words(texts)
    features = {
        name: values[words.codes]
        for name, values in _word_features(words.distinct).items()
    }
    features |= _repetition_flags(words)
    signals = {
        name: blocks.row_sums(values, words.offsets)
        for name, values in features.items()
    }
    signals |= _line_counts(texts) | {"n_words": np.diff(words.offsets)}
    return blocks.to_struct_array(**{name: signals[name] for name in SIGNALS})


def _with_signals(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return the ``SIGNALS`` of each text, along with ``passthrough`` aliased as ``carried``."""
    signals = blocks.map_blocks(
        _compute_signals, ", ".join(f"{s} bigint" for s in SIGNALS), readable()
    )
    with_signals = docs.select(passthrough.alias("carried"), signals.alias("signals"))
    return with_signals.select("carried", "signals.*")


def standard_rules() -> list[VotingRule]:
    """Return the default rules. Signs of prose vote good; defect-only rules vote bad or abstain."""

    def ratio(signal: str, denominator: str = "n_words") -> Column:
        return try_divide(col(signal), col(denominator))

    plain_ratio, stop_ratio, sentence_ratio = map(
        ratio, ("n_plain_words", "n_stop_words", "n_sentence_ends")
    )
    is_long = col("n_words") >= 50
    return [
        VotingRule("plain_words", good=plain_ratio >= 0.85, bad=plain_ratio < 0.7),
        VotingRule(
            "stop_words", good=stop_ratio >= 0.12, bad=is_long & (stop_ratio < 0.03)
        ),
        VotingRule(
            "sentences",
            good=sentence_ratio.between(0.025, 0.3),
            bad=is_long & (sentence_ratio < 0.005),
        ),
        VotingRule("symbols", bad=ratio("n_symbols") > 0.1),
        VotingRule("letterless_words", bad=ratio("n_letterless_words") > 0.2),
        VotingRule("word_length", bad=~ratio("word_chars").between(3, 10)),
        VotingRule("capitals", bad=ratio("n_capital_words") > 0.5),
        VotingRule("echoes", bad=ratio("n_echo_words") > 0.25),
        VotingRule("repeated_lines", bad=ratio("n_dup_lines", "n_lines") > 0.3),
        VotingRule("repeated_passages", bad=ratio("n_repeat_words") > 0.15),
    ]


def _score_signals(
    signals: DataFrame, model: LabelModel, rules: Sequence[VotingRule], threshold: float
) -> DataFrame:
    n_words = col("n_words")
    quality = F.round(model.posterior(rules), 6)
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = array(*(when(rule.vote() < 0, rule.name) for rule in rules))
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
            "quality": quality,
            "objections": array_join(failed_rules, ";"),
        }
    )


def score_quality(
    docs: DataFrame, rules: Sequence[VotingRule] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept`` and ``quality`` for each row.

    ``quality`` is the posterior probability that the document is good, and ``objections`` lists the
    rules that voted bad. Custom ``rules`` are conditions on the signals. Other columns are ignored.
    """
    rules = rules or standard_rules()
    signals = materialize_table(_with_signals(docs, col("doc_id")))
    scored = _score_signals(signals, fit_label_model(signals, rules), rules, threshold)
    return scored.withColumnRenamed("carried", "doc_id")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[VotingRule] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, preserving all columns regardless of name.

    Signals are computed twice, once to fit the model and once to filter, to avoid shuffling texts.
    """
    rules = rules or standard_rules()
    signals = _with_signals(docs, struct("*"))
    scored = _score_signals(signals, fit_label_model(signals, rules), rules, threshold)
    return scored.filter("kept").select("carried.*")
