"""Load ``tokenizers`` definition files and reproduce their pre-tokenisation (word splitting)."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from sondera import filesystem

# The two supported pre-tokenisation patterns: one drops whitespace and the other preserves it.
_SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_BYTE_LEVEL_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": _SPACE_DROPPING_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Latin, Cyrillic, punctuation, kana, ideograph and Hangul ranges that are unchanged by NFC and have
# the same categories and lowercase mappings in every Unicode version.
UNICODE_STABLE_CHARACTERS = (
    "\x00-\u02ff\u0400-\u045f\u2010-\u2027\u3001\u3002"
    "\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3"
)

# Matches a space, a Latin-1 or Cyrillic word and any trailing punctuation. This covers most prose.
_PUNCTUATION = ".,;:!?"
SIMPLE_CHUNK_PATTERN = f"^ [A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+[{_PUNCTUATION}]*$"


def _stage_steps(spec: dict, stage: str) -> list[dict]:
    return (
        spec[stage].get(stage.replace("_", "") + "s", [spec[stage]])
        if spec[stage]
        else []
    )


def _word_pattern(spec: dict) -> str | None:
    """Return the tokenizer's word-splitting regex, or ``None`` if its pipeline is unsupported."""
    pre_tokenizers = _stage_steps(spec, "pre_tokenizer")
    extra_normalizers = [
        step
        for step in _stage_steps(spec, "normalizer")
        if step not in (_NFC, _LOWERCASE)
    ]
    if pre_tokenizers == [_WORD_SPLIT_STEP, _BYTE_LEVEL_STEP] and extra_normalizers in (
        [],
        [_COLLAPSE_WHITESPACE_STEP],
    ):
        return _SPACE_DROPPING_PATTERN
    return (
        _SPACE_KEEPING_PATTERN
        if pre_tokenizers == [_BYTE_LEVEL_STEP | {"use_regex": True}]
        and not extra_normalizers
        else None
    )


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file, validating that no token can depend on text outside its own word.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def is_supported_token(token: dict) -> bool:
        options = map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        return not any(options) and token["content"].split() == [token["content"]]

    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    definition = filesystem.read_text(path)
    spec = json.loads(definition)
    if _word_pattern(spec) is None or not all(
        map(is_supported_token, spec["added_tokens"])
    ):
        raise ValueError(f"The way in which {path} splits a text is not supported.")
    return definition


def word_splitter(spec: dict) -> Callable[[str], list[str]]:
    """Return a function that normalises text and splits it into words as the tokenizer does.

    The ``tokenizers`` library is ten times slower at this, so it is only used as a fallback when
    the result depends on its Unicode tables.
    """
    # Splitting needs no vocabulary, and a worker never releases the memory used to load one.
    minimal_spec = spec | {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_spec))
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
    normalise_case = (
        str.lower if _LOWERCASE in _stage_steps(spec, "normalizer") else str
    )
    find_words = regex.compile(_word_pattern(spec)).findall
    is_unicode_stable = regex.compile(f"[{UNICODE_STABLE_CHARACTERS}]*").fullmatch

    def split(text: str) -> list[str]:
        if text.isascii() or is_unicode_stable(text):
            return find_words(normalise_case(text))
        text = normalise(text)
        return [text[start:end] for _, (start, end) in pre_tokenise(text)]

    return split


def bulk_splitter(spec: dict) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
    """Return a vectorised :func:`word_splitter` for chunks that match ``SIMPLE_CHUNK_PATTERN``.

    The function returns the normalised chunks and the byte lengths of each chunk's two words: the
    letters and the trailing punctuation, which may be empty.
    """
    should_lowercase = _LOWERCASE in _stage_steps(spec, "normalizer")
    trim_chars = " " if _word_pattern(spec) == _SPACE_DROPPING_PATTERN else ""

    def split(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = pc.ascii_ltrim(
            pc.utf8_lower(chunks) if should_lowercase else chunks, trim_chars
        )
        n_letter_bytes = pc.binary_length(
            pc.ascii_rtrim(normalised, _PUNCTUATION)
        ).to_numpy()
        return normalised, np.column_stack(
            [n_letter_bytes, pc.binary_length(normalised).to_numpy() - n_letter_bytes]
        )

    return split
