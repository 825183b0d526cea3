"""Parse note front matter into a map column.

Only parsing runs in Python; everything else uses column expressions. Each non-null top-level key
maps to its ``kind``, its value as ``text`` and, for a list, its strings and numbers as ``items``.
"""

import re
import sys
import tomllib
from collections.abc import Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    get,
    split,
    transform,
    when,
)

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import trim

try:
    import yaml
except ImportError:
    yaml = None

_FIELDS_TYPE = "map<string, struct<kind: string, text: string, items: array<string>>>"
_ARROW_FIELDS_TYPE = pa.map_(
    pa.string(),
    pa.struct(
        {"kind": pa.string(), "text": pa.string(), "items": pa.list_(pa.string())}
    ),
)

# Non-string plain scalars in the YAML 1.2 core schema. PyYAML follows YAML 1.1, which would also
# coerce dates, times and words such as "yes" to other types.
_CORE_SCHEMA = {
    "null": r"~|null|Null|NULL|",
    "bool": r"true|True|TRUE|false|False|FALSE",
    "int": r"[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+",
    "float": r"[-+]?(\.[0-9]+|[0-9]+(\.[0-9]*)?)([eE][-+]?[0-9]+)?"
    r"|[-+]?\.(inf|Inf|INF)|\.(nan|NaN|NAN)",
}
_YAML_TAG_PREFIX = "tag:yaml.org,2002:"

# Line breaks in YAML 1.1, which PyYAML follows, but ordinary characters in YAML 1.2.
_LEGACY_LINE_BREAKS = "\x85  "
_PRIVATE_USE = range(0xF0000, 0xFFFFE)

# Exceptions the parsers raise on malformed input, in addition to PyYAML's own.
_PARSE_ERRORS = (KeyError, ValueError)


class _MappingBuilder:
    """Accumulates the alternating keys and values of a YAML mapping during parsing."""

    def __init__(self) -> None:
        self.nodes = []
        self.append = self.nodes.append

    def __len__(self) -> int:
        return len(self.nodes)

    def entries(self) -> dict[str, Any]:
        """Return the entries with string keys; raise ``ValueError`` on duplicate keys."""
        keys = [
            (type(key), key) for key in self.nodes[::2] if not isinstance(key, list)
        ]
        if len(set(keys)) < len(keys):
            raise ValueError("a key is repeated")
        return {
            key: value for key, value in batched(self.nodes, 2) if isinstance(key, str)
        }


def _resolve_scalar(text: str, tag: str | None, is_plain: bool) -> Any:
    """Convert a YAML scalar to a Python value using the core schema."""
    if tag in ("!", f"{_YAML_TAG_PREFIX}str") or (tag is None and not is_plain):
        return text
    kinds = _CORE_SCHEMA if tag is None else [tag.removeprefix(_YAML_TAG_PREFIX)]
    match next(
        (kind for kind in kinds if re.fullmatch(_CORE_SCHEMA[kind], text)), None
    ):
        case "null":
            return None
        case "bool":
            return text.lower() == "true"
        case "int":
            return int(text, 0 if text.startswith(("0o", "0x")) else 10)
        case "float":
            return float(text.replace(".", "") if text[-1].isalpha() else text)
    if tag:
        raise ValueError(f"{text} is no {tag}")
    return text


def _load_yaml(text: str) -> Any:
    """Load a YAML document iteratively from parser events, so nesting depth is unlimited."""
    unused_chars = (
        placeholder for placeholder in map(chr, _PRIVATE_USE) if placeholder not in text
    )
    placeholders = dict(
        zip((c for c in _LEGACY_LINE_BREAKS if c in text), unused_chars)
    )
    unmask_table = str.maketrans(
        {placeholder: c for c, placeholder in placeholders.items()}
    )
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    anchors, stack = {}, [documents := []]
    for event in yaml.parse(text.translate(str.maketrans(placeholders)), loader):
        if isinstance(event, yaml.ScalarEvent):
            node = _resolve_scalar(
                event.value.translate(unmask_table), event.tag, not event.style
            )
            anchors[event.anchor] = node
            stack[-1].append(node)
        elif isinstance(event, yaml.AliasEvent):
            stack[-1].append(anchors[event.anchor])
        elif isinstance(event, yaml.CollectionStartEvent):
            is_mapping = isinstance(event, yaml.MappingStartEvent)
            if event.tag not in (
                None,
                "!",
                _YAML_TAG_PREFIX + ("map" if is_mapping else "seq"),
            ):
                raise ValueError(f"{event.tag} is not in the core schema")
            anchors[event.anchor] = node = _MappingBuilder() if is_mapping else []
            stack[-1].append(node)
            stack.append(node)
        elif isinstance(event, yaml.MappingEndEvent):
            stack.pop().entries()
        elif isinstance(event, yaml.SequenceEndEvent):
            stack.pop()
    (root,) = documents or [None]
    return root.entries() if isinstance(root, _MappingBuilder) else root


def _load_toml(text: str) -> dict[str, Any]:
    """Load TOML with a raised recursion limit, as the pure-Python parser recurses per bracket."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 4 * len(text))
    try:
        return tomllib.loads(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _to_scalar_field(value: Any) -> dict[str, Any]:
    if isinstance(value, bool):
        return {"kind": "boolean", "text": str(value).lower()}
    if isinstance(value, int | float):
        return {"kind": "number", "text": str(value).removesuffix(".0")}
    if value is None or isinstance(value, list | dict | _MappingBuilder):
        return {"kind": "other", "items": []}
    return {"kind": "text", "text": str(value)}


def _to_field(value: Any) -> dict[str, Any]:
    if isinstance(value, list | dict | _MappingBuilder) and not value:
        return {"kind": "empty", "items": []}
    if not isinstance(value, list):
        return _to_scalar_field(value)
    items = [
        item["text"]
        for item in map(_to_scalar_field, value)
        if item["kind"] in ("text", "number")
    ]
    return {"kind": "list", "text": ",".join(items), "items": items}


def parse_front_matter(block: ColumnOrName, language: str = "yaml") -> Column:
    """Parse a ``yaml`` or ``toml`` block into a field map; null unless it is empty or a mapping."""
    if language not in ("yaml", "toml"):
        raise ValueError(f"Front matter is yaml or toml, not {language}")
    if language == "yaml" and yaml is None:
        raise ImportError("Reading YAML front matter needs PyYAML.")

    load = _load_yaml if language == "yaml" else _load_toml
    parse_errors = (*_PARSE_ERRORS, yaml.YAMLError) if yaml else _PARSE_ERRORS

    def parse_fields(text: str) -> list[tuple[str, dict]] | None:
        try:
            if not isinstance(parsed := load(text), dict):
                return [] if parsed is None else None
            return [
                (key, _to_field(value))
                for key, value in parsed.items()
                if value is not None
            ]
        except parse_errors:
            return None

    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [parse_fields(text or "") for text in batch.to_pylist()],
                _ARROW_FIELDS_TYPE,
            )

    return arrow_udf(parse, _FIELDS_TYPE)(column(block))


@reusable
def field_text(fields: ColumnOrName, *keys: str) -> Column:
    """Return the first non-null, non-empty text value among ``keys``."""
    texts = array(*(column(fields)[key]["text"] for key in keys))
    return get(F.filter(texts, lambda text: text != ""), 0)


@reusable
def field_date_text(fields: ColumnOrName, *keys: str) -> Column:
    """Like :func:`field_text`, but match values of any kind; non-strings yield an empty string."""
    values = array(*(column(fields)[key] for key in keys))
    non_empty = F.filter(
        values, lambda v: (v["kind"] != "empty") & ~v["text"].eqNullSafe("")
    )
    texts = transform(
        non_empty, lambda v: when(v["kind"] == "text", v["text"]).otherwise("")
    )
    return get(texts, 0)


@reusable
def field_list(fields: ColumnOrName, *keys: str) -> Column:
    """Return the first non-null value among ``keys`` as an array, splitting scalars on commas."""
    value = coalesce(*(column(fields)[key] for key in keys))
    split_items = transform(split(value["text"], ","), trim)
    return coalesce(value["items"], split_items, array().cast("array<string>"))


@reusable
def field_flag(fields: ColumnOrName, key: str) -> Column:
    """Return whether ``key`` is set to boolean true or the string ``true``."""
    value = column(fields)[key]
    return value["text"].eqNullSafe("true") & (value["kind"] != "list")


def field_is_false(fields: ColumnOrName, key: str) -> Column:
    """Return whether ``key`` is set to boolean false."""
    value = column(fields)[key]
    return value["text"].eqNullSafe("false") & (value["kind"] == "boolean")
