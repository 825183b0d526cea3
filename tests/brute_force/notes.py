"""Line-by-line reference implementation of note parsing."""

import posixpath
import re
import unicodedata
from collections import Counter
from datetime import UTC, datetime
from itertools import count
from urllib.parse import unquote

import yaml

from sondera.queries.inputs import RUN_TIME
from tests.brute_force.surveys import get_file_name, get_file_stem, trim

_YAML_LITERALS = {"true": True, "false": False, "null": None, "~": None, "": None}


def slugged(text):
    text = "".join(c if trim(c) else "-" for c in text if c not in "?#")
    return text.replace("&", "-and-").replace("%", "-percent")


def path_to_slug(path):
    *folders, basename = slugged(re.sub(r"\.(md|html)\Z", "", path)).split("/")
    return "/".join([*folders, "index" if basename == "_index" else basename])


def simple(slug):
    return (slug[:-5] or "/") if get_file_name(slug) == "index" else slug


def is_site_file(path):
    parts = path.split("/")
    is_hidden = any(part.startswith(".") for part in parts)
    return (
        parts[0] not in ("private", "templates") and not is_hidden and "." in parts[-1]
    )


def _parse_yaml_node(node):
    if isinstance(node, yaml.SequenceNode):
        return list(map(_parse_yaml_node, node.value))
    if isinstance(node, yaml.MappingNode):
        mapping = {key.value: _parse_yaml_node(value) for key, value in node.value}
        return mapping if len(mapping) == len(node.value) else "repeated key"
    return node.value if node.style else _YAML_LITERALS.get(node.value, node.value)


class Note:
    def __init__(self, file):
        self.file, self.path = file, file["file_path"]
        self.slug = path_to_slug(self.path)
        self.text = trim(file["file_text"].removeprefix("\N{BOM}"))
        self.lines = re.split("\r?\n", self.text)
        fields = {}
        if self.lines[0] == "---" and "---" in self.lines[1:]:
            end = self.lines.index("---", 1)
            frontmatter = "\n".join(self.lines[1:end])
            self.lines = self.lines[end + 1 :]
            try:
                root = yaml.compose(frontmatter, yaml.BaseLoader)
                fields = _parse_yaml_node(root) if root else {}
            except yaml.YAMLError:
                fields = None
        self.valid = isinstance(fields, dict)
        self.fields = fields if self.valid else {}
        self.title = self.fields.get("title") or get_file_stem(self.path)
        self.tags = list(dict.fromkeys(map(slugged, self._listed("tags", "tag"))))
        self.aliases = self._listed("aliases", "alias")
        self.is_draft = self.fields.get("draft") in (True, "true")
        self.is_marked = self.fields.get("publish") in (True, "true")

    def _listed(self, *keys):
        value = next(
            (self.fields[k] for k in keys if self.fields.get(k) is not None), []
        )
        if isinstance(value, str):
            return [trim(item) for item in value.split(",")]
        return [item for item in value if isinstance(item, str)]

    def date(self, keys, **columns):
        """Return the first available date and its source, trying frontmatter keys, then columns."""
        for text in filter(None, map(self.fields.get, keys.split())):
            try:
                timestamp = datetime.fromisoformat(text)
            except ValueError:
                return RUN_TIME, "frontmatter"
            timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
            return timestamp.replace(tzinfo=None), "frontmatter"
        fallbacks = (
            (self.file[name], source)
            for source, name in columns.items()
            if self.file[name]
        )
        return next(fallbacks, (RUN_TIME, None))

    def modified(self):
        keys = "modified lastmod updated last-modified created date"
        return self.date(keys, git="committed_at", filesystem="modified_at")

    def addresses(self):
        alias_slugs = [path_to_slug(f"{alias}.md") for alias in self.aliases]
        alias_slugs += filter(None, [self.fields.get("permalink")])
        folder = posixpath.dirname(simple(self.slug).rstrip("/"))
        return {
            (
                posixpath.normpath(f"/{folder}/{a}").lstrip("/")
                if a.startswith(("./", "../"))
                else a
            )
            for a in alias_slugs
        }

    def prose(self):
        in_code_block = False
        for line in self.lines:
            if line.startswith("```"):
                in_code_block = not in_code_block
            elif not in_code_block:
                yield line

    def links(self):
        """Count links by kind and target, in order of first appearance."""
        pattern = r'(?<!!)\[\[([^]|]*)[^]]*\]\]|(?<!!)\[[^][]*\]\(([^\s)]*)\)|<a href="([^"]*)">'
        counts = Counter()
        for line in self.prose():
            for target in filter(
                None, map("".join, re.findall(pattern, re.sub("`.*?`", " ", line)))
            ):
                if re.match("[a-zA-Z][a-zA-Z0-9+.-]*:", target):
                    counts["external", target] += 1
                elif target[0] == "#":
                    counts["anchor", target] += 1
                else:
                    counts["internal", target.split("#")[0]] += 1
        return counts

    def resolve(self, target, slugs):
        """Resolve an internal link using the absolute, relative and shortest strategies."""
        decoded = unquote(target, errors="surrogateescape")
        decoded = re.sub(
            "[\udc80-\udcff]", lambda match: f"%{ord(match[0]) - 0xDC00:02X}", decoded
        )
        parts = decoded.split("/")
        segments = path_to_slug(
            "/".join(part for part in parts if part not in ("", ".", ".."))
        ).split("/")
        suffix = "/" if decoded.endswith("/") or segments[-1] in ("", "index") else ""
        segments = segments[:-1] if segments[-1] in ("", "index") else segments
        base = self.slug.split("/")[: -1 - parts.count("..")]
        matches = [
            slug
            for slug in slugs
            if [get_file_name(slug)] == segments and ".." not in parts
        ]
        absolute = "/".join(segments) + suffix
        shortest = simple(matches[0]) if len(matches) == 1 else absolute
        return absolute, "/".join(base + segments) + suffix, shortest

    def outline(self):
        """Yield the position, depth, heading and anchor of each table of contents entry."""
        matches = [
            match for line in self.prose() if (match := re.match("(#{1,3})( .*)", line))
        ]
        if len(matches) < 2 or self.fields.get("enableToc") is False:
            return
        anchors = []
        for position, match in enumerate(matches, start=1):
            heading = trim(
                re.sub(r" #+\s*$", "", match[2]).replace("*", "").replace("`", "")
            )
            chars = (
                c
                for c in heading.lower()
                if unicodedata.category(c)[0] in "LMN" or c in "_- "
            )
            base_anchor = "".join(chars).replace(" ", "-")
            candidates = (f"{base_anchor}-{n}" if n else base_anchor for n in count())
            anchors.append(
                next(anchor for anchor in candidates if anchor not in anchors)
            )
            yield position, len(match[1]) - min(
                len(m[1]) for m in matches
            ), heading, anchors[-1]


def parse_notes(files):
    return [
        Note(f)
        for f in files
        if is_site_file(f["file_path"]) and f["file_path"].endswith(".md")
    ]


def get_site_slugs(files):
    return {
        path_to_slug(file["file_path"])
        for file in files
        if is_site_file(file["file_path"])
    }


def apply_changes(files, changes):
    """Apply all changes in event-time order and return the resulting files."""
    texts = {file["file_path"]: file["file_text"] for file in files}
    for change in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        texts[change["file_path"]] = change["file_text"] or ""
        if change["change_kind"] == "delete":
            del texts[change["file_path"]]
    return [{"file_path": path, "file_text": text} for path, text in texts.items()]


def tag_counts(notes):
    rollup_counts = Counter()
    direct_counts = Counter()
    for note in notes:
        if not note.is_draft:
            prefix_ends = (
                (tag, m.start()) for tag in note.tags for m in re.finditer("/|$", tag)
            )
            rollup_counts.update({tag[:end] for tag, end in prefix_ends})
            direct_counts.update(note.tags)
    return [(tag, n, direct_counts[tag]) for tag, n in rollup_counts.items()]
