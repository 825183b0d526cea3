"""Reference wiki implementation that parses notes one at a time and expands embeds recursively."""

import re
from collections import Counter
from functools import cache
from itertools import count

import regex

from sondera.functions.wiki import MEDIA
from tests.brute_force import notes as plain

_BLOCK_MARKER = re.compile(r"\^[\w-]+$", re.ASCII)
_CODE = r"(?ms)^```.*?(?:^```|\Z)|`[^`\n]*`"
_EMBED = re.compile(_CODE + r"|!\[\[ *([^]|\n]*?) *(?:\\?\|[^]\n]*)?\]\]")


def heading_to_anchor(heading):
    return regex.sub(r"[^\p{L}\p{M}\d_ -]", "", heading.lower()).replace(" ", "-")


def count_inline_tags(note):
    segment = r"(?:[\p{L}\p{M}0-9_-]|(?![\x00-\x7f])\p{Emoji})+"
    lines = (
        re.sub(r"`.*?`|\[\[.*?\]\]|<[a-zA-Z].*?>", "?", line) for line in note.prose()
    )
    words = (word.lstrip("*") for line in lines for word in line.split(" "))
    matches = (regex.match(f"#({segment}(?:/{segment})*)", word) for word in words)
    return Counter(
        match[1] for match in matches if match and match[1].strip("0123456789/")
    )


def parts(note):
    """Return the kind and text of each embeddable part of a note, keyed by anchor."""
    lines = list(note.lines)
    line_kinds = ""
    in_code_block = False
    for line in lines:
        in_code_block ^= line.startswith("```")
        heading = re.match("(#{1,6}) ", line)
        body_kind = "-" if line.startswith("- ") else "t" if line.strip() else " "
        line_kinds += (
            "c"
            if in_code_block or line[:3] == "```"
            else str(len(heading[1])) if heading else body_kind
        )
    spans = {"": ("note", 0, None)}
    anchors = []
    previous_span = None
    for match in re.finditer(r"\d", line_kinds):
        base_anchor = heading_to_anchor(
            re.sub(r"^#+| #+\s*$|[*`]", "", lines[match.start()]).strip()
        )
        anchors.append(
            next(
                a
                for n in count()
                if (a := f"{base_anchor}-{n}" if n else base_anchor) not in anchors
            )
        )
        end = re.compile(f"[1-{match[0]}]|$").search(line_kinds, match.end()).start()
        spans.setdefault(anchors[-1], ("heading", match.start(), end))
    for match in re.finditer("[-t]t*", line_kinds):
        if marker := _BLOCK_MARKER.search(lines[match.end() - 1]):
            block_span = (
                previous_span
                if lines[match.start()].strip() == marker[0]
                else match.span()
            )
            lines[match.end() - 1] = marker.string[: marker.start()]
            if block_span:
                spans.setdefault(marker[0], ("block", *block_span))
        previous_span = re.search(r"(-t* *)*-t*$|t+$", line_kinds[: match.end()]).span()
    return {
        a: (kind, "\n".join(lines[i:j]).strip()) for a, (kind, i, j) in spans.items()
    }


class Wiki:
    def __init__(self, files):
        self.notes = {note.path: note for note in plain.parse_notes(files)}
        for note in self.notes.values():
            note.lines = re.sub("(?s)%%.*?%%", "", "\n".join(note.lines)).split("\n")
        self.published = [note for note in self.notes.values() if not note.is_draft]
        self.aliases = [
            (alias, note.path) for note in self.published for alias in note.addresses()
        ]
        self.names = plain.get_site_slugs(files) | {alias for alias, _ in self.aliases}
        self.paths = sorted(
            file["file_path"] for file in files if plain.is_site_file(file["file_path"])
        )
        published_paths = (
            p for p in self.paths if p not in self.notes or not self.notes[p].is_draft
        )
        self.files = {
            plain.simple(plain.path_to_slug(path)): path for path in published_paths
        }
        self.parts = cache(lambda path: parts(self.notes[path]))

    def links(self):
        tags = {
            f"tags/{tag}/"
            for n in self.published
            for tag in [*n.tags, *count_inline_tags(n)]
        }
        note_slugs = {plain.simple(note.slug) for note in self.notes.values()}
        for note in self.notes.values():
            for (kind, target), n in note.links().items():
                address = note.resolve(target, self.names)[2]
                redirect_paths = [
                    path
                    for alias, path in self.aliases
                    if plain.simple(alias) == address
                ]
                is_folder = address[-1] == "/" and any(
                    other.slug.startswith(address) for other in self.published
                )
                outcomes = (
                    ("direct", self.files.get(address), address in self.files),
                    ("redirect", max(redirect_paths, default=None), redirect_paths),
                    ("listing", None, is_folder),
                    (
                        "listing",
                        None,
                        "/" in address
                        and any(t.startswith(f"{address}/") for t in tags),
                    ),
                    ("draft", None, address in note_slugs),
                    ("dead", None, True),
                )
                if kind == "internal":
                    yield note.path, target, n, address, *next(
                        o[:2] for o in outcomes if o[2]
                    )

    def embeds(self, path, text):
        """Return ``(path, target)`` for each note embed in ``text``, excluding media and URLs."""
        media_suffixes = tuple(
            f".{ext}" for extensions in MEDIA.values() for ext in extensions
        )
        targets = (t for t in _EMBED.findall(text) if t and not re.match("https?:", t))
        return {
            (path, t)
            for t in targets
            if not t.split("#")[0].lower().endswith(media_suffixes)
        }

    def part(self, path, target):
        """Resolve an embed target to its file, anchor and text."""
        name, _, fragment = target.partition("#")
        note = self.notes[path]
        file = self.files.get(
            note.resolve(name, self.names)[2] if name else plain.simple(note.slug)
        )
        anchor = "^" * fragment.startswith("^") + heading_to_anchor(fragment)
        target_part = self.parts(file).get(anchor) if file in self.notes else None
        return file, anchor, target_part and target_part[1]

    def expansion(self, embed):
        """Expand an embed recursively and return its status, depth and text."""
        file, anchor, text = self.part(*embed)
        if text is None:
            return "missing_part" if file in self.notes else "missing_note", None, None
        seen, stack = set(), [embed]
        while stack:
            target_file, _, target_text = self.part(*stack.pop())
            stack += (unseen := self.embeds(target_file, target_text or "") - seen)
            seen |= unseen
        if embed in seen:
            return "cycle", None, None
        nested = {
            e[1]: result
            for e in self.embeds(file, text)
            if (result := self.expansion(e))[1]
        }
        text = _EMBED.sub(lambda m: nested[m[1]][2] if m[1] in nested else m[0], text)
        heading = "" if anchor else f"# {self.notes[file].title}\n\n"
        return (
            "expanded",
            1 + max((d for _, d, _ in nested.values()), default=0),
            heading + text,
        )

    def transclusions(self):
        for path, note in self.notes.items():
            for embed in self.embeds(path, "\n".join(note.lines)):
                yield *embed, *self.part(*embed)[:2], *self.expansion(embed)
