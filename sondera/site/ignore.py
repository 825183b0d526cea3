"""Exclude files from a site by file name, glob pattern or ``.gitignore`` rule."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_like,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from sondera.functions.paths import file_name, prefixes
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table
from sondera.sources.folders import Record, flat_map_rows

HIDDEN = "hidden"
NO_EXTENSION = "no_extension"
PATTERN = "pattern"
GITIGNORE = "gitignore"
INCLUDED = "included"

RULES_FILE = ".gitignore"
COMMON_IGNORE_PATTERNS = (
    "private",
    "templates",
    "**/private",
    "**/*.{bak,tmp}",
    "*/archivo-20??",
)

_WILDCARDS = (
    r"(?P<folders>(?<![^/])\*\*/)|(?P<rest>(?<=/)\*\*\Z)|(?P<any>\*+)|(?P<one>\?)"
)
_GLOB_TOKEN = (
    rf"{_WILDCARDS}|\[(?P<unless>[!^]?)(?P<among>\]?[^\]]*)\]|\\?(?P<literal>.)"
)
_WILDCARD_REGEXES = {
    "folders": "(?:[^/]+/)*",
    "rest": ".+",
    "any": "[^/]*",
    "one": "[^/]",
}

_RULES_SCHEMA = (
    "folder string, "
    "rules array<struct<line: string, regex: string, excludes: boolean, only_folders: boolean>>"
)


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):X}}}"


def glob_regex(glob: str, braces: bool = False) -> str:
    """Translate a glob into a Java regex. ``braces`` enables ``{a,b}`` alternation."""

    def translate_token(token: re.Match) -> str:
        if token.lastgroup == "either":
            return f"(?:{'|'.join(map(glob_regex, token['either'].split(',')))})"
        if token.lastgroup == "among":
            char_ranges = re.findall(r"(?s)\\?(.)(?:-\\?(.))?", token["among"])
            escaped_ranges = (
                f"{_escape_regex_char(a)}-{_escape_regex_char(max(a, b))}"
                for a, b in char_ranges
            )
            return f"(?!/)[{'^' if token['unless'] else ''}{''.join(escaped_ranges)}/]"
        return _WILDCARD_REGEXES.get(token.lastgroup) or _escape_regex_char(
            token["literal"]
        )

    brace_pattern = r"\{(?P<either>[^{}]*,[^{}]*)\}|" if braces else ""
    return re.sub(f"(?s){brace_pattern}{_GLOB_TOKEN}", translate_token, glob)


def _read_rules(file: Record) -> Iterator[Record]:
    """Parse one ``.gitignore`` into rules in precedence order (last line first)."""
    rules = []
    for line in re.split(r"\r?\n", file["file_text"].removeprefix("\N{BOM}")):
        glob = re.sub(r"(?<!\\) +\Z", "", line).removeprefix("!")
        if glob and not line.startswith("#"):
            path = glob.removesuffix("/")
            path = path.removeprefix("/") if "/" in path else f"**/{path}"
            regex = rf"(?s)\A{glob_regex(path)}\z"
            rules.append(
                (line.strip(), regex, not line.startswith("!"), glob.endswith("/"))
            )
    yield {"folder": file["file_path"].removesuffix(RULES_FILE), "rules": rules[::-1]}


def is_rules_file() -> Column:
    """Return whether a file is a ``.gitignore``, the only file whose content this module needs."""
    return file_name("file_path") == RULES_FILE


def _find_excluded_entries(paths_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each file or folder (``entry``) excluded by its highest-precedence matching rule.

    Each folder is evaluated once, regardless of how many files it contains.
    """
    entry, folder = col("entry"), col("folder")
    entries_df = paths_df.select(
        entry, (entry != col("file_path")).alias("is_folder")
    ).distinct()
    ancestors = transform(
        prefixes(entry), lambda path: regexp_replace(path, r"[^/]*+\z", "")
    )
    entry_ancestors_df = materialize_table(entries_df).withColumn(
        "folder", explode(ancestors)
    )

    def matches_entry(rule: Column) -> Column:
        applies = col("is_folder") | ~rule["only_folders"]
        return applies & regexp_like(substr(entry, length(folder) + 1), rule["regex"])

    candidates_df = salted_join(entry_ancestors_df, rules_df, ["folder"], ["entry"])
    matched_df = candidates_df.select(
        entry, folder, inline(F.slice(F.filter("rules", matches_entry), 1, 1))
    )
    deepest_rule = F.max(struct(folder, "line", "excludes")).alias("rule")
    return matched_df.groupBy(entry).agg(deepest_rule).filter("rule.excludes")


def evaluate_ignore_rules(
    files_df: DataFrame, patterns: Sequence[str] = COMMON_IGNORE_PATTERNS
) -> DataFrame:
    """Return each file's ``status``, with the ``rule`` and ``rule_file`` that exclude it, if any.

    Patterns are anchored at the root and must match the file's path or an ancestor folder. Among
    ``.gitignore`` rules, later lines and deeper files take precedence, but nothing under an
    excluded folder can be re-included.
    """
    rule_files_df = files_df.filter(is_rules_file()).select("file_path", "file_text")
    rules_df = materialize_table(
        flat_map_rows(rule_files_df, _read_rules, _RULES_SCHEMA, 1000)
    )
    path = col("file_path")
    paths_df = files_df.select(path, explode(prefixes(path)).alias("entry"))
    excluded_df = materialize_table(_find_excluded_entries(paths_df, rules_df))
    topmost_rule = min_by("rule", "entry").alias("git")
    gitignored_df = (
        salted_join(paths_df, excluded_df, ["entry"], ["file_path"])
        .groupBy(path)
        .agg(topmost_rule)
    )

    regexes = {
        glob: rf"(?s)\A{glob_regex(glob, braces=True)}(?:/|\z)" for glob in patterns
    }
    pattern_matches = [when(path.rlike(regex), glob) for glob, regex in regexes.items()]
    matched_pattern = coalesce(*pattern_matches, lit(None).cast("string"))
    status = (
        when(path.startswith(".") | path.contains("/."), HIDDEN)
        .when(~file_name(path).contains("."), NO_EXTENSION)
        .when(matched_pattern.isNotNull(), PATTERN)
        .when(isnotnull("git"), GITIGNORE)
        .otherwise(INCLUDED)
    )
    git_rule = when(col("status") == GITIGNORE, col("git"))
    status_df = (
        files_df.select(path)
        .join(gitignored_df, "file_path", "left")
        .withColumn("status", status)
    )
    return status_df.select(
        path,
        "status",
        when(col("status") == PATTERN, matched_pattern)
        .otherwise(git_rule["line"])
        .alias("rule"),
        concat(git_rule["folder"], lit(RULES_FILE)).alias("rule_file"),
    )
