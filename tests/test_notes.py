"""Tests for the note queries and site build against a line-by-line reference implementation."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, year

from sondera.functions.plain_text import plain_text
from sondera.plans import note_store, site_build
from sondera.queries import notes as queries
from sondera.queries.inputs import RUN_TIME, note_files
from sondera.sinks.table_set import TableSet
from sondera.site import notes
from sondera.sources.note_folder import find_site_files, read_texts
from sondera.sources.tables import read_table
from tests.brute_force import notes as plain
from tests.support import (
    assert_same_rows,
    data_files,
    read_file_contents,
    load,
    to_sorted_tuples,
    write_files,
)


@pytest.fixture
def files(data_dir):
    return load(data_dir, "note_files")


@pytest.fixture
def expected(files):
    return plain.parse_notes(files)


def test_folder_scan(spark, data_dir, files, expected, tmp_path):
    folder = write_files(tmp_path, read_file_contents(data_dir, "note_files"))
    slugs = {f["file_path"]: plain.path_to_slug(f["file_path"]) for f in files}
    slugs = {path: slug for path, slug in slugs.items() if plain.is_site_file(path)}
    sizes = {note.path: len(note.text) for note in expected}
    slug_counts = Counter(slugs.values())
    assert_same_rows(
        notes.scan_files(read_texts(find_site_files(spark, folder))),
        [
            (p, p in sizes, s, plain.simple(s), slug_counts[s], sizes.get(p))
            for p, s in slugs.items()
        ],
    )


def test_front_matter(spark, data_dir, expected):
    assert_same_rows(
        queries.note_front_matter(spark, data_dir),
        [
            (n.path, n.valid, n.title, n.fields.get("description"), n.tags, n.aliases)
            + (n.is_draft, n.is_marked)
            for n in expected
        ],
    )


def test_malicious_front_matter_is_marked_invalid(spark):
    # Synthetic inputs designed to break the parser; only the last block is valid.
    blocks = ["a: " + "[" * 5000 + "]" * 4999, "a: !!timestamp x", "a: !!float ''"]
    blocks += ["a: !!python/name:os.getcwd", "tags: [" + "[], " * 2000 + "t]"]
    files = [
        (f"{number}.md", f"---\n{block}\n---") for number, block in enumerate(blocks)
    ]
    parsed_df = notes.parse_notes(
        spark.createDataFrame(files, ["file_path", "file_text"])
    )
    assert to_sorted_tuples(parsed_df.filter("valid").select("file_path", "tags")) == [
        ("4.md", ["t"])
    ]


def test_draft_flag_is_parsed_from_unusual_valid_front_matter(spark):
    # Synthetic edge cases, all of them valid.
    nested_blocks = ["a: " + "[" * 400 + "]" * 400, "a:\n" + "- " * 60_000 + "x"]
    blocks = [
        *nested_blocks,
        "a: &x 1\nb: &x 2\ntitle: *x",
        "1: a\ntrue: b",
        "title: uno\u2028dos",
    ]
    files = [
        (f"{n}.md", f"---\n{block}\ndraft: true\n---") for n, block in enumerate(blocks)
    ]
    parsed_df = notes.parse_notes(
        spark.createDataFrame(files, ["file_path", "file_text"])
    )
    titles = ["0", "1", "2", "3", "uno\u2028dos"]
    assert to_sorted_tuples(parsed_df.select("title", "valid", "is_draft")) == [
        (t, True, True) for t in titles
    ]


def test_front_matter_date_of_wrong_type_still_takes_precedence(spark):
    values = ["{by: ana}", "[2025-01-02]", "{}", "''"]
    files = [
        (f"{n}.md", f"---\nmodified: {value}\n---") for n, value in enumerate(values)
    ]
    files_df = spark.createDataFrame(files, ["file_path", "file_text"])
    tracked_df = files_df.withColumn(
        "committed_at", lit("2024-01-01").cast("timestamp_ntz")
    )
    dated_df = notes.with_dates(notes.parse_notes(tracked_df), RUN_TIME)
    assert to_sorted_tuples(
        dated_df.select("title", year("modified"), "modified_source")
    ) == [
        ("0", 2026, "frontmatter"),
        ("1", 2026, "frontmatter"),
        ("2", 2024, "git"),
        ("3", 2024, "git"),
    ]


def test_toml_front_matter(spark):
    text = '+++\ntitle = "Hola"\ntags = ["a b", 2.0]\ndate = 2025-01-02T03:04:05+01:00\n+++\ncuerpo'
    files = spark.createDataFrame(
        [("a.md", text), ("b.md", "+++\n=\n+++")], ["file_path", "file_text"]
    )
    parsed_df = notes.with_dates(
        notes.parse_notes(files, language="toml", fence="+++"), RUN_TIME
    )
    assert to_sorted_tuples(
        parsed_df.select(
            "title", "valid", "tags", col("created").cast("string"), "body"
        )
    ) == [
        ("Hola", True, ["a-b", "2"], "2025-01-02 02:04:05", "cuerpo"),
        ("b", False, [], str(RUN_TIME), ""),
    ]


def test_dates(spark, data_dir, expected):
    def build_expected_row(note):
        created, _ = note.date("created date", filesystem="created_at")
        published, _ = note.date("published publishDate date")
        return note.path, created, note.modified()[0], published, note.modified()[1]

    assert_same_rows(
        queries.note_dates(spark, data_dir), map(build_expected_row, expected)
    )


def test_date_sources_can_be_reordered(spark, odd_dir):
    parsed_df = notes.parse_notes(note_files(spark, odd_dir))
    dated_df = notes.with_dates(
        parsed_df, RUN_TIME, [notes.FILE_SYSTEM, notes.FRONT_MATTER]
    )
    assert to_sorted_tuples(dated_df.select("modified_source").distinct()) == [
        ("filesystem",)
    ]


def test_publish_policies(spark, data_dir, expected):
    assert_same_rows(
        queries.note_publish_filter(spark, data_dir),
        [("remove_drafts", n.path, n.slug, n.title) for n in expected if not n.is_draft]
        + [("explicit", n.path, n.slug, n.title) for n in expected if n.is_marked],
    )


def test_alias_redirects(spark, data_dir, expected):
    published = [note for note in expected if not note.is_draft]
    alias_counts = Counter(alias for note in published for alias in note.addresses())
    slugs = {note.slug for note in published}
    assert_same_rows(
        queries.note_alias_redirects(spark, data_dir),
        [
            (
                alias,
                note.path,
                plain.simple(note.slug),
                alias_counts[alias],
                alias in slugs,
            )
            for note in published
            for alias in note.addresses()
        ],
    )


def test_link_extraction(spark, data_dir, expected):
    assert_same_rows(
        queries.note_link_extract(spark, data_dir),
        [
            (note.path, *link, n)
            for note in expected
            for link, n in note.links().items()
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_link_resolution(spark, data_dir, files, expected):
    slugs = plain.get_site_slugs(files)
    pages = set(map(plain.simple, slugs))
    resolved = [
        (note.path, target, *note.resolve(target, slugs))
        for note in expected
        for kind, target in note.links()
        if kind == "internal"
    ]
    assert_same_rows(
        queries.note_link_resolve(spark, data_dir),
        [(*row, row[-1] in pages) for row in resolved],
    )


def test_outlines(spark, data_dir, expected):
    assert_same_rows(
        queries.note_outline(spark, data_dir),
        [(note.path, *entry) for note in expected for entry in note.outline()],
    )


def test_plain_text_strips_markup_and_keeps_visible_text(spark):
    cases = {
        "## Título ##\n\nUn **gran** _día_, *muy* ~~malo~~": "Título\nUn gran día, muy malo",
        "- [x] uno\n  2. dos\n> [!note] tres": "uno\ndos\ntres",
        "[[a/b|ver]] [[c]] [web](http://x.test) ![foto](f.png)![[g.png]]": "ver c web",
        '<a href="/x">aquí</a><!-- nota --> 1 < 2 &amp; 3 > 2': "aquí 1 < 2 & 3 > 2",
        "```py\n# a * b * [c](d)\n```\n`**x**` snake_case_name \\*y\\*": "# a * b * [c](d)\n"
        "**x** snake_case_name *y*",
        "a\n\n---\n\n2 * 3 * 4": "a\n2 * 3 * 4",
        "> ## **[un _buen_ ~~mal~~](a)** rato": "un buen mal rato",
        "==**[_*five*_](x)**==": "five",
        "*_" * 40 + "hondo" + "_*" * 40: "hondo",
        "*a **b** c* y *.md": "a b c y *.md",
        "| a | **b** |\n| --- | :-: |\n| [[c\\|d]] | 1 \\| 2 |\nfin": "a b\nd 1 | 2\nfin",
        "[ref][1] m[i][j] nota[^1] ^b1\n\n[1]: http://x\n[^1]: al pie": "ref m[i][j] nota\nal pie",
        "**`x`** `a &lt; b`\n```\n  sangrado\n```": "x a &lt; b\n  sangrado",
        "*a " * 50_000 + "fin": "*a " * 50_000 + "fin",
        "": "",
    }
    bodies = spark.createDataFrame([(body,) for body in cases], ["body"])
    assert dict(to_sorted_tuples(bodies.select("body", plain_text("body")))) == cases


def test_plain_text_preserves_lines_without_markup(spark, data_dir, expected):
    texts = {
        row[0]: row[2]
        for row in to_sorted_tuples(queries.note_plain_text(spark, data_dir))
    }
    assert set(texts) == {note.path for note in expected}
    for note in expected:
        plain_lines = [
            line
            for line in note.lines
            if line.replace(" ", "").replace(".", "").isalpha()
        ]
        assert all(line in texts[note.path] for line in plain_lines)
        if not any("`" in line for line in note.lines):
            assert not any(
                markup in texts[note.path] for markup in ("[[", "](", "**", "<a ")
            )


def test_merge_changes(spark, data_dir, files, expected):
    changes = load(data_dir, "note_changes")
    before = {note.path for note in expected}
    after = {
        note.path: note.title
        for note in plain.parse_notes(plain.apply_changes(files, changes))
    }

    def build_expected_row(path):
        file_changes = sorted(
            {
                (c["changed_at"], c["change_id"])
                for c in changes
                if c["file_path"] == path
            }
        )
        change_type = (
            "deleted"
            if path not in after
            else "updated" if path in before else "inserted"
        )
        outcome, last_change_id = (
            (change_type, file_changes[-1][1]) if file_changes else ("kept", None)
        )
        return (
            path,
            outcome,
            len(file_changes),
            last_change_id,
            plain.path_to_slug(path),
            after.get(path),
        )

    assert_same_rows(
        queries.note_changes_merge(spark, data_dir),
        map(build_expected_row, before | set(after)),
    )


def test_merge_changes_is_idempotent(spark, odd_dir, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    changes = read_table(spark, odd_dir, "note_changes")
    note_store.store_notes(note_files(spark, odd_dir), tables)
    note_store.merge_changes(changes, tables)
    written_files = data_files(tmp_path / note_store.NOTES_TABLE)
    note_store.merge_changes(changes, tables)
    assert data_files(tmp_path / note_store.NOTES_TABLE) == written_files
    final_files = plain.apply_changes(
        load(odd_dir, "note_files"), load(odd_dir, "note_changes")
    )
    assert_same_rows(
        note_store.read_current_notes(tables).select("file_path", "title"),
        [(note.path, note.title) for note in plain.parse_notes(final_files)],
    )


def read_json_lines(folder):
    lines = (
        line
        for part in Path(folder).glob("*.json")
        for line in part.read_text().split("\n")
    )
    return [json.loads(line) for line in lines if line]


def test_site_build(spark, data_dir, files, expected, tmp_path):
    source = write_files(tmp_path / "notes", read_file_contents(data_dir, "note_files"))
    timestamps = note_files(spark, data_dir).drop("file_text")
    index = site_build.build_site(
        spark, source, str(tmp_path / "site"), RUN_TIME, timestamps
    )

    slugs = plain.get_site_slugs(files)
    pages = {
        n.slug: n
        for n in sorted(expected, key=lambda note: note.path)
        if not n.is_draft
    }

    def build_expected_row(note):
        targets = (
            note.resolve(t, slugs)[2] for kind, t in note.links() if kind == "internal"
        )
        links = list(dict.fromkeys(targets))
        return note.slug, note.path, note.title, note.tags, links, note.modified()[0]

    assert_same_rows(index.drop("content"), map(build_expected_row, pages.values()))
    written_pages = read_json_lines(tmp_path / "site" / site_build.CONTENT_INDEX)
    assert_same_rows([page.values() for page in written_pages], index.drop("modified"))
    assert not any("<" in page["content"] for page in written_pages)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "site" / site_build.INVALID_NOTES)),
        [(note.path,) for note in expected if not note.valid],
    )


def test_site_rebuild_overwrites_previous_output(spark, odd_dir, tmp_path):
    output = tmp_path / "site"
    initial_source = write_files(
        tmp_path / "first", read_file_contents(odd_dir, "note_files")
    )
    site_build.build_site(spark, initial_source, str(output), RUN_TIME)
    publish_header = "---\npublish: true\n"
    new_files = {
        "f/a.md": f"{publish_header}tags: t\nalias: b\n---\n[[c]]",
        "f/e.md": f"{publish_header}---",
        "c.md": "x",
    }
    options = site_build.SiteOptions(
        policy="explicit", link_strategy="relative", include_empty=False
    )
    new_source = write_files(tmp_path / "second", new_files)
    site_build.build_site(spark, new_source, str(output), RUN_TIME, options=options)

    pages = read_json_lines(output / site_build.CONTENT_INDEX)
    assert [(page["slug"], page["links"]) for page in pages] == [("f/a", ["f/c"])]
    for listing in (site_build.ALIASES, site_build.TAG_PAGES, site_build.FOLDERS):
        assert spark.read.parquet(str(output / listing)).count() == 1


def test_site_build_raises_on_missing_source_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        site_build.build_site(spark, str(tmp_path / "absent"), str(tmp_path), RUN_TIME)
