"""Test the wiki jobs against hand-computed results, a pure Python reference, and git check-ignore."""

import shutil
import subprocess

import pyarrow as pa
import pytest

from sondera.plans import site_build, site_update, wiki_publish
from sondera.queries import inputs
from sondera.queries import notes as note_queries
from sondera.queries import wiki as queries
from sondera.queries.inputs import RUN_TIME
from sondera.sinks.table_set import TableSet
from sondera.site import ignore, wiki
from sondera.sources.folders import list_files
from sondera.sources.note_folder import check_ignored_files
from sondera.sources.tables import read_table
from tests.brute_force import notes as plain_notes
from tests.brute_force import wiki as plain
from tests.support import (
    assert_same_rows,
    data_files,
    read_file_contents,
    load,
    stopping,
    to_sorted_tuples,
    write_files,
)


@pytest.fixture
def site(data_dir):
    return plain.Wiki(load(data_dir, "wiki_files"))


def get_rows_for_file(rows, path):
    return to_sorted_tuples(row[1:] for row in to_sorted_tuples(rows) if row[0] == path)


def make_file_table(spark, files):
    return spark.createDataFrame(
        pa.table({"file_path": [*files], "file_text": [*files.values()]})
    )


def test_inline_tags(spark, data_dir, site):
    expected = []
    for note in site.notes.values():
        counts = plain.count_inline_tags(note)
        tags = enumerate(dict.fromkeys([*note.tags, *counts]), start=1)
        expected += [
            (note.path, tag, position, tag in note.tags, counts[tag])
            for position, tag in tags
        ]
    assert_same_rows(queries.note_inline_tags(spark, data_dir), expected)


def test_note_parts(spark, data_dir, site):
    expected = [
        (p, anchor, *part) for p in site.notes for anchor, part in site.parts(p).items()
    ]
    assert_same_rows(queries.note_parts(spark, data_dir), expected)


def test_link_check(spark, data_dir, site):
    assert_same_rows(queries.note_link_check(spark, data_dir), site.links())


def test_transclusions(spark, data_dir, site):
    assert_same_rows(queries.note_transclusions(spark, data_dir), site.transclusions())


def test_tag_and_part_edge_cases(spark, odd_dir):
    assert get_rows_for_file(
        queries.note_inline_tags(spark, odd_dir), "index.md"
    ) == to_sorted_tuples(
        [
            ("b", 1, True, 0),
            ("a/b", 2, True, 2),
            ("z", 3, False, 1),
            ("ñ🙂", 4, False, 1),
        ]
    )
    parts = {
        a: text
        for a, _, text in get_rows_for_file(
            queries.note_parts(spark, odd_dir), "f/Guía.md"
        )
    }
    assert set(parts) == {"", "uno", "dos", "uno-1", "^p", "^i", "^lista"}
    assert (parts["^p"], parts["^i"], parts["^lista"]) == ("Texto", "- b", "- a\n- b")
    assert parts["uno"] == "# Uno\nTexto \n## Dos\n- a\n- b \n\n\n```\n# no ^no\n```"


@pytest.mark.usefixtures("as_if_large")
def test_link_and_embed_resolution_edge_cases(spark, odd_dir):
    assert get_rows_for_file(queries.note_link_check(spark, odd_dir), "index.md") == [
        ("Viejo", 1, "Viejo", "redirect", "f/Guía.md"),
        ("borrador", 1, "borrador", "draft", None),
        ("f/", 1, "f/", "listing", None),
        ("f/Guía", 1, "f/Guía", "direct", "f/Guía.md"),
        ("otra ", 1, "otra-", "dead", None),
        ("tags/a", 1, "tags/a", "listing", None),
    ]
    assert get_rows_for_file(
        queries.note_embed_resolve(spark, odd_dir), "fotos.md"
    ) == [
        ("image", "f/my%20pic.png", 2, "f/my-pic.png", "found", "f/my pic.png"),
        ("image", "gone.png", 1, "gone.png", "missing", None),
        ("image", "my pic.png", 1, "f/my-pic.png", "found", "f/my pic.png"),
        ("image", "q.png", 1, "q.png", "missing", None),
        ("image", "t.png", 1, "t.png", "found", "t.png"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_cycle_detection_skips_only_cyclic_embeds(spark, odd_dir, tmp_path):
    parsed = wiki.parse_wiki(read_table(spark, odd_dir, "wiki_files"))
    embeds_df = wiki_publish.expand_embeds(parsed, str(tmp_path)).drop(
        "target_file", "anchor"
    )
    expected_body = "# espejo\n\n![[espejo]] ![[Guía#Tres]] ![[borrador]] ![[Viejo]]"
    assert get_rows_for_file(embeds_df, "anillo 2.md") == [
        ("anillo 1", "cycle", None, None),
        ("puente", "expanded", 2, f"# puente\n\n{expected_body}"),
    ]
    bodies = dict(
        to_sorted_tuples(spark.read.parquet(str(tmp_path / wiki_publish.BODIES)))
    )
    assert (bodies["anillo 1.md"], bodies["puente.md"]) == (
        "![[anillo 2]] Texto",
        expected_body,
    )
    assert "borrador.md" not in bodies and bodies["a b.md"] == ""
    cycles_df = spark.read.parquet(str(tmp_path / wiki_publish.CYCLES)).select("target")
    assert to_sorted_tuples(cycles_df) == [("anillo 1",), ("anillo 2",), ("espejo",)]


def test_long_embed_chain_is_fully_expanded(spark, tmp_path):
    files = {f"{n}.md": f"<![[{n + 1}#^b]]> ^b" for n in range(300)} | {
        "300.md": "fin ^b"
    }
    embeds_df = wiki_publish.expand_embeds(
        wiki.parse_wiki(make_file_table(spark, files)), str(tmp_path)
    )
    root_df = embeds_df.filter("file_path = '0.md'").select("depth", "text")
    assert to_sorted_tuples(root_df) == [(300, "<" * 299 + "fin" + ">" * 299)]


def test_check_site_reports_findings_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    source_dir = write_files(
        tmp_path / "notes", read_file_contents(odd_dir, "wiki_files")
    )
    assert_same_rows(
        wiki_publish.check_site(spark, source_dir, str(tmp_path / "out")),
        [
            ("a b.md", "invalid_front_matter", "a-b"),
            ("a b.md", "slug_taken", "a-b"),
            ("a-b.md", "alias_conflict", "fotos"),
            *(("index.md", "dead_link", target) for target in ("borrador", "otra ")),
            *(("fotos.md", "broken_embed", target) for target in ("gone.png", "q.png")),
            *(
                ("puente.md", "broken_embed", target)
                for target in ("borrador", "Viejo")
            ),
            ("f/Guía.md", "broken_embed", "nada"),
            ("puente.md", "missing_part", "Guía#Tres"),
            ("anillo 1.md", "cycle", "anillo 2"),
            ("anillo 2.md", "cycle", "anillo 1"),
            ("espejo.md", "cycle", "espejo"),
            ("solo.PNG", "draft_asset", "solo.PNG"),
            ("f/sobra.tmp", "unused_asset", "f/sobra.tmp"),
        ],
    )
    valid_dir = write_files(
        tmp_path / "sound", {"_index.md": "![[a.png]] [[/]]", "a.png": ""}
    )
    assert wiki_publish.check_site(spark, valid_dir, str(tmp_path / "out")).isEmpty()
    assert spark.read.parquet(
        str(tmp_path / "out" / wiki_publish.FINDING_COUNTS)
    ).isEmpty()


def test_ignore_rule_edge_cases(spark):
    rules = {
        ".gitignore": "*.log\nout/\n\\#x.md\ndoc/**/b.md\n[!a-y].md",
        "a/.gitignore": "!*.log",
    }
    expected = {
        **dict.fromkeys(rules, ("hidden", None, None)),
        "private/LEEME": ("no_extension", None, None),
        "private/a.tmp": ("pattern", "private", None),
        "a/b.tmp/c.md": ("pattern", "**/*.{bak,tmp}", None),
        "a/archivo-2024/c.md": ("pattern", "*/archivo-20??", None),
        "b.log": ("gitignore", "*.log", ".gitignore"),
        "a/out/b.log": ("gitignore", "out/", ".gitignore"),
        "a/#x.md": ("gitignore", "\\#x.md", ".gitignore"),
        "doc/b.md": ("gitignore", "doc/**/b.md", ".gitignore"),
        "z.md": ("gitignore", "[!a-y].md", ".gitignore"),
        **dict.fromkeys(
            ["a/b.log", "a/doc/b.md", "archivo-2024/c.TMP"], ("included", None, None)
        ),
    }
    files_df = make_file_table(spark, dict.fromkeys(expected, "") | rules)
    assert_same_rows(
        ignore.evaluate_ignore_rules(files_df), [(p, *v) for p, v in expected.items()]
    )


@pytest.mark.skipif(not shutil.which("git"), reason="Git is not installed")
def test_ignore_rules_match_git(spark, data_dir, tmp_path):
    files = read_file_contents(data_dir, "wiki_files")
    results = to_sorted_tuples(
        check_ignored_files(
            list_files(spark, write_files(tmp_path, files)), patterns=[]
        )
    )
    assert sorted(row[0] for row in results) == sorted(files)
    input_paths = "".join(
        f"{row[0]}\0" for row in results if row[1] in ("gitignore", "included")
    )
    git = ["git", "-C", str(tmp_path)]
    subprocess.run([*git, "init", "--quiet"], check=True)
    command = [*git, "check-ignore", "--verbose", "--stdin", "-z"]
    fields = subprocess.run(
        command, input=input_paths, capture_output=True, text=True
    ).stdout.split("\0")
    matches = zip(fields[3::4], fields[2::4], fields[::4])
    assert_same_rows(
        [row for row in results if row[1] == "gitignore"],
        [
            (path, "gitignore", rule, file)
            for path, rule, file in matches
            if rule[0] != "!"
        ],
    )


def build_pages(files):
    slugs = plain_notes.get_site_slugs(files)
    notes = sorted(plain_notes.parse_notes(files), key=lambda note: note.path)
    pages = {note.slug: note for note in notes if not note.is_draft}
    for note in pages.values():
        internal_targets = (
            target for kind, target in note.links() if kind == "internal"
        )
        note.linked = list(
            dict.fromkeys(note.resolve(target, slugs)[2] for target in internal_targets)
        )
    return pages


def test_incremental_rebuild_matches_diff_of_full_builds(spark, data_dir):
    files = load(data_dir, "note_files")
    updated_files = plain_notes.apply_changes(files, load(data_dir, "note_changes"))
    before = build_pages(files)
    after = build_pages(updated_files)

    def build_expected_row(slug):
        old = before.get(slug)
        new = after.get(slug)
        simple_slug = plain_notes.simple(slug)
        old_backlinks, new_backlinks = (
            {s for s, n in pages.items() if simple_slug in n.linked}
            for pages in (before, after)
        )
        if not (old and new):
            outcome = "added" if new else "removed"
        elif (old.path, old.file["file_text"]) != (new.path, new.file["file_text"]):
            outcome = "edited"
        else:
            outcome = "unchanged" if old.linked == new.linked else "relinked"
        page_fields = (new.path, new.title, new.tags, new.linked) if new else [None] * 4
        return (
            slug,
            outcome,
            *page_fields,
            len(new_backlinks - old_backlinks),
            len(old_backlinks - new_backlinks),
        )

    assert_same_rows(
        note_queries.site_incremental_rebuild(spark, data_dir),
        map(build_expected_row, before | after),
    )


def test_update_retried_after_interruption_matches_full_build(spark, odd_dir, tmp_path):
    site_dir = tmp_path / "site"
    changes_df = read_table(spark, odd_dir, "note_changes")
    site_update.build_stored_site(
        inputs.note_files(spark, odd_dir), TableSet(spark, str(site_dir)), RUN_TIME
    )

    def run_update():
        return site_update.update_site(
            changes_df, TableSet(spark, str(site_dir)), RUN_TIME
        )

    with stopping(TableSet, "_record"):
        run_update()
    assert not run_update().filter("outcome = 'added'").isEmpty()

    files = {file["file_path"]: file for file in load(odd_dir, "note_files")}
    for change in sorted(
        load(odd_dir, "note_changes"), key=lambda c: (c["changed_at"], c["change_id"])
    ):
        files[change["file_path"]] = {
            "modified_at": change["changed_at"],
            "committed_at": None,
        }
    updated_files = plain_notes.apply_changes(
        load(odd_dir, "note_files"), load(odd_dir, "note_changes")
    )
    texts = {file["file_path"]: file["file_text"] for file in updated_files}
    timestamps = {
        name: [files[path][name] for path in texts]
        for name in ("modified_at", "committed_at")
    }
    timestamps = spark.createDataFrame(
        pa.table({"file_path": [*texts], **timestamps}),
        "file_path string, modified_at timestamp_ntz, committed_at timestamp_ntz",
    )
    source_dir = write_files(tmp_path / "notes", texts)
    site_build.build_site(
        spark, source_dir, str(tmp_path / "new"), RUN_TIME, timestamps
    )
    for name in (
        site_build.PAGES,
        site_build.ALIASES,
        site_build.TAG_PAGES,
        site_build.FOLDERS,
    ):
        assert_same_rows(
            *(spark.read.parquet(str(f / name)) for f in (site_dir, tmp_path / "new"))
        )

    files_before_rerun = data_files(site_dir)
    assert to_sorted_tuples(run_update().select("outcome").distinct()) == [
        ("unchanged",)
    ]
    assert data_files(site_dir) == files_before_rerun
