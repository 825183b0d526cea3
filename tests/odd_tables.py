"""Small input tables covering edge cases. All data, including the corrupt data, is synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from sondera.schema import CANONICAL_COLUMNS
from tests.support import HEADER, RAW_ARROW_SCHEMA, make_text_row, workbook

NBSP = "\xa0"
EM_SPACE = "\N{EM SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{BOM}"
TEXT = pa.string()
TIME = pa.timestamp("us")
TEXTS = pa.list_(pa.string())

EDGE_CASE_DATES = [
    *(
        "2025-03-30 02:30",
        "26.10.2025T02:30:00",
        "29/2/2024",
        "1-1-1850",
        "9999-12-31 23:59:59",
    ),
    *(
        "29/2/2025",
        "2025-3-1",
        "1/2-2025",
        "2025-01-01 24:00",
        "0000-01-01",
        "12/25/2024",
    ),
    *(
        "5/3/24",
        "31/2/24",
        "45500",
        "4550",
        "2025-03",
        "today",
        "",
        " ",
        None,
        f"{NBSP}3/4/2025\t",
    ),
]
EDGE_CASE_SCORES = [
    *("07", "7.0", "+7", "1e1", "7.", ".5", "7,0", "7,5", "1 0"),
    *("7d", "NaN", "inf", "0", "11", "-1"),
    *(
        "NS/NC",
        " No Sé/No Contesta",
        "ocho",
        "",
        NBSP,
        None,
        "250000000",
        f"{EM_SPACE}3",
    ),
]
SHOPS = [
    "Málaga",
    f"MA{ACUTE}LAGA ",
    "malaga",
    "A  Coruña",
    "Großø",
    "Αθήνα",
    "",
    " ",
    None,
]


def _make_raw_table(rng):
    ingest_times = [
        "2025-02-01T00:00:00",
        "2025-03-30T02:30:00",
        "2025-04-02T09:00:00",
        "sin fecha",
    ]
    rows = []
    for i in range(900):
        batch_id = rng.choice(["lote a", "lote/b", "lote_ñ", "único"][: 3 + (i == 7)])
        date_str = f"{rng.randint(1, 28)}/{rng.choice([1, 2, 3, 3])}/{rng.choice([2024, 2025])}"
        key = f"R{rng.randint(1, 600)}"
        row = {
            "fecha": rng.choice(
                [date_str, date_str, "2025-03-03", rng.choice(EDGE_CASE_DATES)]
            ),
            "id_respuesta": rng.choice(
                [key] * 9 + [f" {key}", key.lower(), "X", None, NBSP]
            ),
            "canal": rng.choice(["Web", "WEB ", "Teléfono", "", None]),
            "producto": rng.choice(
                ["Sofá", "sofa", "Mesa", "Silla", "Cama", " ", None]
            ),
            "satisfaccion": rng.choice(
                [str(rng.randint(1, 10))] * 50 + EDGE_CASE_SCORES
            ),
            "comentario": rng.choice(
                [
                    None,
                    "",
                    "¡Muy MAL envío!",
                    "envío rápido, 10/10 🙂",
                    "a<b>&\r\n\x01_x0041_",
                ]
            ),
            "tienda": rng.choice(SHOPS),
            "agente": rng.choice(["Íñigo", "inigo", "Eva", "Ana", "", None]),
            "idioma": rng.choice([None, None, " ES"]),
            "_source_file": f"{batch_id}.xlsx",
            "_ingest_ts": rng.choice(ingest_times),
            "_batch_id": batch_id,
            "_row_ord": rng.choice([i, i, -i - 1, 2**40 + i]),
        }
        rows += [row] * rng.choice([1] * 9 + [3])
        if i % 40 == 0:
            rows.append({**row, "id_respuesta": f"otra{i}", "_row_ord": 10_000 + i})
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, RAW_ARROW_SCHEMA)


def _make_table(columns, rows):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _make_archive_table(files):
    columns = {"file_path": TEXT, "file_bytes": pa.binary(), "modified_at": TIME}
    return _make_table(
        columns,
        [(path, content, datetime(2026, 1, 1)) for path, content in files.items()],
    )


def _make_csv_drops():
    valid_csv = f"{HEADER}\n03/11/2025;007;Web;Sofá;7,0;bien;Málaga;Eva\n"
    return {
        **{
            f"sep{i}.csv": valid_csv.replace("7,0", "8").replace(";", sep)
            for i, sep in enumerate(",\t|")
        },
        "a b+c 100%.v2.csv": valid_csv,
        "_oculto/_lote.csv": f"{HEADER}\n2025-11-03;R1;;;99\n\n2025-11-03;R2;;;1 0\n;;;;\n",
        "citas.csv": f"{BOM}{HEADER}\r\n\r\n"
        '1/1/1850;"R3";"a;b";\\;"NA";"di ""sí""\r\ny\x02"; NA ;5"\r\n',
        "extras.csv": f"Idioma;{HEADER};canal;idioma;a.`b;_row_ord;\n"
        "X;2/2/2025;R4;1;;7.5;;;;2;eu;3;4;5",
        "grande.csv": HEADER
        + "".join(f"\n9/9/2025;R{n % 700};;;{n % 12}" for n in range(1300)),
        "a/mismo.csv": valid_csv,
        "b/mismo.csv": valid_csv.replace("007", "008"),
        "c/mismo.csv": "roto",
        "vacío.csv": "",
        "cabecera.csv": f"{HEADER}\n\n",
        "largo.csv": valid_csv + ";" * 8,
        "cortado.csv": valid_csv + '1/1/2025;"R9',
        "latin.csv": valid_csv.encode("latin-1"),
        "mayúsculas.csv": valid_csv.replace("fecha", "Fecha").replace(
            "agente", "agente "
        ),
        "otro.CSV": valid_csv,
    }


def _make_workbooks():
    header = make_text_row(
        1, " Fecha", "ID_respuesta", "satisfaccion", None, "fecha", "Campaña", "idioma"
    )
    cells = (
        '<row r="2"><c r="A2" s="2"><v>45000.999999</v></c><c r="B2" t="s"><v>0</v></c>'
        '<c r="C2" s="3"><v>7.50</v></c><c r="G2" t="e"><v>#N/A</v></c></row>'
        '<row r="4"><c r="A4" s="1"><v>45001</v></c><c r="B4"><v>12</v></c>'
        '<c r="C4" t="str"><f>4+4</f><v>8</v></c><c r="G4" t="s"><v>1</v></c></row>'
        '<row r="9"><c r="A9" s="1"/></row>'
    )
    shared_strings = [
        "<r><t> R</t></r><r><rPr><b/></rPr><t>5</t></r><rPh><t>x</t></rPh>",
        "<t>N/A</t>",
    ]
    valid_xlsx = workbook(
        make_text_row(1, *CANONICAL_COLUMNS)
        + make_text_row(2, "1/2/2025", "007", None, None, "NS/NC")
    )
    return {
        "lote.xlsx": workbook(header + cells, shared_strings),
        "otra/lote.xlsx": workbook(
            header + cells, shared_strings, counts_from_1904=True
        ),
        "_al revés.xlsx": workbook(
            make_text_row(1, *reversed(CANONICAL_COLUMNS)) + make_text_row(3, "Eva")
        ),
        "mismo.xlsx": valid_xlsx,
        "z/mismo.xlsx": valid_xlsx,
        "sin filas.xlsx": workbook(""),
        "cortado.xlsx": valid_xlsx[:-40],
        "mal cerrado.xlsx": workbook(header + cells + "<row>", shared_strings),
        "vacío.xlsx": b"",
        "~$lote.xlsx": b"lock",
    }


_NOTES = {
    "index.md": "---\ntitle: Inicio\naliases: [./casa, ../fuera]\n---\n"
    "[[único]] [[a/]] [x](/) [[index]]",
    "a/_index.md": "---\nalias: ./hermana, A & B\npermalink: ../p/1\n"
    "date: 2025-01-02\n---\n[u](../)",
    "a/index.md": "---\ntags: x/y/z , x, x\npublish: 'true'\n---\n[[./b/Nota 1|aquí]] [[doble]]",
    "a/b/Nota 1.md": f"{BOM}\r\n---\r\ntitle: 2025\r\ntag:\r\n  - I&D\r\n  - 7\r\n  - true\r\n"
    "lastmod: 2025-03-30T02:30:00-01:30\r\n---\r\n"
    "## Uno ##\r\n### **Uno**\r\n## uno-1\r\n## Uno\r\n",
    "a/b/Nota-1.md": "---\ndraft: true\npublish: true\naliases: index\n---\n[[único]]",
    "a/b/único.md": "[v](../../../../doble.md#s) [w](%C3%BAnico) "
    "[y](a%2Fb/Nota%201.md) [z](50%+%FF%C3)\n"
    '<a href="/a/b/">h</a> [[#aquí]] [m](mailto:a@b.test) '
    "![i](foto.png) ![[foto.png]] [[foto.png]]\n"
    "`[[código]]` [`c` d](dentro) [e]() [f](con espacio) [[]] [[único#a|b]] [[a/index]]\n"
    "```\n# no\n[[cercado]]\n```\n# ¿Qué `tal`?\n#### hondo\n#sin\n# Año_1\n```py\n[[abierto]]",
    "a/doble.md": "---\ntitle: ''\ndraft: yes\nficha:\n  draft: true\n"
    "updated: pronto\nalias: index\n---",
    "doble.md": "---\ntitle: [sin cerrar\n---\n# a\n# a",
    "lista.md": "---\n- a\n---\ntexto",
    "repetida.md": "---\ntitle: a\ntitle: b\n---",
    "sin fin.md": "---\ntitle: nunca\n# a\n## b",
    "sin índice.md": "---\nenableToc: false\ntags: null\ntag: [b]\ncreated: ''\ndescription: ''\n"
    "date: 2025-02-30\n---\n# a\n# b",
    "con índice.md": "---\nenableToc: 'false'\npublished: 2024-05-06 07:08Z\n---\n# a\n# b",
    "¿qué? 100% #1.md": "---\n# nada\n---\n",
    "vacía.md": "",
    "a/foto.png": "",
    "a/pagina.html": "",
    "a/OTRA.MD": "",
    "LICENSE": "",
    ".oculta/a.md": "x",
    "private/a.md": "x",
    "a/private/visible.md": "---\n---\nx",
}


_WIKI = {
    "index.md": "---\ntags: [b, a/b]\n---\n#a/b. #z **#a/b** #ñ🙂 # no x#no (#no) #2025 `c`#no\n"
    "[[otra #no]] <i #no> %%\n#no [[oculto]]%% [[Viejo]] [[f/]] [[tags/a]] [[borrador]] [[f/Guía]]",
    "f/Guía.md": "---\ntitle: La guía\naliases: [Viejo]\n---\n# Uno\r\nTexto ^p\n## Dos\n- a\n- b ^i\n\n"
    "^lista\n```\n# no ^no\n```\n# Uno\n![[#Dos]] `![[#Dos]]` ![[nada]]\n\notro ^p",
    "anillo 1.md": "![[anillo 2]] ![[Guía#^p]]",
    "anillo 2.md": "![[anillo 1]] ![[puente]]",
    "puente.md": "![[espejo|ver]] ![[Guía#Tres]] ![[borrador]] ![[Viejo]]",
    "espejo.md": "![[espejo]]",
    "fotos.md": "![a](gone.png \"title\") ![b](<my pic.png>) <img src='q.png'> ![d][r] ![R] ![sin]\n"
    "| ![[t.png\\|100]] | ![](https://s.test/f.png) `![[no.png]]`\n[r]: f/my%20pic.png",
    "borrador.md": "---\ndraft: true\n---\n![[ solo.PNG ]] [[muerto]]",
    "a b.md": "---\n[\n---",
    "a-b.md": "---\nalias: fotos\n---",
    **dict.fromkeys(["f/my pic.png", "t.png", "solo.PNG", "f/sobra.tmp", "LEEME"], ""),
    ".gitignore": "# nada\r\n*.PNG \n/t.png\n[e-f]spejo.??\n",
    "f/.gitignore": "*\n!*.md",
}


def _make_note_changes():
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]
    tagged_note = "---\ntitle: Nueva\ntags: [x/y, X]\n---"
    return [
        (1, days[2], "delete", "a/index.md", None),
        (2, days[0], "change", "a/index.md", tagged_note),
        (3, days[0], "add", "nueva.md", tagged_note),
        (3, days[0], "add", "nueva.md", tagged_note),
        (4, days[0], "add", "fugaz.md", tagged_note),
        (5, days[0], "delete", "fugaz.md", None),
        (6, days[1], "DELETE", "sin índice.md", None),
        (7, days[0], "delete", "doble.md", None),
        (8, days[1], "add", "doble.md", tagged_note),
        (9, days[1], "add", "private/b.md", tagged_note),
        (10, days[1], "change", "a/b/Nota-1.md", tagged_note),
    ]


def _make_pages(rng):
    slugs = [
        "index",
        "a",
        "a/index",
        "a/b/c/index",
        "a/b/d",
        "e/f/g/h",
        "tags/x",
        "tags/y/z",
    ]
    slugs += ["a-b", *(f"p/{i}" for i in range(30))]
    link_targets = [
        "/",
        "/",
        "a/",
        "a/b/",
        "a/b/c/",
        "a/index",
        "tags/X",
        "tags/q",
        "e",
        None,
        *slugs,
    ]
    vocabulary = "Dato datos (dato) i&d año. a+b http://s.test/p?q=1 <b> 🙂.".split()
    pages = [
        (
            slug,
            rng.choice(["Guía", "guía", "Datos del año", "Zeta", "árbol", ""]),
            rng.choices(link_targets, k=rng.randint(0, 6)),
            rng.choices(
                ["x", "X", "y/z", "y/z/w", "dos palabras", None], k=rng.randint(0, 3)
            ),
            rng.choice([" ", NBSP, "\n\n"]).join(
                rng.choices(
                    vocabulary + ["y"] * 20, k=rng.choice([0, 1, 30, 31, 32, 90, 200])
                )
            ),
            rng.choice([None, datetime(2025, 3, 30, 2, 30), datetime(2024, 1, 1)]),
            rng.choice([None, None, "", "Ver https://s.test/a?b & <más>"]),
        )
        for slug in slugs
    ]
    texts = [
        ". Nada",
        " ",
        "Uno. . Dos",
        "🙂" * 301,
        "a" * 148 + ". b. c",
        "Fin... ",
        "x" * 299,
    ]
    pages += [
        (f"c/{n}", "Cadena", [f"c/{n + 1}"], [], texts[n % 7], None, None)
        for n in range(14)
    ]
    pages += [("c/index", "C", ["c/0"], [], "", None, None)]
    pages += [("sola", "S", ["sola"], [], "", None, None)]
    return [(page[0], f"{page[0]}.md", *page[1:]) for page in pages]


def tables():
    """Return all input tables, keyed by name."""
    rng = random.Random(7)
    searches = [
        None,
        "",
        " ",
        "#",
        "# ",
        "d",
        "DATO dat",
        "(d",
        "a+ año",
        " #x",
        "zzz",
        "i&d\ty",
    ]
    searches += [
        "#x",
        "#Y/ ",
        "#dos\tpal",
        "#x dato",
        "#X  guí",
        "# y/z d",
        "#y d",
        "d",
    ]
    times = [datetime(2024, 1, 1), datetime(2025, 3, 30, 2, 30), None]
    timestamp_fields = {"created_at": TIME, "modified_at": TIME, "committed_at": TIME}
    change_fields = {"change_id": pa.int64(), "changed_at": TIME, "change_kind": TEXT}
    page_fields = {
        "slug": TEXT,
        "file_path": TEXT,
        "title": TEXT,
        "links": TEXTS,
        "tags": TEXTS,
    }
    texts = [
        None,
        "",
        f" {NBSP}",
        f"a{EM_SPACE}- b\n",
        "palabra " * 200,
        "palabra " * 201,
    ]
    return {
        "raw_encuestas": _make_raw_table(rng),
        "csv_drops": _make_archive_table(_make_csv_drops()),
        "xlsx_batches": _make_archive_table(_make_workbooks()),
        "note_files": _make_table(
            {"file_path": TEXT, "file_text": TEXT, **timestamp_fields},
            [
                (*note, rng.choice(times), times[0], rng.choice(times))
                for note in _NOTES.items()
            ],
        ),
        "wiki_files": _make_table(
            {"file_path": TEXT, "file_text": TEXT, **timestamp_fields},
            [(*file, None, times[0], None) for file in _WIKI.items()],
        ),
        "note_changes": _make_table(
            {**change_fields, "file_path": TEXT, "file_text": TEXT},
            _make_note_changes(),
        ),
        "site_pages": _make_table(
            {
                **page_fields,
                "page_text": TEXT,
                "modified_at": TIME,
                "description": TEXT,
            },
            _make_pages(rng),
        ),
        "saved_searches": _make_table(
            {"search_id": pa.int64(), "search_text": TEXT}, enumerate(searches)
        ),
        "documents": _make_table(
            {"doc_id": pa.int64(), "text": TEXT}, enumerate(texts)
        ),
    }


def write(folder, empty=False):
    """Write the tables as Parquet (schema only if ``empty``) and return ``folder`` as a string."""
    for name, table in tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
