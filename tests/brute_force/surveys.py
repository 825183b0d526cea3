"""Pure Python reference implementations of CSV drop parsing, workbook parsing and cleaning."""

import io
import re
import unicodedata
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from sondera.functions.text import WHITE_SPACE
from sondera.schema import CANONICAL_COLUMNS, SURVEY_COLUMNS

SEPARATORS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}
NULL_TOKENS = (None, "", "NA", "N/A", "null", "None", "nan")


def trim(text):
    return text and text.strip(WHITE_SPACE)


def normalize_text(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", trim(text))
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()


def get_file_name(path):
    return path.rsplit("/", 1)[-1]


def get_file_stem(path):
    return get_file_name(path).rsplit(".", 1)[0]


def parse_date(text):
    match = re.fullmatch(
        r"([0-9./-]+)(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?", trim(text) or ""
    )
    if match and re.fullmatch(r"\d{4}-\d\d-\d\d", match[1]):
        date_parts = match[1].split("-")
    elif match and re.fullmatch(r"\d\d?(\D)\d\d?\1\d{4}", match[1]):
        date_parts = re.split(r"\D", match[1])[::-1]
    else:
        return None
    try:
        return datetime(
            *map(int, date_parts), *(int(part or 0) for part in match.groups()[1:])
        )
    except ValueError:
        return None


def parse_number(text):
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except (TypeError, ValueError):
        return None


def _split_csv(text, separator):
    records = []
    fields = []
    field = ""
    in_quotes = False
    field_started = False
    i = 0
    text += "\n"
    while i < len(text):
        c = text[i]
        if in_quotes and text[i : i + 2] == '""':
            field, i = field + c, i + 1
        elif c == '"' and (in_quotes or not field_started):
            in_quotes, field_started = not in_quotes, True
        elif in_quotes or c not in (separator, "\r", "\n"):
            field, field_started = field + c, True
        elif c == separator or field_started or fields:
            fields = [*fields, field]
            field = ""
            field_started = False
            if c != separator:
                records.append(fields)
                fields = []
        i += 1
    return [] if in_quotes else records


def _bind_record(header, record):
    cells = dict(reversed(list(zip(header, record))))
    return {
        name: None if cells.get(name) in NULL_TOKENS else cells[name]
        for name in SURVEY_COLUMNS
    }


def validate_drop(content):
    """Return a CSV file's status, separator, missing columns and rows mapped to the schema."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = ""
    for label, separator in SEPARATORS.items():
        header, *records = _split_csv(text, separator) or [[]]
        if len(header) > 1 and records and all(len(r) <= len(header) for r in records):
            missing = (
                ",".join(name for name in CANONICAL_COLUMNS if name not in header)
                or None
            )
            status = "missing_columns" if missing else "accepted"
            return (
                status,
                label,
                missing,
                [_bind_record(header, record) for record in records],
            )
    return "unreadable", None, None, None


def validate_delivery(files):
    results = {
        path: validate_drop(data)
        for path, data in files.items()
        if path.endswith(".csv")
    }
    accepted = [path for path, result in results.items() if result[0] == "accepted"]
    for path in accepted:
        if any(
            other > path and get_file_stem(other) == get_file_stem(path)
            for other in accepted
        ):
            results[path] = ("repeated_stem", *results[path][1:])
    return results


def read_drop_rows(files):
    """Return the path, row number and values of each record in the accepted drops."""
    return [
        (path, row_number, row)
        for path, (status, _, _, rows) in validate_delivery(files).items()
        if status == "accepted"
        for row_number, row in enumerate(rows, start=1)
    ]


def typed(row):
    row = {name: trim(value) or None for name, value in row.items()}
    score = (row["satisfaccion"] or "").replace(",", ".").replace(" ", "")
    return {
        **row,
        "fecha": parse_date(row["fecha"]),
        "satisfaccion": parse_number(score),
    }


def _text(element):
    runs = [
        t for t in element.getElementsByTagName("t") if t.parentNode.tagName != "rPh"
    ]
    text = "".join(node.data for run in runs for node in run.childNodes)
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def read_sheets(content):
    """Return a workbook's sheets as rows of strings, keyed by sheet name."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part = f"xl/{part.removeprefix('/xl/')}"
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = list(map(_text, find_elements("sharedStrings.xml", "si")))
    formats = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = b'date1904="1"' in archive.read("xl/workbook.xml")

    def read_cell(cell):
        raw_value = "".join(v.firstChild.data for v in cell.getElementsByTagName("v"))
        if cell_type := cell.getAttribute("t"):
            text_by_type = {"inlineStr": _text(cell), "str": raw_value, "e": "NA"}
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else text_by_type[cell_type]
            )
        if raw_value and formats[int(cell.getAttribute("s") or 0)] in ("14", "164"):
            days = float(raw_value) + 1462 * uses_1904_epoch
            return str(datetime(1899, 12, 30) + timedelta(days, 0.5))[:19]
        return raw_value

    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = {}
        for y, row in enumerate(
            find_elements(targets[sheet.getAttribute("r:id")], "row")
        ):
            for x, cell in enumerate(row.childNodes):
                address = cell.getAttribute("r")
                if read_cell(cell):
                    coords = (
                        (int(address[1:]) - 1, ord(address[0]) - 65)
                        if address
                        else (y, x)
                    )
                    cells[coords] = read_cell(cell)
        height, width = (
            max((coords[i] + 1 for coords in cells), default=0) for i in (0, 1)
        )
        grid = [[cells.get((y, x)) for x in range(width)] for y in range(height)]
        sheets[sheet.getAttribute("name")] = grid
    return sheets


def read_first_sheets(files):
    """Map each workbook in ``files`` to its first sheet, or to ``None`` if it is unreadable."""
    sheets = {}
    for path, content in files.items():
        if path.endswith(".xlsx") and not get_file_name(path).startswith("~$"):
            try:
                sheets[path] = next(iter(read_sheets(content).values())) or [[]]
            except (zipfile.BadZipFile, ExpatError):
                sheets[path] = None
    return sheets


def read_workbook_rows(files):
    """Return the path, row number and values of each data row in the readable workbooks."""
    return [
        (
            path,
            row_number,
            _bind_record([trim(cell or "").lower() for cell in sheet[0]], record),
        )
        for path, sheet in read_first_sheets(files).items()
        if sheet
        for row_number, record in enumerate(sheet[1:], start=1)
    ]


def reasons(date, score, key):
    violations = {
        "fecha_invalida": date is None,
        "satisf_fuera_rango": score is not None and score not in range(1, 11),
        "id_respuesta_vacio": not key,
    }
    return ";".join(name for name, violated in violations.items() if violated) or None
