"""Read the cells of the first sheet of an XLSX file (ECMA-376) as text. Runs on executors."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_BYTES_PER_READ = 16 << 10

# Exceptions that decoding a corrupt workbook can raise.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class CorruptWorkbookError(Exception):
    """Raised when a file's content cannot be read as a workbook."""


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of ``parent_path`` in an XML part, releasing them once consumed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _find_date_styles(styles: Element) -> set[str]:
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        is_date[custom_format.attrib["numFmtId"]] = bool(
            _DATE_LETTERS.search(format_code)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _join_text_runs(string: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    namespace = string.tag[:-2]
    text = string.findtext(namespace + "t", "")
    for run in string.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_date_serial(serial: str, uses_1904_epoch: bool) -> str:
    """Format a date serial to the nearest second. Out-of-range values are returned unchanged."""
    days = float(serial)
    if uses_1904_epoch:
        epoch = datetime(1904, 1, 1)
    else:
        # The 1900 date system incorrectly treats 1900 as a leap year.
        epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except OverflowError:
        return serial


def _column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + int(letter, 36) - 9
    if not 0 < column_number <= MAX_COLUMNS:
        raise ValueError(f"cell {address} is outside the sheet")
    return column_number - 1


def _make_cell_reader(
    archive: zipfile.ZipFile, workbook: Element, relationships: dict[str, str]
) -> Callable[[Element], str | None]:
    """Return a function that reads cell text using the workbook's shared strings and styles."""
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    shared_strings, date_styles = [], set()
    if "sharedStrings" in relationships:
        shared_strings = list(
            map(
                _join_text_runs,
                _iter_children(archive, relationships["sharedStrings"], "{*}sst"),
            )
        )
    if "styles" in relationships:
        date_styles = _find_date_styles(
            ElementTree.fromstring(archive.read(relationships["styles"]))
        )

    def read_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v", "")
        if raw_value and cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type == "n" and cell.get("s", "0") in date_styles:
            return _format_date_serial(raw_value, uses_1904_epoch)
        if raw_value and cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        return None if cell_type == "e" else raw_value

    return read_cell


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[list[str | None]]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    relationships = _read_relationships(archive, workbook_part)
    sheet_attrs = {
        key.rpartition("}")[2]: value
        for key, value in workbook.findall(".//{*}sheet")[0].items()
    }
    read_cell = _make_cell_reader(archive, workbook, relationships)
    row_number = last_nonempty_row = 0
    for row in _iter_children(
        archive, relationships[sheet_attrs["id"]], "*/{*}sheetData"
    ):
        row_number = int(row.get("r", row_number + 1))
        if not last_nonempty_row < row_number <= MAX_ROWS:
            raise ValueError(f"row {row_number} is out of place")
        cell_values, index = {}, -1
        for cell in row:
            index = _column_index(address) if (address := cell.get("r")) else index + 1
            if (text := read_cell(cell)) != "":
                cell_values[index] = text
        if cell_values:
            yield from ([] for _ in range(last_nonempty_row + 1, row_number))
            yield [cell_values.get(index, "") for index in range(max(cell_values) + 1)]
            last_nonempty_row = row_number


def read_first_sheet(content: bytes) -> Iterator[list[str | None]]:
    """Yield rows up to the last non-empty one. Empty cells are ``""``, error cells ``None``."""
    try:
        yield from _iter_first_sheet_rows(zipfile.ZipFile(io.BytesIO(content)))
    except _CORRUPTION_ERRORS as error:
        raise CorruptWorkbookError(f"{type(error).__name__}: {error}") from error
