"""Column names, table names and the schemas of the input tables."""

from collections.abc import Collection

from pyspark.sql.types import LongType, StringType, StructField, StructType

KEY = "id_respuesta"
CANONICAL_COLUMNS = (
    "fecha",
    KEY,
    "canal",
    "producto",
    "satisfaccion",
    "comentario",
    "tienda",
    "agente",
)
DIMENSIONS = ("canal", "producto", "tienda", "agente")

# The language column is optional in source files but always present in the raw layer.
SURVEY_COLUMNS = (*CANONICAL_COLUMNS, "idioma")

INGEST_TS = "_ingest_ts"
SOURCE_FILE = "_source_file"
SOURCE_PATH = "_source_path"
BATCH_ID = "_batch_id"
ROW_ORDINAL = "_row_ord"

# Composite key of a raw row. Also orders a response's versions: the highest is the current one.
VERSION_COLUMNS = (INGEST_TS, SOURCE_FILE, ROW_ORDINAL)
# Raw tables written by this package add the path, since file names can repeat across directories.
FULL_VERSION_COLUMNS = (INGEST_TS, SOURCE_FILE, SOURCE_PATH, ROW_ORDINAL)

# Header-to-value map of a source file's non-canonical columns.
EXTRAS = "_extras"
QUARANTINE_REASON = "_quarantine_reason"

RAW_TABLE = "raw_encuestas"
CLEAN_TABLE = "clean_encuestas"
QUARANTINE_TABLE = "quarantine_encuestas"
HISTORY_TABLE = "response_history"

RAW_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (*SURVEY_COLUMNS, SOURCE_FILE, INGEST_TS, BATCH_ID)
    ]
    + [StructField(ROW_ORDINAL, LongType())]
)

# An archived directory of CSV drops or Excel workbooks, with one row per file.
ARCHIVE_SCHEMA = "file_path string, file_bytes binary, modified_at timestamp_ntz"

NOTE_FILES_SCHEMA = (
    "file_path string, file_text string, "
    "created_at timestamp_ntz, modified_at timestamp_ntz, committed_at timestamp_ntz"
)
CHANGES_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, change_kind string, "
    "file_path string, file_text string"
)
PAGES_SCHEMA = (
    "slug string, file_path string, title string, links array<string>, tags array<string>, "
    "page_text string, modified_at timestamp_ntz, description string"
)
SEARCHES_SCHEMA = "search_id bigint, search_text string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    RAW_TABLE: RAW_SCHEMA,
    "csv_drops": ARCHIVE_SCHEMA,
    "xlsx_batches": ARCHIVE_SCHEMA,
    "note_files": NOTE_FILES_SCHEMA,
    "wiki_files": NOTE_FILES_SCHEMA,
    "note_changes": CHANGES_SCHEMA,
    "site_pages": PAGES_SCHEMA,
    "saved_searches": SEARCHES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def get_version_columns(columns: Collection[str]) -> list[str]:
    """Return the subset of ``columns`` that identifies a raw row, in version sort order."""
    return [name for name in FULL_VERSION_COLUMNS if name in columns]


def get_file_key_columns(columns: Collection[str]) -> list[str]:
    """Return the subset of ``columns`` that identifies a load and source file."""
    return [name for name in get_version_columns(columns) if name != ROW_ORDINAL]
