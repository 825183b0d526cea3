"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from sondera.functions.scores import NO_ANSWER_PHRASES
from sondera.functions.text import WHITE_SPACE
from sondera.schema import DIMENSIONS, SURVEY_COLUMNS

NEWEST_FIRST = "_ingest_ts DESC, _source_file DESC, _row_ord DESC"
OLDEST_FIRST = "_ingest_ts, _source_file, _row_ord"
NO_ANSWER_PHRASES_SQL = str(NO_ANSWER_PHRASES)

_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d\d?[-/.]\d\d?[-/.]\d{4})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
_DATE_FORMATS = [
    date_format + time_format
    for date_format in ("%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y", "%Y-%m-%d")
    for time_format in ("", " %H:%M", " %H:%M:%S")
]


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text``."""
    return f"trim({text}, '{WHITE_SPACE}')"


def normalize_text(text: str) -> str:
    """Return SQL that trims ``text``, strips its accents and lowercases it."""
    return f"lower(strip_accents({trim(text)}))"


def words(text: str) -> str:
    """Return SQL that tokenizes ``text`` on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def date(text: str) -> str:
    """Return SQL that parses already trimmed ``text`` as a timestamp (NULL if invalid)."""
    parsed = f"try_strptime(replace({text}, 'T', ' '), {_DATE_FORMATS})"
    is_date = f"regexp_full_match({text}, '{_DATE_PATTERN}') AND year({parsed}) > 0"
    return f"CASE WHEN {is_date} THEN {parsed} END"


def number(text: str) -> str:
    """Return SQL that parses already trimmed ``text`` as a double (NULL if invalid)."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def round_half_even(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` to ``decimals`` places, with ties to even."""
    return f"round_even(({value}) * {10**decimals}, 0) / {10**decimals}"


# Defines the CTEs `trimmed` and `validated` (all raw rows), `versions` (exact duplicates removed),
# `kept` (the latest version of each response), `clean` and `quarantine`.
LAYER_CTES = f"""
trimmed AS (
    SELECT * REPLACE ({", ".join(f"{trim(name)} AS {name}" for name in SURVEY_COLUMNS)})
    FROM raw_encuestas),
validated AS (
    SELECT *, {date("fecha")} AS moment, {number("satisfaccion")} AS number,
        nullif(concat_ws(';',
            CASE WHEN moment IS NULL THEN 'fecha_invalida' END,
            CASE WHEN number NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'satisf_fuera_rango' END,
            CASE WHEN coalesce(id_respuesta, '') = '' THEN 'id_respuesta_vacio' END), '') AS reason
    FROM trimmed),
versions AS (SELECT DISTINCT * FROM validated),
kept AS (
    SELECT * FROM validated
    QUALIFY row_number() OVER (PARTITION BY id_respuesta ORDER BY {NEWEST_FIRST}) = 1),
clean AS (
    SELECT * EXCLUDE (moment, number, reason, _row_ord) REPLACE (
        moment AS fecha, try_cast(number AS BIGINT) AS satisfaccion,
        {", ".join(f"{normalize_text(name)} AS {name}" for name in DIMENSIONS)})
    FROM kept WHERE reason IS NULL),
quarantine AS (SELECT * FROM kept WHERE reason IS NOT NULL)
"""

# Defines the CTEs `nodes` (pages with their simplified slugs), `links` and `edges`.
GRAPH_CTES = """
nodes AS (SELECT *, regexp_replace(slug, '(^|/)index$', '/') AS node FROM site_pages),
links AS (
    SELECT DISTINCT node AS source, target FROM nodes, unnest(links) AS l(target)
    WHERE target IN (SELECT node FROM nodes)),
edges AS (
    SELECT *, 'link' AS kind FROM links
    UNION SELECT node, 'tags/' || tag, 'tag' FROM nodes, unnest(tags) AS t(tag)
    WHERE tag IS NOT NULL)
"""
