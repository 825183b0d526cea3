"""Convert web pages to WARC records with deduplicated payloads.

Among pages that share a payload, the one with the largest ``page_id`` becomes a response record
and the others become revisit records. Null HTML becomes an empty payload, payloads of any size are
chunked, and a null URL becomes ``about:blank``. Duplicate rows are each archived with the same
record type. Null ids rank lowest. Other columns are ignored, and empty input produces no archives.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    translate,
    unhex,
    when,
)

from sondera.functions.columns import or_empty
from sondera.operators.layout import compute_once
from sondera.operators.skew import salted_join
from sondera.runtime import materialize_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32 alphabets used by Spark and by RFC 4648, respectively.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
# Percent-encodings for the URI characters that would break a header line.
_URI_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)
    )
    return translate(concat(*groups), *_BASE32_DIGITS)


def _record_id(page_id_col: str, collection: str) -> Column:
    return format_string("<urn:%s:page:%d>", lit(collection), col(page_id_col))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page that stores the payload, for duplicated payloads.

    Payloads are keyed by SHA-256 because SHA-1 collisions can be crafted.
    """
    hashed_pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    keys = materialize_table(
        hashed_pages.select("page_id", "content", length("payload").alias("size"))
    )
    groups = keys.filter(col("size") >= min_revisit_bytes).groupBy("content")
    originals = groups.agg(
        F.max("page_id").alias("original"), count("*").alias("n_pages")
    )
    duplicates = materialize_table(originals.filter(col("n_pages") > 1).drop("n_pages"))
    return salted_join(
        hashed_pages, duplicates, ["content"], ["page_id"], "left", skewed_like=keys
    )


def page_records(
    pages: DataFrame, collection: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a record for ``warc.to_chunks`` from each row of ``page_id``, ``url`` and ``html``.

    ``collection`` namespaces the record ids so they are unique across tables, and ``captured_at``
    must be in UTC. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    """
    pages = pages.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    pages = compute_once(
        _with_originals(pages, min_revisit_bytes), sha1=F.sha1("payload")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    uri = coalesce("url", lit("about:blank"))
    for character, escape in _URI_ESCAPES.items():
        uri = replace(uri, lit(character), lit(escape))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", collection)),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return pages.select(
        _record_id("page_id", collection).alias("record_id"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def page_index(chunks: DataFrame) -> DataFrame:
    """Extract per-page metadata from the chunks of a page archive, without a shuffle.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` (the original page of a revisit) and ``url``. The query fails
    if a payload does not match the digest in its header.
    """

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, r":page:(-?\d+)>$", 1).try_cast("bigint")

    digest_error = raise_error(
        concat(lit("Wrong payload digest in "), col("record_id"))
    )
    is_first_chunk = when(~col("digest_matches"), digest_error).otherwise(
        col("chunk_no") == 0
    )
    headers = col("headers")
    http_head = col("http_head").cast("string")
    content_length = regexp_extract(http_head, r"Content-Length: (\d+)", 1)
    return chunks.filter(is_first_chunk).select(
        parse_page_id(col("record_id")).alias("page_id"),
        content_length.try_cast("bigint").alias("payload_bytes"),
        substring_index(headers["WARC-Payload-Digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["WARC-Type"].alias("record_type"),
        parse_page_id(headers["WARC-Refers-To"]).alias("refers_to"),
        headers["WARC-Target-URI"].alias("url"),
    )
