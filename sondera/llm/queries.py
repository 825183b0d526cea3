"""Table-level queries that run each operator with production settings.

Each query takes a SparkSession and a directory containing ``documents.parquet`` or
``pages.parquet``. Where the result can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB
reference query that the tests compare against.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from sondera.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    near_dedup,
    packing,
    page_archive,
    pii,
    quality,
    token_counts,
    warc,
)
from sondera.llm.corpus import DOCUMENTS_SCHEMA, PAGES_SCHEMA
from sondera.llm.odd_sketch import JaccardSimilarity
from sondera.runtime import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

# Spark config key for the pseudonymisation secret. If unset, anyone can reverse the pseudonyms.
SECRET_CONFIG_KEY = "spark.sondera.pseudonyms.secret"
_INSECURE_DEFAULT_SECRET = "sondera"

_log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymisation secret, or warn and return the insecure default."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    _log.warning(
        "%s is not set, so anyone can restore these pseudonyms.", SECRET_CONFIG_KEY
    )
    return _INSECURE_DEFAULT_SECRET


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum replacing its token IDs."""
    tokenizer = bpe.Tokenizer(docs.sparkSession, WORD_TOKENIZER)
    pieces = packing.encode_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with Jaccard similarity >= 0.8 on 4-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), JaccardSimilarity(shingle_words=4)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i : i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    round_trip_col = bpe.Tokenizer(spark, WORD_TOKENIZER).round_trip("text")
    round_trip_df = read_documents(spark, data_dir).select(
        "doc_id", round_trip_col.alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        (length("coded.ids") / bpe.PACKED_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each sentence contributes to its document."""
    return token_counts.count_by_section(
        read_documents(spark, data_dir), BYTE_TOKENIZER
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the page index."""
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    records = page_archive.page_records(pages, "sondera", datetime.now(UTC))
    segments = warc.write_archives(
        warc.to_chunks(records), new_scratch_dir(spark, "archives")
    )
    return page_archive.page_index(warc.read_archives(segments))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~is_holdout))
    )
    return predictions.select("doc_id", is_holdout, "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, probability of being high quality and ``kept`` flag."""
    scored_df = quality.score_quality(read_documents(spark, data_dir))
    leading_cols = ["doc_id", *quality.SIGNALS[:5], "base_failed", "kept"]
    return scored_df.select(*leading_cols, *scored_df.drop(*leading_cols).columns)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymised_df = pii.pseudonymise(docs, pseudonym_secret(spark))
    return pseudonymised_df.withColumn("n_replaced", size("findings").cast("bigint"))


def documents_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that are duplicated from earlier documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated_df = line_dedup.remove_duplicate_lines(docs)
    return deduplicated_df.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    return packing_plan(read_documents(spark, data_dir))
