"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sondera.functions.columns import column
from sondera.llm import line_dedup, near_dedup, pii, quality, queries
from sondera.llm.corpus import WORD, unique_column_name
from sondera.runtime import materialize_table, release, temporary_tables


def _restore_document_schema(
    edited_df: DataFrame, docs: DataFrame, report_col: str
) -> DataFrame:
    """Select the columns of ``docs``, recomputing ``n_chars`` where ``report_col`` is non-empty."""
    if "n_chars" in docs.columns:
        n_chars = when(size(report_col) > 0, length("text")).otherwise(col("n_chars"))
        edited_df = edited_df.withColumn("n_chars", n_chars)
    return edited_df.select(*map(column, docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    return quality.filter_by_quality(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks duplicated from earlier documents; drop documents that lose all their words."""
    report_col = unique_column_name(docs, "removed_lines")
    deduped_df = line_dedup.remove_duplicate_lines(docs, report=report_col)
    filtered_df = deduped_df.filter((size(report_col) == 0) | col("text").rlike(WORD))
    return _restore_document_schema(filtered_df, docs, report_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return near_dedup.remove_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms without dropping any documents."""
    report_col = unique_column_name(docs, "findings")
    pseudonymised_df = pii.pseudonymise(
        docs, queries.pseudonym_secret(spark), report=report_col
    )
    return _restore_document_schema(pseudonymised_df, docs, report_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Once a result is materialized, the stage's temporary tables and the previous result are deleted,
    so at most two versions of the corpus are stored at a time. The input is never modified.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables() as keep:
            result_df = keep(materialize_table(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result_df
    return docs
