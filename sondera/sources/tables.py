"""Read Parquet tables stored as ``<name>.parquet`` in a common folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sondera.schema import RAW_SCHEMA, RAW_TABLE, SOURCE_PATH, TABLE_SCHEMAS


def infer_raw_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the declared raw schema followed by any stored extra and source path columns."""
    try:
        stored_schema = spark.read.parquet(
            f"{folder}/{RAW_TABLE}.parquet", mergeSchema=True
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored_schema = [StructField(SOURCE_PATH, StringType())]
    undeclared_fields = (
        field for field in stored_schema if field.name not in RAW_SCHEMA.names
    )
    extra_fields = [
        f
        for f in undeclared_fields
        if f.name == SOURCE_PATH or not f.name.startswith("_")
    ]
    return StructType([*RAW_SCHEMA, *extra_fields])


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, from a single file or a folder of files."""
    schema = (
        infer_raw_schema(spark, folder)
        if table_name == RAW_TABLE
        else TABLE_SCHEMAS[table_name]
    )
    return spark.read.schema(schema).parquet(f"{folder}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    schema: StructType | str,
    max_bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Stream a table's files as they arrive, limiting the bytes read per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # A literal streaming source path must be a folder, but a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")
