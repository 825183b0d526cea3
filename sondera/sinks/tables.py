"""Full-refresh sinks for Parquet folders and catalog tables."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from sondera import filesystem
from sondera.operators.conform import cast_to_string


def _cast_void_columns(rows: DataFrame) -> DataFrame:
    """Cast void (``NullType``) columns to string, since Parquet does not support them."""
    return cast_to_string(
        rows, [name for name, dtype in rows.dtypes if dtype == "void"]
    )


def replace_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet folder and return a DataFrame that reads the written files."""
    rows = _cast_void_columns(rows)
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class Warehouse:
    """An output folder of ``<name>.parquet`` tables, which are also registered in the catalog.

    Each table is stored once and serves both SQL users and tools that read Parquet. The database
    name defaults to the folder name, so the tables written to ``/data/encuestas``
    can be queried as ``encuestas.clean_encuestas`` and so on.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.database = database or re.sub(
            r"(?a)\W", "_", posixpath.basename(self.folder)
        )
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}",
            name=f"`{self.database}`",
            folder=self.folder,
        )

    def location(self, name: str) -> str:
        """Return the full path of the file or subfolder ``name``."""
        return f"{self.folder}/{name}"

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return a DataFrame that reads the new files."""
        rows = _cast_void_columns(rows)
        location = self.location(f"{name}.parquet")
        writer = rows.write.mode("overwrite").format("parquet").option("path", location)
        writer.saveAsTable(f"`{self.database}`.{name}")
        return self.spark.read.schema(rows.schema).parquet(location)
