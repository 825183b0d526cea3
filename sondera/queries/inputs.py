"""Input table readers for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sondera.schema import RAW_TABLE
from sondera.sources.tables import read_table
from sondera.surveys.cleaning import validate_latest_responses, build_clean_layer

# Jobs take the run timestamp as an argument; queries read it from this config key. The default is
# fixed so that results are reproducible.
RUN_TIME_CONF = "spark.sondera.runTime"
RUN_TIME = datetime(2026, 4, 1)


def run_time(spark: SparkSession) -> datetime:
    """Return the run timestamp, used for new loads and as the fallback for unknown dates."""
    return datetime.fromisoformat(spark.conf.get(RUN_TIME_CONF, RUN_TIME.isoformat()))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw survey table, including any extra columns."""
    return read_table(spark, data_dir, RAW_TABLE)


def validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each response with its validation results."""
    return validate_latest_responses(raw(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer from the raw survey table."""
    return build_clean_layer(raw(spark, data_dir))


def note_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files of a documentation site."""
    return read_table(spark, data_dir, "note_files")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed pages of a documentation site."""
    return read_table(spark, data_dir, "site_pages")
