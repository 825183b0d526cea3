"""SparkSession builders with tuned defaults. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches run the same stages repeatedly. These three settings let
    # them reuse compiled classes from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master and resource configuration to ``spark-submit``."""
    builder = SparkSession.builder.appName("sondera")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_spark_session({**local_settings, **(settings or {})})
