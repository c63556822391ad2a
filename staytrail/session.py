"""SparkSession builders tuned for these jobs. Results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat the same query plans. These two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session; the master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName("staytrail")
        .config(map={**_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session, with partitions sized so that small inputs still use every core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
