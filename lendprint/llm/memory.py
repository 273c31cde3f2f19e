"""Per-worker Python memory budget, derived from the Spark session config."""

from pyspark.sql import SparkSession


def get_worker_memory_bytes(spark: SparkSession) -> int:
    """A task's share of ``spark.executor.pyspark.memory`` or, where that is not set, ``spark.python.worker.memory``."""
    parse_megabytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsMb
    bytes_per_executor = (
        parse_megabytes(spark.conf.get("spark.executor.pyspark.memory", "0")) << 20
    )
    bytes_per_core = bytes_per_executor // int(
        spark.conf.get("spark.executor.cores", "1")
    )
    return (
        bytes_per_core
        or parse_megabytes(spark.conf.get("spark.python.worker.memory", "512m")) << 20
    )
