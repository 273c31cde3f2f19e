"""SparkSession setup and the size thresholds at which operators split a skewed key across tasks."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold that session config can override. Limits select an execution strategy; they never drop rows."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per key that a single task may sort or buffer.
MAX_GROUP_ROWS = Limit("spark.lendprint.maxGroupRows", 250_000)
# Maximum points per key for computing distances in a single task.
MAX_DIRECT_POINTS = Limit("spark.lendprint.maxDirectPoints", 8_192)
# Maximum users per device for direct pairwise matching.
MAX_DEVICE_FANOUT = Limit("spark.lendprint.maxDeviceFanout", 64)
# Maximum number of heavy keys inlined into a query plan as a filter.
MAX_LISTED_KEYS = Limit("spark.lendprint.maxListedKeys", 2_000)
# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = Limit("spark.lendprint.maxBroadcastRows", 200_000)
# Maximum number of keys whose pages a stored table lookup probes in one step.
MAX_PROBED_KEYS = Limit("spark.lendprint.maxProbedKeys", 10_000)
# Maximum bucket size in bytes for a stored table. Buckets split earlier in all but the largest tables.
MAX_BUCKET_BYTES = Limit("spark.lendprint.maxBucketBytes", 1 << 30)
# Maximum state store partitions per core for a running total. Applied when the stream first starts.
MAX_STATE_STORES_PER_CORE = Limit("spark.lendprint.maxStateStoresPerCore", 2)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# When all rows fit in one task, the overhead of AQE, broadcasts and codegen would exceed the actual work.
_LOOKUP_SETTINGS = {
    SHUFFLE_PARTITIONS: "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("lendprint").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def lookup_session(spark: SparkSession) -> SparkSession:
    """Derive a session from ``spark`` that runs each query as a single job, for data known to fit in one task."""
    session = spark.newSession()
    overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*overrides, *_LOOKUP_SETTINGS.items()):
        if session.conf.isModifiable(key) or not re.match(
            r"spark\.(?!lendprint\.)", key
        ):
            session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use default parallelism instead of Spark's 200."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
