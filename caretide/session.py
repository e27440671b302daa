"""Session settings the jobs are designed for.

* UTC session time zone: completion stamps are midnight UTC and zone-less
  clinical times must not shift when printed or cast.
* Adaptive execution with skew-join splitting and partition coalescing, so
  joins on a hot key (a monitored patient, a busy practitioner) are split at
  run time and small shuffles do not leave thousands of tiny tasks.
* The RocksDB state store for streams: streaming state (seen observation
  rows, per-patient first visits) grows with the data and is kept off-heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "caretide") -> SparkSession.Builder:
    """A session builder with the recommended settings; the master and resources come from
    the cluster's own configuration."""
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    return b
