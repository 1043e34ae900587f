"""Spark settings the jobs are designed for.

The jobs leave physical choices to Spark and rely on adaptive query
execution to size shuffles and split skewed join keys at run time (a single
hospital system rendering a large share of claims is the expected skew).
``scale_settings`` lists the settings; ``configure`` applies those the
cluster configuration does not set explicitly, so a cluster's own choices win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def scale_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for large inputs; ``shuffle_partitions`` is the starting count AQE coalesces from."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # broadcast only sides Spark measured below this size; code sets are hinted explicitly
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }


def configure(spark: SparkSession, shuffle_partitions: int = 2000) -> SparkSession:
    """Apply ``scale_settings``, except those the cluster's configuration sets explicitly."""
    explicit = spark.sparkContext.getConf()
    for key, value in scale_settings(shuffle_partitions).items():
        if not explicit.contains(key):
            spark.conf.set(key, value)
    return spark
