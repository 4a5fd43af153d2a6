"""Session settings and the shared scratch location.

Jobs that publish tables or keep streaming state need a folder every executor
can reach. That folder is the cluster's checkpoint directory
(`spark.checkpoint.dir`); the helpers here read it from the session and never
fall back to a machine-local folder on their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime partition coalescing,
# skew-join splitting, broadcast of sides measured small at runtime) and
# wall-clock timestamps that never depend on the session zone.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}

# Optimizer settings the jobs apply to the session they are given. Inferring
# filters from constraints is exponential in the number of aliased columns
# under a filter, and the 46-column conversion with its violation list under
# the validity filter makes planning exhaust memory; the inferred filters
# would only be IS NOT NULL tests the jobs already state where they matter.
# Listing many files starts a task per file by default, up to 10,000.
RUNTIME_CONF: dict[str, str] = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", app_name: str = "impressa",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime optimizer settings the jobs need to a session."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-written tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one job's own tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    A lost executor then recomputes from that table. Joins with it can also be
    split where one key is hot, which Spark doesn't do while a side of the join
    is still an aggregate by the same key.
    """
    path = f"{fresh_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
