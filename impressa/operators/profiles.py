"""Profiles of landed records: per file, per rule, per key and per day.

Inputs are conformed records (`impressa.operators.conform.conform`) carrying
`object_id`, the 46 typed columns and `violations`, and the landing listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions import event_date
from impressa.operators.quantiles import nearest_rank_percentiles
from impressa.operators.ranking import top_k_with_ties
from impressa.schema import KEY
from impressa.sources.landing import loadable_objects


def rows_per_file(listing: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per loadable object: records, valid and invalid, time range of valid rows."""
    valid = F.size("violations") == 0
    stats = conformed.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(valid, 1)).alias("valid_records"),
        F.count(F.when(~valid, 1)).alias("invalid_records"),
        F.min(F.when(valid, F.col("time"))).alias("min_time"),
        F.max(F.when(valid, F.col("time"))).alias("max_time"))
    zero = F.lit(0).cast("bigint")
    return (loadable_objects(listing).select("object_id", "path")
            .join(stats, "object_id", "left")
            .select("object_id", "path",
                    F.coalesce("records", zero).alias("records"),
                    F.coalesce("valid_records", zero).alias("valid_records"),
                    F.coalesce("invalid_records", zero).alias("invalid_records"),
                    "min_time", "max_time"))


def violations_by_rule(conformed: DataFrame) -> DataFrame:
    """object_id, violation, records: records of an object carrying each violation."""
    return (conformed.select("object_id", F.explode("violations").alias("violation"))
            .groupBy("object_id", "violation")
            .agg(F.count(F.lit(1)).alias("records")))


def top_keys_by_records(valid: DataFrame, k: int = 20) -> DataFrame:
    """Keys with the most valid records: orderid, lineitemid, keypart, records, rank."""
    counts = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("records"))
    return (top_k_with_ties(counts, "records", k)
            .select(*KEY, "records", "rank")
            .orderBy("rank", *KEY))


def key_version_counts(rows: DataFrame) -> DataFrame:
    """Keys with two or more rows: rows, distinct non-NULL times, latest time."""
    return (rows.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("time").alias("distinct_times"),
                 F.max("time").alias("latest_time"))
            .where(F.col("rows") >= 2))


def lag_minutes(later: str, earlier: str):
    """Minutes from `earlier` to `later`, fractions kept, on wall-clock values."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(60_000_000.0)


def late_arrival_profile(valid_with_arrival: DataFrame) -> DataFrame:
    """Per event day: records, nearest-rank p50 and p95 lag, and the largest lag.

    Input rows carry `time` and `created_at` (when their file landed). Lags
    are exact nearest-rank values, computed without sorting a whole day.
    """
    lags = (valid_with_arrival.where(F.col("time").isNotNull())
            .select(event_date("time").alias("day"),
                    lag_minutes("created_at", "time").alias("lag")))
    out = nearest_rank_percentiles(
        lags, ["day"], "lag",
        {"lag_p50_minutes": 0.5, "lag_p95_minutes": 0.95, "lag_max_minutes": 1.0},
        width=1.0)
    return (out.select("day", F.col("n").alias("records"), "lag_p50_minutes",
                       "lag_p95_minutes", "lag_max_minutes")
            .orderBy("day"))


def approx_distinct_keys_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """day, distinct_keys_estimate: HyperLogLog++ over (orderid, lineitemid, keypart)."""
    return (valid.where(F.col("time").isNotNull())
            .groupBy(event_date("time").alias("day"))
            .agg(F.approx_count_distinct(F.struct(*KEY), rsd).cast("double")
                 .alias("distinct_keys_estimate")))
