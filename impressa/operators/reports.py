"""Reports over the stored impression table.

Every report is one aggregate (partial on the map side, final after one
shuffle on the grouping columns). NULL forms a group of its own, counts
include rows with NULL revenue, and a sum over only NULL revenues is NULL.
Day and hour come from the wall-clock `time`, so they never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions import event_date, event_hour
from impressa.operators.ranking import top_k_with_ties
from impressa.schema import KEY

REVENUE = "estimatedbackfillrevenue"


def records_per_day_hour(table: DataFrame) -> DataFrame:
    """day, hour, record_count; ascending day then hour, NULLs last."""
    return (table.groupBy(event_date("time").alias("day"), event_hour("time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy(F.col("day").asc_nulls_last(), F.col("hour").asc_nulls_last()))


def revenue_per_day_hour(table: DataFrame) -> DataFrame:
    """date, hour, total_backfill_revenue; ascending date then hour, NULLs last."""
    return (table.groupBy(event_date("time").alias("date"), event_hour("time").alias("hour"))
            .agg(F.sum(REVENUE).alias("total_backfill_revenue"))
            .orderBy(F.col("date").asc_nulls_last(), F.col("hour").asc_nulls_last()))


def buyer_summary(table: DataFrame) -> DataFrame:
    """buyer, record_count, total_revenue; one row per exact buyer text."""
    return table.groupBy("buyer").agg(F.count(F.lit(1)).alias("record_count"),
                                      F.sum(REVENUE).alias("total_revenue"))


def advertiser_device_categories(table: DataFrame) -> DataFrame:
    """Distinct (advertiser, device_category) pairs; NULL is a value of its own."""
    return (table.select("advertiser", F.col("devicecategory").alias("device_category"))
            .distinct())


def records_per_day(table: DataFrame) -> DataFrame:
    """day, record_count."""
    return (table.groupBy(event_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy(F.col("day").asc_nulls_last()))


def revenue_per_day(table: DataFrame) -> DataFrame:
    """day, total_backfill_revenue."""
    return (table.groupBy(event_date("time").alias("day"))
            .agg(F.sum(REVENUE).alias("total_backfill_revenue"))
            .orderBy(F.col("day").asc_nulls_last()))


def buyer_revenue_per_day(table: DataFrame) -> DataFrame:
    """day, buyer, record_count, total_revenue."""
    return (table.groupBy(event_date("time").alias("day"), "buyer")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.sum(REVENUE).alias("total_revenue")))


def advertiser_device_category_lists(table: DataFrame) -> DataFrame:
    """advertiser, device_categories: ascending distinct non-NULL categories.

    The set per advertiser is bounded by the number of device categories, so
    the partial aggregate stays small even for an advertiser with most rows.
    """
    return (table.groupBy("advertiser")
            .agg(F.array_sort(F.collect_set("devicecategory")).alias("device_categories")))


def top_buyers_by_revenue(table: DataFrame, k: int = 10) -> DataFrame:
    """buyer, total_revenue, rank for the k buyers with the most revenue (ties kept)."""
    totals = (table.where(F.col("buyer").isNotNull() & F.col(REVENUE).isNotNull())
              .groupBy("buyer").agg(F.sum(REVENUE).alias("total_revenue")))
    return (top_k_with_ties(totals, "total_revenue", k)
            .select("buyer", "total_revenue", "rank")
            .orderBy("rank", "buyer"))


def key_uniqueness_check(table: DataFrame) -> DataFrame:
    """Keys that repeat or have a NULL part: orderid, lineitemid, keypart, rows."""
    null_part = F.col("orderid").isNull() | F.col("lineitemid").isNull() | F.col("keypart").isNull()
    return (table.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.max(null_part).alias("_null"))
            .where((F.col("rows") >= 2) | F.col("_null"))
            .drop("_null"))


def approx_distinct_impressions_per_buyer(table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """buyer, impressions_estimate: HyperLogLog++ count of distinct impression ids."""
    return (table.groupBy("buyer")
            .agg(F.approx_count_distinct("impressionid", rsd).cast("double")
                 .alias("impressions_estimate")))


def approx_revenue_quantiles_per_buyer(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """buyer, revenue_p50, revenue_p90, revenue_p99 from a bounded-memory sketch."""
    q = F.percentile_approx(REVENUE, [0.5, 0.9, 0.99], accuracy)
    return (table.groupBy("buyer")
            .agg(F.count(REVENUE).alias("_n"), q.alias("_q"))
            .where(F.col("_n") >= 1)
            .select("buyer",
                    F.col("_q")[0].alias("revenue_p50"),
                    F.col("_q")[1].alias("revenue_p90"),
                    F.col("_q")[2].alias("revenue_p99")))
