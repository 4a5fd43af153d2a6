"""Distinct impressions of any period of days, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impressa.functions import event_date
from impressa.schema import KEY

#: Summaries have 2^14 registers: a standard error below 1 % in at most 16 KB.
REGISTERS_LOG2 = 14

SUMMARY_SCHEMA = "day date, impressions binary"


def daily_summaries(records: DataFrame) -> DataFrame:
    """day and a HyperLogLog sketch of the keys of its records; those without a time are left out."""
    return (records.where("time IS NOT NULL").groupBy(event_date("time").alias("day"))
            .agg(F.hll_sketch_agg(F.xxhash64(*KEY), F.lit(REGISTERS_LOG2)).alias("impressions")))


def impressions_in_any_period(summaries: DataFrame) -> DataFrame:
    """first_day, last_day, impressions_estimate for every pair of days that have records.

    `summaries` may hold several rows per day, as loads add them. A period that
    begins on a day takes in one more day at a time, so each estimate costs one
    union of two sketches.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("impressions").alias("impressions"))
    first = days.agg(F.min("day")).first()[0]
    begins = F.explode(F.sequence(F.lit(first).cast("date"), F.col("day"))).alias("first_day")
    periods = (days.where("day IS NOT NULL").select(begins, "day", "impressions")
               .join(days.select(F.col("day").alias("first_day")), "first_day", "left_semi"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(
        F.hll_union_agg("impressions").over(so_far)).cast("double").alias("impressions_estimate"))
