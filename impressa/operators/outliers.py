"""Hours whose revenue is far from what is usual at that time of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.operators.reports import revenue_per_day_hour


def unusual_revenue_hours(table: DataFrame, times_spread: float = 5.0) -> DataFrame:
    """date, hour, total_backfill_revenue, usual_revenue of hours far from the usual.

    The usual revenue of an hour of the day is the median of its totals over
    all dates, its spread the median distance from that. Neither moves when a
    total becomes more extreme, so one outlier hides no other. Distances of up
    to a billionth of the usual revenue are rounding.
    """
    total = F.col("total_backfill_revenue")
    hours = revenue_per_day_hour(table).where(
        F.col("date").isNotNull() & total.isNotNull() & ~F.isnan(total) & (F.abs(total) < float("inf")))
    usual = hours.groupBy("hour").agg(F.median(total).alias("usual_revenue"))
    distance = F.abs(total - F.col("usual_revenue"))
    placed = hours.join(usual, "hour").withColumn("distance", distance)
    spread = placed.groupBy("hour").agg(F.median("distance").alias("spread"))
    return (placed.join(spread, "hour")
            .where((F.col("distance") > times_spread * F.col("spread"))
                   & (F.col("distance") > 1e-9 * F.abs("usual_revenue")))
            .select("date", "hour", "total_backfill_revenue", "usual_revenue"))
