"""Running totals over the whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impressa.operators.changes import REVENUE
from impressa.schema import KEY
from impressa.session import written


def running_revenue(table: DataFrame) -> DataFrame:
    """The key, time, revenue and `running_revenue` of every row: all revenue up to its time.

    Rows of one time share the total. Rows without a time come last and carry
    the total of the table. The total is 0 until the first revenue.

    The rows shrink to one sum per time first. These are added up within each
    second, the seconds within each hour, and the hours: no window holds more
    than the times of a second, the seconds of an hour, or all hours. The rows
    then look up the total of their time.
    """
    sums = table.groupBy("time").agg(F.coalesce(F.sum(REVENUE), F.lit(0.0)).alias("total"))
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("time"))
    times = sums.where("time IS NOT NULL").withColumns({
        "second": micros - F.pmod(micros, F.lit(1_000_000)), "hour": micros - F.pmod(micros, F.lit(3_600_000_000))})

    def earlier(level: str, within: str | None) -> DataFrame:
        """What the times of a `level` have behind them in the `within` around it."""
        rows = times.groupBy(*filter(None, [level, within])).agg(F.sum("total").alias("s"))
        before = (Window.partitionBy(within) if within else Window.partitionBy()).orderBy(level)
        return rows.select(level, F.coalesce(F.sum("s").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0.0)).alias(f"before_{level}"))

    own = F.sum("total").over(Window.partitionBy("second").orderBy("time"))
    totals = (times.withColumn("own", own)
              .join(earlier("second", "hour"), "second").join(earlier("hour", None), "hour")
              .select("time", (F.col("own") + F.col("before_second") + F.col("before_hour")).alias("running_revenue")))
    # A struct equals another with the same NULLs, a plain NULL equals nothing.
    everything = sums.agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("running_revenue"))
    totals = totals.unionByName(everything.withColumn("time", F.lit(None).cast("timestamp_ntz")))
    found = written(totals.select(F.struct("time").alias("at"), "running_revenue"), "running-revenue")
    return (table.select(*KEY, "time", REVENUE, F.struct("time").alias("at")).join(found, "at")
            .select(*KEY, "time", REVENUE, "running_revenue"))
