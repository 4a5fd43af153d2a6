"""Hourly figures that follow the table by its changes, without a recount.

A merge replaces rows. The figures of an hour therefore take back the amount of
each replaced row and add the new one. Doubles can't do this: after 1e300 has
been added and taken back, the small amounts are gone, and NaN never leaves.
So the amounts of an hour are summed apart by magnitude, as decimals, in which
whatever was added can be taken back without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions import event_date, event_hour
from impressa.operators.changes import REVENUE, replaced_rows
from impressa.schema import FACT_NAMES

#: One row per hour and magnitude. `magnitude` counts factors of 10^10; amounts
#: that aren't finite have one of their own, and NULL amounts have none.
FIGURES_SCHEMA = ("date date, hour int, magnitude int, record_count bigint, "
                  "amount decimal(38,16)")

_HOUR = ["date", "hour", "magnitude"]
_NAN, _MORE, _LESS = 1000, 1001, 1002  # NaN, infinity, negative infinity
_TINY = -30


def _figures(rows: DataFrame, sign: str) -> DataFrame:
    """Figures of rows (time, estimatedbackfillrevenue), each counted `sign` times (1 or -1)."""
    amount = F.col(REVENUE)
    size = F.greatest(F.floor(F.log10(F.abs(amount)) / 10), F.lit(_TINY)).cast("int")
    magnitude = (F.when(F.isnan(amount), _NAN).when(amount == float("inf"), _MORE)
                 .when(amount == float("-inf"), _LESS).when(amount == 0, 0).when(amount.isNotNull(), size))
    scaled = F.when(F.col("magnitude") < _NAN, amount / F.pow(F.lit(10.0), 10 * F.col("magnitude")))
    return (rows.select(event_date("time").alias("date"), event_hour("time").alias("hour"),
                        magnitude.alias("magnitude"), REVENUE, F.expr(sign).alias("sign"))
            .groupBy(*_HOUR)
            .agg(F.sum("sign").cast("bigint").alias("record_count"),
                 F.sum(F.coalesce(scaled.cast("decimal(28,16)"), F.lit(0)) * F.col("sign").cast("decimal(1,0)"))
                 .cast("decimal(38,16)").alias("amount")))


def count_hourly_figures(table: DataFrame) -> DataFrame:
    """The figures of a whole table, to start from."""
    return _figures(table, "1")


def hourly_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """What merging `batch` into `stored` adds to the figures, with replaced rows taken back."""
    changed = replaced_rows(batch, stored).select(F.struct(*FACT_NAMES).alias("_now"), "_old")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("_now").alias("row")),
                     F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")))
    rows = changed.select(F.explode(signed).alias("c")).where("c.row IS NOT NULL")
    return _figures(rows.select("c.row.time", f"c.row.{REVENUE}", "c.sign"), "sign")


def add_changes(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """The figures after some changes; what is left of an hour without rows is dropped."""
    return (figures.unionByName(changes).groupBy(*_HOUR)
            .agg(F.sum("record_count").alias("record_count"),
                 F.sum("amount").cast("decimal(38,16)").alias("amount"))
            .where("record_count > 0"))


def hourly_totals(figures: DataFrame, *by: str) -> DataFrame:
    """date, hour, record_count, total_backfill_revenue of stored figures, per `by` columns."""
    def held(magnitude: int):
        return F.coalesce(F.bool_or(F.col("magnitude") == magnitude), F.lit(False))

    # Large magnitudes first or last makes no difference beyond rounding.
    total = F.sum(F.when(F.col("magnitude") < _NAN,
                         F.col("amount").cast("double") * F.pow(F.lit(10.0), 10 * F.col("magnitude"))))
    special = (F.when(held(_NAN) | (held(_MORE) & held(_LESS)), float("nan"))
               .when(held(_MORE), float("inf")).when(held(_LESS), float("-inf")).otherwise(total))
    return figures.groupBy(*by, "date", "hour").agg(
        F.sum("record_count").alias("record_count"), special.alias("total_backfill_revenue"))
