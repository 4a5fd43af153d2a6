"""Versions of the table's rows with the period in which each was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressa.operators.dedup import row_rank
from impressa.schema import FACT_NAMES, KEY


def row_versions(records: DataFrame) -> DataFrame:
    """valid_from, valid_to and the 46 columns of every row that was its key's newest once.

    `records` are valid records with `created_at`, the moment at which each is
    merged. A record starts a version if it outranks all that came before and
    at the same moment; copies of the current row start none.

    A key's records shrink to one per moment on the map side, so the window
    over a key holds at most one row per delivery, however hot the key is.
    """
    moments = records.groupBy(*KEY, "created_at").agg(F.max(row_rank()).alias("_row"))
    by_time = Window.partitionBy(*KEY).orderBy("created_at")
    best_before = F.max("_row").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    versions = (moments.withColumn("_best", best_before)
                .where(F.col("_best").isNull() | (F.col("_row") > F.col("_best"))))
    columns = [c if c in KEY else F.col(f"_row.{c}").alias(c) for c in FACT_NAMES]
    return versions.select(F.col("created_at").alias("valid_from"),
                           F.lead("created_at").over(by_time).alias("valid_to"), *columns)


def current_at(moment: dt.datetime | Column) -> Column:
    """Whether a version was current at a moment; one without `valid_to` still is."""
    moment = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def rows_as_of(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The table as it stood at a moment: one row per key, 46 columns."""
    return versions.where(current_at(moment)).select(*FACT_NAMES)
