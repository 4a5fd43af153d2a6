"""Column-level steps of a load, for frames read with other readers.

The readers in `impressa.sources` already return lower-case names without the
dropped fields; these helpers do the same for frames built elsewhere (for
example a CSV read with its own header).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.schema import DROPPED_COLUMNS


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_columns(df: DataFrame, columns: list[str] = DROPPED_COLUMNS) -> DataFrame:
    """Remove the fields loads do not keep (domain, audience segments, publisher id)."""
    return df.drop(*columns)


def union_files(frames: list[DataFrame]) -> DataFrame:
    """Stack per-file frames by column name; a column a frame lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Rows by event time, newest first, NULL times last."""
    return df.orderBy(F.col("time").desc_nulls_last())
