"""Top-k with ties, in one ranked window.

The window has no partition, but Spark keeps only rows that can still rank
within k in each task before it gathers them, so the last task sees few rows.
The value is computed and compared once: a floating-point sum is never joined
with a second computation of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose value ranks within the top `k` (ties at the edge all kept).

    `rank_col` (int) is 1 + the number of rows with a greater value. Rows with
    a NULL value never rank.
    """
    greatest = Window.orderBy(F.col(value_col).desc())
    return (df.where(F.col(value_col).isNotNull())
            .withColumn(rank_col, F.rank().over(greatest)).where(F.col(rank_col) <= k))
