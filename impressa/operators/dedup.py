"""Newest whole row per key.

The winner of a key is the row that is greatest by, in order: `time` (NULL
lowest), `impressionid` (NULL lowest), then every remaining column in table
order (NULL lowest, false below true, text by code point). The order depends
only on row content, so the result does not depend on how rows were batched,
ordered or replayed.

The winner is computed as `max(struct(...))` per key. That is an ordinary
aggregate: Spark runs it partially on the map side, so a key that holds a
third of all rows reaches the shuffle as one row per map task, and no task ever
sorts a whole hot key. The same aggregate counts the rows per key, which gives
the number of duplicates removed without a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.schema import FACT_NAMES, KEY


def ranking_columns(key: list[str] = KEY) -> list[str]:
    """Columns in tie-break order, key columns left out (equal within a key)."""
    head = ["time", "impressionid"]
    return head + [c for c in FACT_NAMES if c not in head and c not in key]


def row_rank(key: list[str] = KEY) -> Column:
    """A struct that orders rows of one key from oldest to newest."""
    return F.struct(*[F.col(c) for c in ranking_columns(key)])


def keep_latest_with_counts(rows: DataFrame, key: list[str] = KEY,
                            count_col: str = "versions") -> DataFrame:
    """Winning row per key (46 columns) plus `count_col`, the rows that key had."""
    agg = rows.groupBy(*key).agg(F.max(row_rank(key)).alias("_w"),
                                 F.count(F.lit(1)).alias(count_col))
    cols = [F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in FACT_NAMES]
    return agg.select(*cols, count_col)


def keep_latest(rows: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Winning row per key: one row per key, the 46 fact columns."""
    return keep_latest_with_counts(rows, key).drop("versions")


def duplicates_removed(table_with_counts: DataFrame, count_col: str = "versions") -> DataFrame:
    """One row: rows before the merge minus rows kept (copies count)."""
    return table_with_counts.agg(
        F.coalesce(F.sum(F.col(count_col) - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def union_with_history(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Stack a batch of typed rows on the stored table, matching columns by name."""
    return batch.select(*FACT_NAMES).unionByName(history.select(*FACT_NAMES))
