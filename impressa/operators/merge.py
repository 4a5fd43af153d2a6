"""What a merge of a batch into the stored table does, key by key.

`batch` is typed valid records of one load (with `object_id`, `line_no` where
the analysis is per record); `stored` is the stored table. Keys compare as
exact text. Per-key state is always an aggregate (partial on the map side),
so hot keys never land whole in one task; where batch records must meet their
key's aggregate, the join is an equi-join on the key, which adaptive
execution splits when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.operators.dedup import row_rank
from impressa.schema import FACT_NAMES, KEY


def _recency():
    """Order used to say one row is newer: time, then impressionid (NULL lowest)."""
    return F.struct(F.col("time"), F.col("impressionid"))


def merge_outcome_counts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """outcome, keys: inserted, replaced, kept or untouched, per key of batch + stored."""
    tagged = (batch.select(*FACT_NAMES).withColumn("_stored", F.lit(False))
              .unionByName(stored.select(*FACT_NAMES).withColumn("_stored", F.lit(True))))
    rank = row_rank()
    per_key = tagged.groupBy(*KEY).agg(
        F.max(rank).alias("_winner"),
        F.max(F.when(F.col("_stored"), rank)).alias("_stored_row"),
        F.max(~F.col("_stored")).alias("_in_batch"),
        F.max(F.col("_stored")).alias("_in_stored"))
    outcome = (F.when(~F.col("_in_stored"), "inserted")
               .when(~F.col("_in_batch"), "untouched")
               .when(F.col("_winner").eqNullSafe(F.col("_stored_row")), "kept")
               .otherwise("replaced"))
    return per_key.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("keys"))


def stale_records(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch records older than the stored row of their key.

    object_id, line_no, the key, time, and stored_time (the stored row's time).
    """
    stored_best = stored.groupBy(*KEY).agg(F.max(_recency()).alias("_s"))
    return (batch.join(stored_best, KEY)
            .where(_recency() < F.col("_s"))
            .select("object_id", "line_no", *KEY, "time",
                    F.col("_s.time").alias("stored_time")))


def duplicates_per_file(batch: DataFrame, stored: DataFrame, objects: DataFrame) -> DataFrame:
    """Per new object: valid records, and those some other row of the key outranks.

    `objects` lists the new objects (object_id, path); objects without valid
    records report zeros.
    """
    best = (batch.select(*KEY, "time", "impressionid")
            .unionByName(stored.select(*KEY, "time", "impressionid"))
            .groupBy(*KEY).agg(F.max(_recency()).alias("_best")))
    per_file = (batch.join(best, KEY)
                .groupBy("object_id")
                .agg(F.count(F.lit(1)).alias("records_valid"),
                     F.count(F.when(_recency() < F.col("_best"), 1)).alias("records_superseded")))
    zero = F.lit(0).cast("bigint")
    return (objects.select("object_id", "path").join(per_file, "object_id", "left")
            .select("object_id", "path",
                    F.coalesce("records_valid", zero).alias("records_valid"),
                    F.coalesce("records_superseded", zero).alias("records_superseded")))


def duplicate_count(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: batch rows plus stored rows minus their distinct keys."""
    rows = batch.select(*KEY).unionByName(stored.select(*KEY))
    per_key = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                       .alias("duplicates"))
