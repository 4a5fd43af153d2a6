"""Weighted rendezvous hashing of record keys over shards.

Every shard gets a pseudo-random score for a key, and the key goes to the
shard with the highest score. A shard's score depends on the key and on that
shard alone, so adding a shard moves only the keys that the new shard wins
(about its share of the weight), and removing one moves only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based position in `weights`) that wins a key.

    A shard's expected share is its weight over the sum of weights. A shard of
    weight zero gets nothing. A NULL key is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights need at least one positive value and no negative one")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])

    def score(shard: Column) -> Column:
        # 53 hash bits as a number strictly between 0 and 1; -weight / ln(u)
        # makes the winning chance proportional to the weight.
        bits = F.shiftrightunsigned(F.xxhash64(shard["id"], key), 11)
        u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-shard["weight"] / F.log(u)).alias("score"), shard["id"].alias("id"))

    return F.array_max(F.transform(shards, score))["id"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float],
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """Records with `shard`, `slot` and, if asked for, `grown_shard`.

    `slot` numbers the records of a shard from 0 without gaps. `grown_shard`
    is the shard under `grown_weights`, to see what a change would move.
    Columns of `records` with these names are replaced. Repeated records and
    repeated keys each keep their own row and slot.

    Slots are handed out in two levels, since a shard may hold far more rows
    than one task can sort: rows are counted per (partition, shard), a running
    sum of these few counts gives each block its first slot, and only a
    block's own rows are numbered one by one. The records are checkpointed
    before, because a recomputed partition could hold other rows; pass narrow
    records (keys and figures, not texts).
    """
    assigned = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    if grown_weights is not None:
        assigned = assigned.withColumn("grown_shard", rendezvous_shard(F.col(key), grown_weights))
    blocks = assigned.drop("slot").checkpoint().withColumn("_block", F.spark_partition_id())
    before = (Window.partitionBy("shard").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    first_slots = (blocks.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
                   .select("shard", "_block",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    in_block = Window.partitionBy("shard", "_block").orderBy(key)
    return (blocks.withColumn("_rank", F.row_number().over(in_block).cast("long") - 1)
            .join(first_slots, ["shard", "_block"])
            .withColumn("slot", F.col("_first") + F.col("_rank"))
            .select(*records.drop("shard", "slot", "grown_shard").columns, "shard", "slot",
                    *(["grown_shard"] if grown_weights is not None else [])))
