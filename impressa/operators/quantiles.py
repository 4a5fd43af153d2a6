"""Exact nearest-rank percentiles per group without sorting a whole group.

The p-th percentile of n values is the k-th smallest, k = ceil(p * n). A
window sorted per group would put each group, perhaps a third of all rows, in
one task. Instead:

1. count values per group and per coarse bucket (`floor(value / width)`), an
   aggregate that combines on the map side (group sizes are sums of it);
2. a running sum over the bucket histogram (a few thousand rows per group)
   finds the bucket holding rank k and the rank r inside it;
3. only rows of those buckets are counted per distinct value, and a running
   sum over those distinct values picks the r-th.

Step 3 sorts distinct values of one bucket, which the bucket width and the
value resolution bound, never the raw rows of a group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                             percentiles: dict[str, float], width: float = 1.0) -> DataFrame:
    """One row per group with values: group columns, `n`, and one column per percentile.

    `percentiles` maps an output column name to p in (0, 1]. NULL values are
    ignored; groups without values are absent; a NULL group value is a group
    of its own (groups are joined as one struct, where NULL equals NULL).
    """
    group = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.struct(F.lit(0))
    # The narrow (group, value, bucket) rows are read twice below; a reliable
    # checkpoint in the shared folder keeps the input (which may be a scan and
    # conversion of every landing record) from being computed twice.
    values = (df.select(group.alias("_g"), F.col(value_col).alias("_v"))
              .where(F.col("_v").isNotNull())
              .withColumn("_b", F.floor(F.col("_v") / F.lit(width)))
              .checkpoint(eager=True))

    hist = values.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    counts = hist.groupBy("_g").agg(F.sum("_c").alias("n"))
    targets = counts.select("_g", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_p"),
                 F.greatest(F.lit(1).cast("decimal(20,0)"),
                            F.ceil(F.col("n").cast("decimal(20,0)")
                                   * F.lit(Decimal(str(p))))).cast("bigint").alias("_k"))
        for name, p in percentiles.items()])).alias("_t")).select("_g", "_t._p", "_t._k")

    upto = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto))
    located = (targets.join(hist, "_g")
               .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
               .select("_g", "_p", "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")))

    buckets = located.select("_g", "_b").distinct()
    per_value = (values.join(buckets, ["_g", "_b"], "left_semi")
                 .groupBy("_g", "_b", "_v").agg(F.count(F.lit(1)).alias("_c")))
    upto_v = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("_cum", F.sum("_c").over(upto_v))
    picked = (located.join(per_value, ["_g", "_b"])
              .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
              .select("_g", "_p", "_v"))

    wide = picked.groupBy("_g").agg(*[
        F.max(F.when(F.col("_p") == name, F.col("_v"))).alias(name) for name in percentiles])
    out = counts.join(wide, "_g")
    return out.select(*[F.col(f"_g.{c}").alias(c) for c in group_cols], "n", *percentiles)
