"""Combinations that pile up: targeting entries in rows, attributes of broken records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.operators.changes import REVENUE
from impressa.session import written


def targeting_combinations(table: DataFrame, per_mille: int = 1) -> DataFrame:
    """targeting, records, total_revenue of entries that often stand together in `keypart`.

    `targeting` joins two or more entries, ascending, by semicolons. A set is
    listed if at least `per_mille` thousandths of all rows hold it.

    Sets grow by one entry per step. A set can only be frequent if it was
    frequent without its last entry, so each row takes part with its frequent
    sets alone, and rows with equal entries take part as one.
    """
    rows = table.count()
    entries = F.array_sort(F.array_distinct(F.filter(F.split("keypart", ";"), lambda e: e != "")))
    baskets = table.select(entries.alias("entries"), REVENUE).groupBy("entries").agg(
        F.count(F.lit(1)).alias("n"), F.sum(REVENUE).alias("revenue"))

    def frequent(sets: DataFrame) -> DataFrame:
        return (sets.groupBy("targeting").agg(F.sum("n").alias("records"), F.sum("revenue").alias("total_revenue"))
                .where(1000 * F.col("records") >= per_mille * rows))

    # `rest` holds the entries after a set's last one, by which it can grow.
    def grown(sets: DataFrame, entries: str, targeting: Column) -> DataFrame:
        return sets.select("*", F.posexplode(entries).alias("i", "entry")).select(
            "n", "revenue", targeting.alias("targeting"),
            F.slice(entries, F.col("i") + 2, F.greatest(F.size(entries) - F.col("i") - 1, F.lit(0))).alias("rest"))

    sets = grown(baskets, "entries", F.col("entry"))
    found = []
    while True:
        sets = written(sets, "targeting-sets")
        kept = written(frequent(sets), "frequent-targeting")
        if kept.isEmpty():
            break
        found.append(kept)
        sets = grown(sets.join(kept.select("targeting"), "targeting", "left_semi"),
                     "rest", F.concat_ws(";", "targeting", "entry"))
    out = table.sparkSession.createDataFrame([], "targeting string, records bigint, total_revenue double")
    for kept in found[1:]:
        out = out.union(kept)
    return out


ATTRIBUTES = ("browserid", "countryid", "creativesize", "devicecategory", "dealtype", "layout", "product",
              "requestlanguage")


def violation_hotspots(records: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, size: int = 3,
                       percent: int = 1, times: int = 2) -> DataFrame:
    """Combinations of up to `size` attribute values among whose records violations pile up.

    attribute_1, value_1, ... in alphabetical order, records, bad_records. A
    combination is listed if it has `percent` % of all bad records, at least
    `times` the rate of bad records of the whole table, and a higher rate than
    each smaller combination of its values.

    A combination can't have enough bad records unless each of its values has.
    At most 100 / percent values of an attribute do, so after the first count
    all others are set aside, and the records shrink to a few groups.
    """
    names = sorted(attributes)
    bad = F.size("violations") > 0
    rows = written(records.select(*[F.col(c).cast("string").alias(c) for c in names], bad.alias("bad"))
                   .groupBy(*names).agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("bad")),
                   "violations-by-attributes")
    total = rows.agg(F.sum("records").alias("records"), F.sum("bad").alias("bad")).first()
    enough = (F.col("bad") > 0) & (100 * F.col("bad") >= percent * F.lit(total["bad"] or 0))

    def values(columns) -> Column:
        return F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])

    single = (rows.select(F.explode(values(names)).alias("v"), "bad").where("v.value IS NOT NULL")
              .groupBy("v").agg(F.sum("bad").alias("bad")).where(enough).select("v.name", "v.value").collect())
    allowed = {c: [r["value"] for r in single if r["name"] == c] for c in names}
    pruned = (rows.select(*[F.when(F.col(c).isin(allowed[c]), F.col(c)).alias(c) for c in names], "records", "bad")
              .groupBy(*names).agg(F.sum("records").alias("records"), F.sum("bad").alias("bad")))
    sets = F.array(*[values(c) for n in range(1, size + 1) for c in combinations(names, n)])
    counted = written(pruned.select(F.explode(sets).alias("set"), "records", "bad")
                      .where(F.forall("set", lambda v: v.value.isNotNull()))
                      .groupBy("set").agg(F.sum("records").alias("records"), F.sum("bad").alias("bad"))
                      .where(enough), "violations-by-combination")

    # A combination goes if one of the smaller ones has the same rate or a higher one.
    parts = F.array(*[F.array(*[F.get("set", F.lit(i)) for i in places])
                      for n in range(1, size) for places in combinations(range(size), n)])
    part = counted.select(F.col("set").alias("part"), F.col("records").alias("part_records"),
                          F.col("bad").alias("part_bad"))
    beaten = (counted.select("*", F.explode(parts).alias("part"))
              .where(F.size("part") < F.size("set")).join(part, "part")
              .where(_product("bad", "part_records") <= _product("part_bad", "records")).select("set").distinct())
    high = _product("bad", F.lit(total["records"] or 0)) >= times * _product("records", F.lit(total["bad"] or 0))
    found = counted.where(high).join(beaten, "set", "left_anti")
    return found.select(*[c for i in range(size) for c in (
        F.get("set", F.lit(i)).getField("name").alias(f"attribute_{i + 1}"),
        F.get("set", F.lit(i)).getField("value").alias(f"value_{i + 1}"))],
        "records", F.col("bad").alias("bad_records"))


def _product(a, b) -> Column:
    """An exact product of two counts."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")
