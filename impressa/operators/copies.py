"""Rows in which a table and its copy differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.session import written

#: Hash bits by which a node of the checksum tree is split, the size of a node
#: that isn't split further, and the number of differing nodes that are followed.
NODE_BITS, NODE_ROWS, MAX_NODES = 10, 64, 1 << 20


def _marked(table: DataFrame, key: list[str]) -> DataFrame:
    """The table with `_place`, by which its rows are dealt over the tree, and `_sum`."""
    others = [c for c in table.columns if c not in key]
    missing = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in others])
    return table.withColumns({"_place": F.xxhash64(*key), "_sum": F.xxhash64(*key, missing, *others)})


def _node(bits: int) -> Column:
    return F.shiftrightunsigned("_place", 64 - bits)


def _differing_nodes(original: DataFrame, copy: DataFrame, bits: int) -> DataFrame:
    """node, rows of the nodes of one level whose checksums differ."""
    def sums(table: DataFrame, sign: int) -> DataFrame:
        return table.select(_node(bits).alias("node"), F.lit(sign).alias("n"),
                            (F.col("_sum").cast("decimal(20,0)") * sign).alias("s"))

    both = sums(original, 1).union(sums(copy, -1)).groupBy("node")
    return (both.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"), F.sum("s").alias("s"))
            .where("n <> 0 OR s <> 0").select("node", "rows"))


def copy_differences(original: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """The key, `difference` and `changed_columns` of each key that isn't the same in both tables.

    A key is `missing` in the copy, `extra` in it, or `changed`; then
    `changed_columns` names the columns that differ, ascending. NULLs are
    equal, and so are NaNs. Both tables have the same columns and unique keys.

    Both tables are read as trees of checksums over ranges of hashed keys. From
    the top, only nodes that differ are followed, so of equal parts nothing but
    checksums moves, and only rows of differing leaves meet in a join.
    """
    a, b = _marked(original, key), _marked(copy, key)
    bits = 0
    while bits + NODE_BITS < 64:
        bits += NODE_BITS
        nodes = written(_differing_nodes(a, b, bits), "differing-nodes")
        size = nodes.agg(F.count(F.lit(1)).alias("nodes"), F.max("rows").alias("rows")).first()
        if size["nodes"] > MAX_NODES:
            break  # too many to send to every task: compare what the levels above left
        a, b = (t.join(F.broadcast(nodes), _node(bits) == F.col("node"), "left_semi") for t in (a, b))
        if (size["rows"] or 0) <= NODE_ROWS:
            break
    others = sorted(c for c in original.columns if c not in key)
    sides = [t.select(*key, F.struct(*others).alias(name)) for t, name in ((a, "_a"), (b, "_b"))]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in others]))
    difference = F.when(F.col("_b").isNull(), "missing").when(F.col("_a").isNull(), "extra").otherwise("changed")
    return (sides[0].join(sides[1], key, "full")
            .select(*key, difference.alias("difference"),
                    F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), changed).alias("changed_columns"))
            .where("difference <> 'changed' OR size(changed_columns) > 0"))
