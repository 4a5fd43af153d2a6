"""Files that mostly repeat an earlier file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impressa.schema import FACT_NAMES
from impressa.session import written


def record_digest():
    """128 bits that are equal for records equal in all 46 columns, NULLs included."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in FACT_NAMES])
    return F.struct(F.xxhash64(F.lit(1), missing, *FACT_NAMES).alias("a"),
                    F.xxhash64(F.lit(2), missing, *FACT_NAMES).alias("b"))


def redelivered_files(records: DataFrame, percent: int = 90) -> DataFrame:
    """object_id, earlier_object_id, records, repeated_records of files that repeat an earlier one.

    `records` are typed records with their file's `object_id` and `created_at`.
    A pair is listed if the earlier file holds at least `percent` % of the later
    one's distinct records.

    If so, it holds one at least of any records that make up more than the
    allowed rest. Each file therefore looks for its rarest records only, so many
    to be certain; whatever files it finds are compared in full. Records that
    very many files hold are looked for last, so they hardly ever make pairs.
    """
    held = written(records.select("object_id", "created_at", record_digest().alias("record")).distinct(),
                   "file-records")
    common = written(held.groupBy("record").agg(F.count(F.lit(1)).alias("files")).where("files > 1"),
                     "shared-records")
    sizes = held.groupBy("object_id").agg(F.count(F.lit(1)).alias("records"))
    file = F.struct("created_at", "object_id")
    shared = held.join(common, "record").select("record", "files", file.alias("file"), "object_id")

    # Records of a file that no other file holds are its rarest ones. If they
    # outnumber the allowed rest, nothing repeats the file.
    rarest = Window.partitionBy("object_id").orderBy("files", "record")
    allowed = F.floor(F.col("records") * (100 - percent) / 100) + 1
    probes = (shared.join(shared.groupBy("object_id").agg(F.count(F.lit(1)).alias("shared")), "object_id")
              .join(sizes, "object_id")
              .withColumn("place", F.row_number().over(rarest) + F.col("records") - F.col("shared"))
              .where(F.col("place") <= allowed).select("record", F.col("file").alias("later")))
    pairs = (probes.join(shared.select("record", "file"), "record").where("file < later")
             .select("later", "file").distinct())
    # Both files of a pair list their shared records; what both list is repeated.
    later = pairs.join(shared.select(F.col("file").alias("later"), "record"), "later")
    both = later.join(shared.select("file", "record"), ["file", "record"])
    return (both.groupBy(F.col("later.object_id").alias("object_id"),
                         F.col("file.object_id").alias("earlier_object_id"))
            .agg(F.count(F.lit(1)).alias("repeated_records")).join(sizes, "object_id")
            .where(100 * F.col("repeated_records") >= percent * F.col("records"))
            .select("object_id", "earlier_object_id", "records", "repeated_records"))
