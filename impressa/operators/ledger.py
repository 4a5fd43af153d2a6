"""The ledger of loaded file names, set against the landing listing.

A file is known by its base name only: moving it to another folder or
rewriting it does not make it new. All of these are joins or aggregates on
the base name; the listing and the ledger both grow with the data, so no side
is broadcast by force. Adaptive execution broadcasts a side it measures small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions import is_loadable, name_suffix
from impressa.schema import RAW_COLUMNS
from impressa.sources.landing import loadable_objects, with_file_identity


def ledger_names(ledger: DataFrame) -> DataFrame:
    """filename, entries, last_processed_at: one row per name in the ledger."""
    return ledger.groupBy("filename").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("processed_at").alias("last_processed_at"))


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loadable objects whose base name the ledger never recorded."""
    return (loadable_objects(listing)
            .join(ledger.select(F.col("filename").alias("base_name")), "base_name", "left_anti")
            .select("object_id", "path", "base_name"))


def new_objects(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Full listing rows of new objects, with base_name and format."""
    return (loadable_objects(listing)
            .join(ledger.select(F.col("filename").alias("base_name")), "base_name", "left_anti"))


def already_processed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed objects whose base name is in the ledger, with entries and last time."""
    names = ledger_names(ledger).withColumnRenamed("filename", "base_name")
    return (with_file_identity(listing).join(names, "base_name")
            .select("object_id", "path", "entries", "last_processed_at"))


def skipped_files(listing: DataFrame) -> DataFrame:
    """Listed objects no reader handles: object_id, path, suffix."""
    return (with_file_identity(listing).where(F.col("format").isNull())
            .select("object_id", "path", name_suffix("base_name").alias("suffix")))


def ledger_reconciliation(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per base name: listed objects, ledger entries, loadable, status.

    status is `new` (listed, loadable, never recorded), `skipped` (listed, not
    loadable, never recorded), `processed` (listed and recorded) or `gone`
    (recorded, no longer listed).
    """
    listed = (with_file_identity(listing).groupBy("base_name")
              .agg(F.count(F.lit(1)).alias("listed_objects")))
    recorded = (ledger.groupBy(F.col("filename").alias("base_name"))
                .agg(F.count(F.lit(1)).alias("ledger_entries")))
    both = listed.join(recorded, "base_name", "full_outer")
    listed_n = F.coalesce("listed_objects", F.lit(0)).cast("bigint")
    entries_n = F.coalesce("ledger_entries", F.lit(0)).cast("bigint")
    loadable = is_loadable("base_name")
    status = (F.when((listed_n > 0) & (entries_n > 0), "processed")
              .when((listed_n > 0) & loadable, "new")
              .when(listed_n > 0, "skipped")
              .otherwise("gone"))
    return both.select("base_name", listed_n.alias("listed_objects"),
                       entries_n.alias("ledger_entries"), loadable.alias("loadable"),
                       status.alias("status"))


def basename_collisions(listing: DataFrame) -> DataFrame:
    """Base names carried by two or more objects: base_name, objects, paths."""
    return (with_file_identity(listing).groupBy("base_name")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("objects") >= 2))


def rewritten_after_load(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loadable objects updated after their name was last recorded."""
    last = (ledger.where(F.col("processed_at").isNotNull())
            .groupBy(F.col("filename").alias("base_name"))
            .agg(F.max("processed_at").alias("last_processed_at")))
    return (loadable_objects(listing).join(last, "base_name")
            .where(F.col("updated_at") > F.col("last_processed_at"))
            .select("object_id", "path", "updated_at", "last_processed_at"))


def ledger_entries_after(ledger: DataFrame, loaded_names: DataFrame) -> DataFrame:
    """filename, entries: the ledger once each loaded base name is recorded once."""
    added = loaded_names.select(F.col("base_name").alias("filename")).distinct()
    return (ledger.select("filename").unionByName(added)
            .groupBy("filename").agg(F.count(F.lit(1)).alias("entries")))


def schema_drift_by_file(listing: DataFrame) -> DataFrame:
    """Per object with a header: missing and unknown fields, and whether order holds.

    Names compare to the expected 49 landing fields case-insensitively.
    """
    expected = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    names = F.split(F.col("header"), ",", -1)
    lowered = F.transform(names, lambda n: F.lower(n))
    known = F.filter(lowered, lambda n: F.array_contains(expected, n))
    positions = F.transform(known, lambda n: F.array_position(expected, n))
    return (listing.where(F.col("header").isNotNull())
            .select("object_id", "path",
                    F.array_sort(F.array_except(expected, lowered)).alias("missing_fields"),
                    F.array_sort(F.array_distinct(F.filter(
                        names, lambda n: ~F.array_contains(expected, F.lower(n)))))
                    .alias("unknown_fields"),
                    (positions == F.array_sort(positions)).alias("in_order")))
