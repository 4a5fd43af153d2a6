"""The landing zone's listing (manifest) and the raw text records it holds.

A listing has one row per object: `object_id`, `path`, `size_bytes`,
`created_at`, `updated_at`, `layout` and `header`. It can come from a bucket
listing table or from `list_landing_files`, which lists a folder with Spark.

Raw text records have one row per record of an object: `object_id`, `line_no`
and the 49 landing fields as text, named in lower case. They come from a staged
text table or from the file readers in `impressa.sources.files`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions import base_name, reader_format
from impressa.functions.text import null_csv_tokens_sql, sql_name
from impressa.schema import RAW_COLUMNS


def with_file_identity(listing: DataFrame) -> DataFrame:
    """Add `base_name` (the ledger identity) and `format` (the reader, NULL if none)."""
    return (listing
            .withColumn("base_name", base_name("path"))
            .withColumn("format", reader_format(base_name("path"))))


def list_source_files(listing: DataFrame) -> DataFrame:
    """Manifest of the landing zone: every object, its base name and reader."""
    return with_file_identity(listing).select("path", "base_name", "format")


def loadable_objects(listing: DataFrame) -> DataFrame:
    """Objects whose base name ends in `.csv.gz`, `.csv` or `.json` (case-sensitive)."""
    return with_file_identity(listing).where(F.col("format").isNotNull())


_SCHEME = re.compile(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?")


def _strip_scheme(path: str) -> str:
    return _SCHEME.sub("", path).rstrip("/")


def listed_path(root: str, full: F.Column | None = None, uri: str = "_metadata.file_path") -> F.Column:
    """Listed path of a file: its full path after the landing root.

    `full` is a plain path. By default it comes from the column `uri`, the scanned
    file's `_metadata.file_path`, whose percent escapes are decoded; a `+` in it
    is a plus sign, not a space.
    """
    prefix = _strip_scheme(root)
    if full is None:
        full = F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))
    bare = F.regexp_replace(full, _SCHEME.pattern, "")
    return F.substr(bare, F.lit(len(prefix) + 2))


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file below `root`, at any depth, as a listing frame.

    Only file metadata is read (the content column is pruned). `path` is
    relative to `root`, `object_id` a hash of it, and `created_at` /
    `updated_at` the modification time, as an object store lists it. Layout
    and header are unknown here; the readers find them in the files.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(root)
             .select(listed_path(root, F.col("path")).alias("path"), "length", "modificationTime"))
    modified = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        F.xxhash64("path").alias("object_id"),
        F.col("path"),
        F.col("length").alias("size_bytes"),
        modified.alias("created_at"),
        modified.alias("updated_at"),
        F.lit(None).cast("string").alias("layout"),
        F.lit(None).cast("string").alias("header"),
    )


def staged_text_records(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Text records of loadable objects, with CSV missing-value markers nulled.

    `raw` holds every record of every object as the text in the file. Only
    records of loadable objects are kept. In CSV files a field that is wholly
    a missing-value marker becomes NULL; JSON text is kept as it is. The
    listing side is one row per object; adaptive execution broadcasts it when
    it is measured small and shuffles both sides on `object_id` otherwise.
    """
    objects = loadable_objects(listing).select(
        "object_id", "path", "base_name", "format", "layout", "created_at")
    joined = raw.join(objects, "object_id")
    fields = [f"CASE WHEN layout = 'csv' THEN {null_csv_tokens_sql(sql_name(c))} "
              f"ELSE {sql_name(c)} END AS {sql_name(c)}" for c in RAW_COLUMNS]
    return joined.selectExpr("object_id", "line_no", "path", "base_name", "format",
                             "layout", "created_at", *fields)
