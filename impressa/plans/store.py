"""A versioned Parquet table and an append-only ledger, on plain files.

Plain Parquet has no transactions and Spark refuses to overwrite a table it
is reading, so the stored table is kept as versions:

- each write goes to a new, uniquely named folder below `<root>/data/`;
- a version is a list of such folders, recorded as one row appended to the
  commit log `<root>/commits` after the data write has succeeded. A merge adds
  a folder with the new rows alone, and the newest row per key is picked when
  the table is read; an append adds a folder whose rows are all kept; a
  rewrite, such as `compact`, starts a new list;
- readers take the newest version in the commit log.

A write that fails leaves an unreferenced folder that no reader ever sees, so
readers keep the previous version. Commits carry a tag; a write repeated under
a tag that is already committed is skipped, which makes replays (a restarted
stream's micro-batch) idempotent. One writer per root is assumed: loads of one
table run one after another.

A commit also names the files it loaded, so table and ledger move together:
`LedgerStore.settle` records the names of commits that a failed run left out.

The ledger works the same way: entries are appended as small Parquet files
tagged by the run that wrote them, on top of an optional base ledger table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.operators.dedup import keep_latest
from impressa.schema import FACT_SCHEMA, KEY, LEDGER_SCHEMA

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
    T.StructField("merged", T.IntegerType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("files", T.ArrayType(T.StringType()), True),
    T.StructField("committed_at", T.TimestampNTZType(), True),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


class Version(NamedTuple):
    """One version of a table: its folders, and how many rows they give when read.

    Of the first `merged` folders only the newest row per key counts.
    """

    number: int
    paths: list[str]
    merged: int
    rows: int | None = None


class TableStore:
    """A table (by default the impression table) as committed versions below `root`.

    `base_paths` are Parquet paths that make up version 0 (an existing table);
    without them version 0 is empty. `schema` is the table's schema.
    """

    def __init__(self, spark: SparkSession, root: str, base_paths: list[str] | None = None,
                 schema: T.StructType = FACT_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths or [])
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self._written: set[str] = set()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.commits_path, COMMIT_SCHEMA)

    def head(self) -> Version:
        """The newest committed version."""
        log = self.commits()
        if log is not None:
            row = log.orderBy(F.col("version").desc()).first()
            if row is not None:
                return Version(row["version"], list(row["paths"]), row["merged"], row["rows"])
        return Version(0, list(self.base_paths), min(1, len(self.base_paths)))

    def is_committed(self, tag: str) -> bool:
        log = self.commits()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def _folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The table as of the newest commit, columns in schema order.

        With `keys` only the rows of these keys; all others stay where they are.
        """
        def rows(paths: list[str]) -> DataFrame:
            folders = self._folders(paths)
            return folders if keys is None else folders.join(keys, KEY, "left_semi").select(*self.columns)

        head = self.head()
        if head.merged <= 1:
            return rows(head.paths)
        merged = keep_latest(rows(head.paths[:head.merged])).select(*self.columns)
        rest = head.paths[head.merged:]
        return merged.unionByName(rows(rest)) if rest else merged

    def create_if_absent(self) -> None:
        """Publish an empty table, unless the store has one."""
        if not self.head().paths:
            self.publish(self.spark.createDataFrame([], self.schema))

    def rows(self) -> int:
        """How many rows `read` gives."""
        rows = self.head().rows
        return self.read().count() if rows is None else rows

    def _write(self, df: DataFrame) -> str:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        self._written.add(folder)
        df.select(*self.columns).write.mode("errorifexists").parquet(folder)
        return folder

    def _commit(self, version: Version, tag: str | None, files: list[str] | None) -> int:
        row = self.spark.createDataFrame(
            [(version.number, tag, version.paths, version.merged, version.rows, files)],
            "version bigint, tag string, paths array<string>, merged int, rows bigint, "
            "files array<string>")
        (row.withColumn("committed_at", F.localtimestamp())
         .coalesce(1).write.mode("append").parquet(self.commits_path))
        return version.number

    def publish(self, df: DataFrame, tag: str | None = None,
                files: list[str] | None = None) -> int:
        """Write `df` as the whole next version; returns the version number."""
        number = self.head().number + 1
        folder = self._write(df)
        return self._commit(Version(number, [folder], 1, self._folders([folder]).count()), tag, files)

    def merge(self, df: DataFrame, tag: str | None = None, files: list[str] | None = None) -> int:
        """Add rows that replace older ones of the same key; returns the version.

        Only `df` is written. Of the rows stored before, only the keys are
        read, to count the keys that are new. `df` has one row per key, as
        `keep_latest` gives them.
        """
        head = self.head()
        before = self.rows() if head.merged == len(head.paths) else keep_latest(self.read()).count()
        folder = self._write(df)
        added = (self._folders([folder]).select(*KEY)
                 .join(self._folders(head.paths).select(*KEY), KEY, "left_anti").count())
        paths = [*head.paths, folder]
        return self._commit(Version(head.number + 1, paths, len(paths), before + added), tag, files)

    def replace_merged(self, merged_tag: str, df: DataFrame, tag: str) -> int:
        """Let `df` stand in for the rows that an earlier merge added; returns the version.

        The rows that the merge had displaced are still in their folders, and
        come back where `df` has nothing newer. A merge that `compact` has
        rewritten since can't be replaced.
        """
        if self.is_committed(tag):
            return self.head().number
        log = self.commits()
        merge = log and log.where(F.col("tag") == merged_tag).first()
        head = self.head()
        if not merge or merge["paths"][-1] not in head.paths[:head.merged]:
            raise ValueError(f"no merge {merged_tag} to replace in {self.root}")
        folder = self._write(df)
        paths = [folder if p == merge["paths"][-1] else p for p in head.paths]
        keys = self._folders(paths[:head.merged]).select(*KEY).distinct().count()
        rest = self._folders(paths[head.merged:]).count() if paths[head.merged:] else 0
        return self._commit(Version(head.number + 1, paths, head.merged, keys + rest), tag, None)

    def append(self, df: DataFrame, tag: str | None = None, files: list[str] | None = None) -> int:
        """Add `df`'s rows to the table as a new version, all kept; returns the version."""
        head, before = self.head(), self.rows()
        folder = self._write(df)
        return self._commit(Version(head.number + 1, [*head.paths, folder], head.merged,
                                    before + self._folders([folder]).count()), tag, files)

    def compact(self) -> int:
        """Rewrite the table into one folder, so that reads need no merge; returns the version."""
        return self.publish(self.read(), f"compact-{uuid.uuid4().hex}")

    def remove_old_versions(self) -> list[str]:
        """Delete what only earlier versions use, of the folders this store wrote itself.

        Returns the deleted folders. Folders of other runs, and the tables that
        the store began with, are never touched.
        """
        unused = sorted(self._written - set(self.head().paths))
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in unused:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(folder)
        return unused


class LedgerStore:
    """Processed file names: an optional base ledger plus appended entries."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path

    @property
    def entries_path(self) -> str:
        return f"{self.root}/ledger"

    def _appended(self) -> DataFrame | None:
        schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("run", T.StringType())])
        return _read_or_none(self.spark, self.entries_path, schema)

    def read(self) -> DataFrame:
        """id, filename, processed_at of every entry."""
        parts = []
        if self.base_path:
            parts.append(self.spark.read.parquet(self.base_path)
                         .select("id", "filename", "processed_at"))
        appended = self._appended()
        if appended is not None:
            parts.append(appended.select("id", "filename", "processed_at"))
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def create_if_absent(self) -> None:
        """Write an empty ledger, unless there is one."""
        if not self.base_path and self._appended() is None:
            schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("run", T.StringType())])
            self.spark.createDataFrame([], schema).write.parquet(self.entries_path)

    def has_run(self, run: str) -> bool:
        appended = self._appended()
        return appended is not None and appended.where(F.col("run") == run).limit(1).count() > 0

    def settle(self, table: TableStore) -> None:
        """Record the files of committed loads whose run ended before its ledger write."""
        log = table.commits()
        if log is None:
            return
        loads = log.where(F.size("files") > 0).select("tag", "files")
        appended = self._appended()
        if appended is not None:
            loads = loads.join(appended.select(F.col("run").alias("tag")), "tag", "left_anti")
        for row in loads.collect():
            names = self.spark.createDataFrame([(f,) for f in row["files"]], "base_name string")
            self.record(names, row["tag"])

    def record(self, names: DataFrame, run: str) -> None:
        """Append one entry per distinct `base_name` that the ledger lacks, once per run tag.

        Entry ids continue after the largest id in the ledger.
        """
        if self.has_run(run):
            return
        known = self.read()
        top = known.agg(F.max("id")).first()[0] or 0
        # Names of one run are file names, a short list; the window numbering
        # them runs in one task on purpose, to give consecutive ids.
        order = F.row_number().over(Window.orderBy("filename"))
        entries = (names.select(F.col("base_name").alias("filename")).distinct()
                   .join(known.select("filename"), "filename", "left_anti")
                   .withColumn("id", (F.lit(top) + order).cast("bigint"))
                   .withColumn("processed_at", F.localtimestamp())
                   .withColumn("run", F.lit(run))
                   .select("id", "filename", "processed_at", "run"))
        entries.coalesce(1).write.mode("append").parquet(self.entries_path)


def new_tag() -> str:
    """A unique tag for one run."""
    return uuid.uuid4().hex
