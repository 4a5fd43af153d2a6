"""Incremental load: new landing objects merged into the stored table.

One run does, in order:

1. pick the objects to read: loadable objects whose base name the ledger has
   never recorded (or every loadable object for a rebuild or a full merge);
2. read their text records, optionally only the first N of each object;
3. convert them and write the batch with each record's violations (invalid
   records stay there with their original text, set aside, and are never
   merged);
4. add the newest valid row per key to the stored table as a new version. The
   rows stored before are not rewritten; reading the table picks the newest;
5. record each loaded base name once in the ledger.

A failure before the new version is committed leaves the table as it was, and
a rerun loads the same objects again. The commit names the files it holds, so
after a failure between steps 4 and 5 the next run first records these names
and doesn't load them twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from impressa.operators.conform import conform
from impressa.operators.dedup import keep_latest
from impressa.operators.ledger import new_objects
from impressa.plans.store import LedgerStore, TableStore, new_tag
from impressa.schema import FACT_NAMES, RAW_COLUMNS
from impressa.sources.landing import loadable_objects, with_file_identity

# Reads the text records (object_id, 49 text fields, missing-value markers
# already NULL) of the objects in the given listing rows; with a second argument
# True also their positions (line_no).
TextSource = Callable[..., DataFrame]


@dataclass
class RunSummary:
    """Counts one run reports."""

    objects_listed: int = 0
    objects_new: int = 0
    objects_skipped: int = 0
    records_read: int = 0
    records_invalid: int = 0
    rows_merged: int = 0
    rows_kept: int = 0
    duplicates: int = 0
    version: int = 0
    tag: str = ""
    extra: dict = field(default_factory=dict)

    def as_row(self) -> dict:
        return {k: getattr(self, k) for k in (
            "objects_listed", "objects_new", "objects_skipped", "records_read",
            "records_invalid", "rows_merged", "rows_kept", "duplicates")}


def run_load(spark: SparkSession, listing: DataFrame, read_text: TextSource,
             table: TableStore, ledger: LedgerStore, *,
             use_ledger: bool = True, use_history: bool = True,
             first_rows: int | None = None, deduplicate: bool = True,
             objects: DataFrame | None = None, tag: str | None = None,
             batch_root: str | None = None,
             before_merge: Callable[[DataFrame, TableStore], None] | None = None) -> RunSummary:
    """Run one load and return its counts.

    `use_ledger=False` reads every loadable object (rebuild, full merge);
    `use_history=False` ignores the stored table (rebuild); `first_rows=N`
    keeps the first N records of each object, before validation;
    `deduplicate=False` appends without merging; `objects` replaces the
    object selection (for example one day of a catch-up); `before_merge` is
    called with the valid records and the table they are about to enter.
    """
    tag = tag or new_tag()
    summary = RunSummary(tag=tag)
    ledger.settle(table)
    if table.is_committed(tag):
        # A replay of a run that already published (a restarted micro-batch).
        summary.version = table.head().number
        return summary
    identified = with_file_identity(listing)
    listed = identified.agg(F.count(F.lit(1)).alias("n"),
                            F.count(F.when(F.col("format").isNull(), 1)).alias("skipped")).first()
    summary.objects_listed, summary.objects_skipped = int(listed["n"]), int(listed["skipped"])

    if objects is None:
        objects = new_objects(listing, ledger.read()) if use_ledger else loadable_objects(listing)
    objects = objects.select("object_id", "path", "base_name", "layout", "header",
                             "created_at").cache()
    summary.objects_new = objects.count()

    text = read_text(objects, True) if first_rows is not None else read_text(objects)
    if first_rows is not None:
        text = text.where(F.col("line_no") <= first_rows)
    conformed = conform(text, with_text=True)

    # The converted batch is written once, and the merge reads the valid rows
    # back, so files are parsed and converted once and a lost executor
    # recomputes from this table. Each attempt has a folder of its own: one
    # that a killed run left behind is in nobody's way.
    read_obs = Observation(f"read_{tag}")
    batch_path = f"{batch_root or table.root + '/batches'}/{tag}-{new_tag()}"
    (conformed.observe(read_obs,
                       F.count(F.lit(1)).alias("records_read"),
                       F.count(F.when(F.size("violations") > 0, 1)).alias("records_invalid"))
     .write.mode("errorifexists").parquet(batch_path))
    q = read_obs.get
    summary.records_read, summary.records_invalid = int(q["records_read"]), int(q["records_invalid"])
    summary.extra["batch_path"] = batch_path

    staged = spark.read.parquet(batch_path)
    valid = staged.where(F.size("violations") == 0).select(*FACT_NAMES)
    files = [r["base_name"] for r in objects.select("base_name").distinct().collect()]
    if before_merge:
        before_merge(valid, table)
    before = table.rows() if use_history else 0
    if not deduplicate:
        summary.version = table.append(valid, tag, files)
    elif use_history:
        summary.version = table.merge(keep_latest(valid), tag, files)
    else:
        summary.version = table.publish(keep_latest(valid), tag, files)
    summary.rows_merged = before + summary.records_read - summary.records_invalid
    summary.rows_kept = table.rows()
    summary.duplicates = summary.rows_merged - summary.rows_kept

    ledger.record(objects.select("base_name"), tag)
    objects.unpersist()
    return summary


def repair_event_times(spark: SparkSession, table: TableStore, batch_path: str) -> str:
    """Merge a load's records whose only fault is an unreadable event time.

    Their time becomes the wall-clock time that their `timeusec2` gives, if it
    lies in the years 1 to 9999. The records still set aside are written, with
    violations and text, to the folder that is returned.
    """
    aside = spark.read.parquet(batch_path).where(F.size("violations") > 0)
    micros, day = F.col("timeusec2"), 86_400_000_000
    mendable = ((F.array_join("violations", ",") == "bad_value:time")
                & F.coalesce(micros.between(-62_135_596_800_000_000, 253_402_300_799_999_999), F.lit(False)))
    since = F.make_dt_interval(F.floor(micros / F.lit(day).cast("decimal(20,0)")).cast("int"), F.lit(0),
                               F.lit(0), (F.pmod(micros, F.lit(day)) / F.lit(1_000_000).cast(
                                   "decimal(7,0)")).cast("decimal(18,6)"))
    time = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since
    mended = aside.where(mendable).withColumn("time", time).select(*FACT_NAMES)
    table.merge(keep_latest(mended), f"repair-{batch_path.rpartition('/')[2]}")
    rest = f"{batch_path}-rest-{new_tag()}"
    aside.where(~mendable).write.parquet(rest)
    return rest


def withdraw_faulty_files(spark: SparkSession, table: TableStore, batch_path: str, load_tag: str,
                          percent: int = 1) -> int:
    """Take all records of a load's faulty files out of the table; returns the version.

    A file is faulty if more than `percent` % of its records break a constraint.
    Rows that only its records had displaced come back. The ledger keeps the
    files' names, so they aren't loaded again.
    """
    staged = spark.read.parquet(batch_path)
    broken = F.count_if(F.size("violations") > 0)
    faulty = (staged.groupBy("object_id").agg(broken.alias("broken"), F.count(F.lit(1)).alias("records"))
              .where(100 * F.col("broken") > percent * F.col("records")))
    sound = staged.where(F.size("violations") == 0).join(faulty, "object_id", "left_anti")
    return table.replace_merged(load_tag, keep_latest(sound.select(*FACT_NAMES)), f"withdraw-{load_tag}")


def staged_source(raw: DataFrame) -> TextSource:
    """A text source over a staged text table (every record of every object)."""
    from impressa.sources.landing import staged_text_records

    def read(objects: DataFrame, line_numbers: bool = True) -> DataFrame:
        return staged_text_records(objects, raw).select("object_id", "line_no", *RAW_COLUMNS)

    return read


def summary_frame(spark: SparkSession, summary: RunSummary) -> DataFrame:
    """The run's counts as a one-row frame (all bigint)."""
    row = summary.as_row()
    return spark.createDataFrame([tuple(row.values())],
                                 ", ".join(f"{k} bigint" for k in row))
