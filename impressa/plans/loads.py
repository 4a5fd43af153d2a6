"""Load jobs: incremental ingest, rebuilds, full merges, appends and catch-up runs.

The stored table (`ad_data`) and the ledger (`processed_files`) of the data
folder are version 0 of a table store and a ledger store kept in a new folder
below the session's shared folder (`spark.checkpoint.dir`), or below the
`warehouse` folder given. Each job publishes what it computes there and
returns the published result read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import reports
from impressa.operators.ledger import ledger_entries_after, new_objects
from impressa.plans import inputs
from impressa.plans.ingest import (
    RunSummary,
    repair_event_times,
    run_load,
    staged_source,
    summary_frame,
)
from impressa.plans.ingest import withdraw_faulty_files as withdraw_files
from impressa.plans.store import LedgerStore, TableStore
from impressa.session import fresh_dir
from impressa.sources.landing import loadable_objects

BeforeMerge = Callable[[dt.date, DataFrame | None, TableStore], None]


def open_stores(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                label: str = "load", with_state: bool = True) -> tuple[TableStore, LedgerStore]:
    """Table and ledger stores seeded with the folder's stored table and ledger."""
    root = warehouse or fresh_dir(spark, label)
    table = TableStore(spark, root,
                       [inputs.table_path(data_dir, "ad_data")] if with_state else None)
    ledger = LedgerStore(spark, root,
                         inputs.table_path(data_dir, "processed_files") if with_state else None)
    return table, ledger


def _load(spark: SparkSession, data_dir: str, warehouse: str | None, label: str,
          with_state: bool = True, **kwargs) -> tuple[RunSummary, TableStore, LedgerStore]:
    table, ledger = open_stores(spark, data_dir, warehouse, label, with_state)
    listing = inputs.listing(spark, data_dir)
    summary = run_load(spark, listing, staged_source(inputs.raw_text(spark, data_dir)),
                       table, ledger, **kwargs)
    return summary, table, ledger


def merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table the next incremental load would publish, computed without writing.

    Valid records of the objects the ledger has not recorded, merged with the
    stored table, newest row per key.
    """
    from impressa.operators.conform import valid_records
    from impressa.operators.dedup import keep_latest, union_with_history
    fresh = valid_records(inputs.new_text_records(spark, data_dir))
    return keep_latest(union_with_history(fresh, inputs.stored(spark, data_dir)))


def ingest_new_files(spark: SparkSession, data_dir: str, warehouse: str | None = None
                     ) -> DataFrame:
    """One incremental load; returns the published table."""
    _, table, _ = _load(spark, data_dir, warehouse, "ingest")
    return table.read()


def ingest_run_summary(spark: SparkSession, data_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """The counts one incremental load reports, as one row."""
    summary, _, _ = _load(spark, data_dir, warehouse, "ingest")
    return summary_frame(spark, summary)


def load_first_rows_per_file(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             first_rows: int = 1000) -> DataFrame:
    """The incremental load reading only the first records of each new object."""
    _, table, _ = _load(spark, data_dir, warehouse, "first-rows", first_rows=first_rows)
    return table.read()


def rebuild_from_landing(spark: SparkSession, data_dir: str, warehouse: str | None = None
                         ) -> DataFrame:
    """Rebuild the table from every loadable object, ignoring ledger and history."""
    _, table, _ = _load(spark, data_dir, warehouse, "rebuild", with_state=False,
                        use_ledger=False, use_history=False)
    return table.read()


def merge_all_landed(spark: SparkSession, data_dir: str, warehouse: str | None = None
                     ) -> DataFrame:
    """Merge every loadable object into the stored table, whatever the ledger says."""
    _, table, _ = _load(spark, data_dir, warehouse, "merge-all", use_ledger=False)
    return table.read()


def append_table(spark: SparkSession, data_dir: str, warehouse: str | None = None
                 ) -> DataFrame:
    """Append valid records of new objects to the stored table, without merging."""
    _, table, _ = _load(spark, data_dir, warehouse, "append", deduplicate=False)
    return table.read()


def record_processed_files(spark: SparkSession, data_dir: str, warehouse: str | None = None
                           ) -> DataFrame:
    """Run a load, then count ledger entries per file name afterwards."""
    _, _, ledger = _load(spark, data_dir, warehouse, "ledger")
    return ledger.read().groupBy("filename").agg(F.count(F.lit(1)).alias("entries"))


def planned_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """filename, entries the ledger would hold once the new objects are recorded."""
    listing = inputs.listing(spark, data_dir)
    ledger = inputs.ledger(spark, data_dir)
    return ledger_entries_after(ledger, new_objects(listing, ledger))


def catch_up_daily_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None
                        ) -> DataFrame:
    """Replay the landing zone as one load per upload day, in day order; its counts per day."""
    return daily_runs(spark, data_dir, warehouse)[0]


def remove_old_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None
                        ) -> DataFrame:
    """Catch up in daily runs, compact the table, and delete what only older versions used."""
    _, table = daily_runs(spark, data_dir, warehouse)
    table.compact()
    table.remove_old_versions()
    return table.read()


def create_table_if_absent(spark: SparkSession, data_dir: str, warehouse: str | None = None
                           ) -> DataFrame:
    """Create the impression table and its ledger in a new store, fill the table, create again."""
    table, ledger = open_stores(spark, data_dir, warehouse, "create", with_state=False)
    for rows in (inputs.stored(spark, data_dir), None):
        table.create_if_absent()
        ledger.create_if_absent()
        if rows is not None:
            table.append(rows)
    return table.read()


def repair_quarantine(spark: SparkSession, data_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """One load, then its records with an unreadable event time mended and merged."""
    summary, table, _ = _load(spark, data_dir, warehouse, "repair")
    repair_event_times(spark, table, summary.extra["batch_path"])
    return table.read()


def withdraw_faulty_files(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One load, then the table without the records of its faulty files."""
    summary, table, _ = _load(spark, data_dir, warehouse, "withdraw")
    withdraw_files(spark, table, summary.extra["batch_path"], summary.tag)
    return table.read()


def daily_runs(spark: SparkSession, data_dir: str, warehouse: str | None,
               before_merge: BeforeMerge | None = None) -> tuple[DataFrame, TableStore]:
    """The counts of one load per upload day, and the table after the last.

    Each day's run reads the loadable objects created that day whose base
    name no earlier run or ledger entry holds, publishes its table, then
    records its names. The days are a short list of control steps; all data
    work inside a run is distributed. `before_merge` is called each day with
    the day, the records about to be merged and the table before them; on days
    without new objects with None instead of records.
    """
    table, ledger = open_stores(spark, data_dir, warehouse, "catch-up")
    listing = inputs.listing(spark, data_dir)
    source = staged_source(inputs.raw_text(spark, data_dir))
    days = [r["d"] for r in listing.select(F.to_date("created_at").alias("d"))
            .distinct().orderBy("d").collect()]
    rows = []
    for day in days:
        todays = loadable_objects(listing).where(F.to_date("created_at") == F.lit(day))
        fresh = todays.join(ledger.read().select(F.col("filename").alias("base_name")),
                            "base_name", "left_anti")
        if rows and fresh.limit(1).count() == 0:
            # Nothing new that day: the published table (merged by an earlier
            # run) stays as it is.
            rows.append((day, 0, 0, 0, rows[-1][4]))
            if before_merge:
                before_merge(day, None, table)
            continue
        s = run_load(spark, listing, source, table, ledger, objects=fresh,
                     before_merge=before_merge and partial(before_merge, day))
        rows.append((day, s.objects_new, s.records_read - s.records_invalid,
                     s.duplicates, s.rows_kept))
    return spark.createDataFrame(
        rows, "run_day date, objects_loaded bigint, records_valid bigint, "
              "duplicates bigint, table_rows bigint"), table


def load_and_report(spark: SparkSession, data_dir: str, warehouse: str | None = None
                    ) -> DataFrame:
    """The whole run: one load, then four reports over the published table.

    All reports stand in one frame, told apart by `report`, with NULL in the
    columns a report doesn't have: `records_per_day_hour` and
    `revenue_per_day_hour` (day, hour), `buyer_summary` (buyer) and
    `advertiser_device_categories` (advertiser, device_category). One more
    row, `duplicates_removed`, counts the rows that the load's merge dropped.
    """
    summary, table, _ = _load(spark, data_dir, warehouse, "load-report")
    published = table.read()
    revenue = reports.revenue_per_day_hour(published).withColumnsRenamed(
        {"date": "day", "total_backfill_revenue": "total_revenue"})
    parts = {
        "records_per_day_hour": reports.records_per_day_hour(published),
        "revenue_per_day_hour": revenue,
        "buyer_summary": reports.buyer_summary(published),
        "advertiser_device_categories": reports.advertiser_device_categories(published),
        "duplicates_removed": spark.createDataFrame([(summary.duplicates,)], "record_count bigint"),
    }
    out = spark.createDataFrame([], "report string, day date, hour int, buyer string, "
                                    "advertiser string, device_category string, "
                                    "record_count bigint, total_revenue double")
    for name, report in parts.items():
        out = out.unionByName(report.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return out


# Reference SQL (DuckDB); the shared CTEs are in
# `impressa.plans.inputs.CONFORMED_RECORDS_CTE`.

def _with(body: str) -> str:
    from impressa.plans.inputs import CONFORMED_RECORDS_CTE
    return f"WITH {CONFORMED_RECORDS_CTE}\n{body.lstrip()}"


def _newest(source: str) -> str:
    from impressa.plans.inputs import duck_newest_row_sql
    return duck_newest_row_sql(source)


def _facts() -> str:
    from impressa.schema import FACT_NAMES
    return ", ".join(FACT_NAMES)


INGEST_NEW_FILES_SQL = _with(_newest(
    f"SELECT {_facts()} FROM new_valid UNION ALL SELECT {_facts()} FROM ad_data"))

LOAD_FIRST_ROWS_PER_FILE_SQL = _with(_newest(
    f"SELECT {_facts()} FROM new_valid WHERE line_no <= 1000 "
    f"UNION ALL SELECT {_facts()} FROM ad_data"))

REBUILD_FROM_LANDING_SQL = _with(_newest(f"SELECT {_facts()} FROM valid"))

MERGE_ALL_LANDED_SQL = _with(_newest(
    f"SELECT {_facts()} FROM valid UNION ALL SELECT {_facts()} FROM ad_data"))

APPEND_TABLE_SQL = _with(
    f"SELECT {_facts()} FROM ad_data UNION ALL SELECT {_facts()} FROM new_valid")

INGEST_RUN_SUMMARY_SQL = _with(f"""
SELECT *, rows_merged - rows_kept AS duplicates FROM (
SELECT (SELECT count(*) FROM landing_objects) AS objects_listed,
       (SELECT count(*) FROM new_objects) AS objects_new,
       (SELECT count(*) FROM landing_objects) - (SELECT count(*) FROM loadable) AS objects_skipped,
       (SELECT count(*) FROM conformed WHERE object_id IN (SELECT object_id FROM new_objects))
         AS records_read,
       (SELECT count(*) FROM conformed WHERE object_id IN (SELECT object_id FROM new_objects)
          AND len(violations) > 0) AS records_invalid,
       (SELECT count(*) FROM new_valid) + (SELECT count(*) FROM ad_data) AS rows_merged,
       (SELECT count(*) FROM ({_newest(
           f"SELECT {_facts()} FROM new_valid UNION ALL SELECT {_facts()} FROM ad_data")}))
         AS rows_kept)""")

RECORD_PROCESSED_FILES_SQL = _with("""
SELECT filename, count(*) AS entries FROM (
  SELECT filename FROM processed_files
  UNION ALL SELECT DISTINCT base_name AS filename FROM new_objects)
GROUP BY filename""")

_MENDED = ("TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(timeusec2)")
REPAIR_QUARANTINE_SQL = _with(_newest(
    f"SELECT {_facts()} FROM new_valid UNION ALL SELECT {_facts()} FROM ad_data UNION ALL "
    f"SELECT {_facts().replace('time, ', _MENDED + ' AS time, ', 1)} FROM conformed "
    "WHERE violations = ['bad_value:time'] AND object_id IN (SELECT object_id FROM new_objects) "
    "AND timeusec2 BETWEEN -62135596800000000 AND 253402300799999999"))

REMOVE_OLD_VERSIONS_SQL = _with(_newest(f"""SELECT {_facts()} FROM ad_data UNION ALL
SELECT {_facts()} FROM new_valid WHERE object_id IN (
  SELECT o.object_id FROM new_objects o WHERE CAST(o.created_at AS DATE) = (
    SELECT min(CAST(p.created_at AS DATE)) FROM new_objects p WHERE p.base_name = o.base_name))"""))

WITHDRAW_FAULTY_FILES_SQL = _with(f""",
faulty AS (
  SELECT object_id FROM conformed GROUP BY object_id
  HAVING 100 * count(*) FILTER (len(violations) > 0) > count(*))
{_newest(f"SELECT {_facts()} FROM new_valid WHERE object_id NOT IN (SELECT object_id FROM faulty) "
         f"UNION ALL SELECT {_facts()} FROM ad_data")}""")

# Further common table expressions for daily runs: a base name is loaded on the
# first upload day of its loadable objects (objects of that name created that
# day are all read).
DAILY_LOADS_CTE = """
, days AS (SELECT DISTINCT CAST(created_at AS DATE) AS run_day FROM landing_objects),
eligible AS (
  SELECT *, CAST(created_at AS DATE) AS day FROM loadable o
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.filename = o.base_name)),
loaded AS (
  SELECT * FROM eligible e
  WHERE e.day = (SELECT min(day) FROM eligible f WHERE f.base_name = e.base_name))"""

# A key first enters the table on the first run that brings it.
CATCH_UP_DAILY_RUNS_SQL = _with(DAILY_LOADS_CTE + """,
run_records AS (
  SELECT v.orderid, v.lineitemid, v.keypart, l.day FROM valid v
  JOIN loaded l ON v.object_id = l.object_id),
first_seen AS (
  SELECT orderid, lineitemid, keypart, min(day) AS day FROM (
    SELECT orderid, lineitemid, keypart, DATE '0001-01-01' AS day FROM ad_data
    UNION ALL SELECT * FROM run_records) GROUP BY 1, 2, 3),
per_day AS (
  SELECT d.run_day,
         (SELECT count(*) FROM loaded l WHERE l.day = d.run_day) AS objects_loaded,
         (SELECT count(*) FROM run_records r WHERE r.day = d.run_day) AS records_valid,
         (SELECT count(*) FROM first_seen f WHERE f.day <= d.run_day) AS table_rows
  FROM days d)
SELECT run_day, objects_loaded, records_valid,
       records_valid + coalesce(lag(table_rows) OVER (ORDER BY run_day),
                                (SELECT count(*) FROM ad_data)) - table_rows AS duplicates,
       table_rows
FROM per_day""")
