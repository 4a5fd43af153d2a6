"""Jobs that keep what loads change: hourly figures after each run, and old states of the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.operators import figures, history
from impressa.operators.conform import valid_records
from impressa.plans import inputs
from impressa.plans.loads import DAILY_LOADS_CTE, daily_runs
from impressa.plans.store import TableStore
from impressa.schema import FACT_NAMES, KEY
from impressa.session import fresh_dir


def hourly_figures_kept_current(spark: SparkSession, data_dir: str, warehouse: str | None = None
                                ) -> DataFrame:
    """Records and revenue per hour after each daily run, kept up to date by what the run changes.

    The table is counted once, before the first run. Each run then adds its
    changes to the figures stored by the run before; of the table it reads the
    rows that the run's keys have.
    """
    store = TableStore(spark, warehouse and f"{warehouse}/hourly-figures" or fresh_dir(spark, "figures"),
                       schema=T.StructType.fromDDL(f"run_day date, {figures.FIGURES_SCHEMA}"))
    last: dt.date | None = None

    def keep(day: dt.date | None, now: DataFrame) -> None:
        nonlocal last
        store.append(now.withColumn("run_day", F.lit(day).cast("date")))
        last = day

    def follow(day: dt.date, batch: DataFrame | None, table: TableStore) -> None:
        now = store.read().where(F.col("run_day").eqNullSafe(F.lit(last).cast("date"))).drop("run_day")
        if batch is not None:
            replaced = table.read(batch.select(*KEY).distinct())
            now = figures.add_changes(now, figures.hourly_changes(batch, replaced))
        keep(day, now)

    keep(None, figures.count_hourly_figures(inputs.stored(spark, data_dir)))
    daily_runs(spark, data_dir, warehouse, before_merge=follow)
    return figures.hourly_totals(store.read().where("run_day IS NOT NULL"), "run_day")


def table_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Every version of a row, with the period in which it was current.

    The landed files are merged at their upload times, from an empty table on.
    With `moment`, only the table as it stood then, without the periods.
    """
    records = valid_records(inputs.text_records(spark, data_dir), ["created_at"])
    if moment is None:
        return history.row_versions(records)
    return history.rows_as_of(history.row_versions(records), moment)


# Reference SQL (DuckDB) for these jobs.

_FACTS = ", ".join(FACT_NAMES)
_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in
                    ["time", "impressionid", *(c for c in FACT_NAMES if c not in ("time", "impressionid"))])

HOURLY_FIGURES_KEPT_CURRENT_SQL = f"""WITH {inputs.CONFORMED_RECORDS_CTE}
{DAILY_LOADS_CTE.strip()},
arrived AS (
  SELECT {_FACTS}, DATE '0001-01-01' AS day FROM ad_data
  UNION ALL SELECT {_FACTS}, l.day FROM valid v JOIN loaded l ON v.object_id = l.object_id),
tables AS (
  SELECT d.run_day, a.time, a.estimatedbackfillrevenue AS revenue FROM days d JOIN arrived a ON a.day <= d.run_day
  QUALIFY row_number() OVER (PARTITION BY d.run_day, orderid, lineitemid, keypart ORDER BY {_NEWEST}) = 1)
SELECT run_day, CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       count(*) AS record_count, sum(revenue) AS total_backfill_revenue
FROM tables GROUP BY ALL"""

TABLE_AS_OF_SQL = f"""WITH {inputs.CONFORMED_RECORDS_CTE},
placed AS (
  SELECT created_at, {_FACTS},
         rank() OVER (PARTITION BY orderid, lineitemid, keypart ORDER BY {_NEWEST}) AS place FROM valid),
moments AS (
  SELECT DISTINCT * FROM placed
  QUALIFY place = min(place) OVER (PARTITION BY orderid, lineitemid, keypart, created_at)),
versions AS (
  SELECT * FROM moments
  QUALIFY place < coalesce(min(place) OVER (PARTITION BY orderid, lineitemid, keypart ORDER BY created_at
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1e18))
SELECT created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY orderid, lineitemid, keypart ORDER BY created_at) AS valid_to, {_FACTS}
FROM versions"""
