"""Jobs that look for patterns in the stored table and the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from impressa.operators import combinations, outliers, running, sketches
from impressa.operators.conform import valid_records
from impressa.plans import inputs
from impressa.plans.store import TableStore
from impressa.session import fresh_dir


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored impression with all revenue up to its time."""
    return running.running_revenue(inputs.stored(spark, data_dir))


def unusual_revenue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose revenue is far from what is usual at that time of the day."""
    return outliers.unusual_revenue_hours(inputs.stored(spark, data_dir))


def targeting_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting entries that stand together in a thousandth of the stored rows or more."""
    return combinations.targeting_combinations(inputs.stored(spark, data_dir))


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landed records with constraint violations have in common."""
    return combinations.violation_hotspots(inputs.conformed_records(spark, data_dir, ("layout",)))


def impressions_in_any_period(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct impressions of every period of days, from stored daily summaries.

    Later loads append summaries of their records to the same store; a record
    that is summarised twice changes nothing.
    """
    store = TableStore(spark, warehouse or fresh_dir(spark, "daily-summaries"),
                       schema=T.StructType.fromDDL(sketches.SUMMARY_SCHEMA))
    store.append(sketches.daily_summaries(valid_records(inputs.text_records(spark, data_dir))))
    return sketches.impressions_in_any_period(store.read())


# Reference SQL (DuckDB) for these jobs.

RUNNING_REVENUE_SQL = """
SELECT orderid, lineitemid, keypart, time, estimatedbackfillrevenue,
       coalesce(sum(estimatedbackfillrevenue) OVER (ORDER BY time NULLS LAST RANGE UNBOUNDED PRECEDING), 0)
         AS running_revenue
FROM ad_data"""

UNUSUAL_REVENUE_HOURS_SQL = """
WITH hours AS (
  SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, sum(estimatedbackfillrevenue) AS total
  FROM ad_data WHERE time IS NOT NULL GROUP BY 1, 2 HAVING isfinite(total)),
placed AS (SELECT *, median(total) OVER (PARTITION BY hour) AS usual FROM hours),
spread AS (SELECT *, median(abs(total - usual)) OVER (PARTITION BY hour) AS spread FROM placed)
SELECT date, hour, total AS total_backfill_revenue, usual AS usual_revenue FROM spread
WHERE abs(total - usual) > 5 * spread AND abs(total - usual) > 1e-9 * abs(usual)"""

TARGETING_COMBINATIONS_SQL = """
WITH RECURSIVE numbered AS (
  SELECT row_number() OVER () AS id, estimatedbackfillrevenue AS revenue, keypart FROM ad_data),
entries AS (
  SELECT DISTINCT id, revenue, entry FROM (
    SELECT id, revenue, unnest(string_split(keypart, ';')) AS entry FROM numbered)
  WHERE entry <> ''),
frequent AS (
  SELECT * FROM entries WHERE entry IN (
    SELECT entry FROM entries GROUP BY entry HAVING 1000 * count(*) >= (SELECT count(*) FROM ad_data))),
sets AS (
  SELECT id, revenue, entry AS last, entry AS targeting, 1 AS size FROM frequent
  UNION ALL
  SELECT s.id, s.revenue, f.entry, s.targeting || ';' || f.entry, s.size + 1
  FROM sets s JOIN frequent f ON f.id = s.id AND f.entry > s.last)
SELECT targeting, count(*) AS records, sum(revenue) AS total_revenue FROM sets WHERE size > 1
GROUP BY targeting HAVING 1000 * count(*) >= (SELECT count(*) FROM ad_data)"""


def _hotspots_sql() -> str:
    names = sorted(combinations.ATTRIBUTES)
    values = ", ".join(f"{{'name': '{c}', 'value': CAST({c} AS VARCHAR)}}" for c in names)
    return f"""WITH {inputs.CONFORMED_RECORDS_CTE},
numbered AS (
  SELECT row_number() OVER () AS id, CAST(len(c.violations) > 0 AS INTEGER) AS bad, [{values}] AS attributes
  FROM conformed c JOIN (SELECT object_id, layout FROM landing_objects) USING (object_id)),
single AS (
  SELECT id, bad, a.name AS name, a.value AS value FROM (SELECT id, bad, unnest(attributes) AS a FROM numbered)
  WHERE a.value IS NOT NULL),
total AS (SELECT count(*) AS records, sum(bad) AS bad FROM numbered),
-- A combination has enough bad records only if each of its values has.
kept AS (
  SELECT * FROM single SEMI JOIN (
    SELECT name, value FROM single GROUP BY ALL
    HAVING 100 * sum(bad) >= (SELECT bad FROM total) AND sum(bad) > 0) USING (name, value)),
sets AS (
  SELECT bad, [name || '=' || value] AS s, name a1, value v1, NULL a2, NULL v2, NULL a3, NULL v3 FROM kept
  UNION ALL
  SELECT x.bad, [x.name || '=' || x.value, y.name || '=' || y.value], x.name, x.value, y.name, y.value, NULL, NULL
  FROM kept x JOIN kept y ON x.id = y.id AND x.name < y.name
  UNION ALL
  SELECT x.bad, [x.name || '=' || x.value, y.name || '=' || y.value, z.name || '=' || z.value],
         x.name, x.value, y.name, y.value, z.name, z.value
  FROM kept x JOIN kept y ON x.id = y.id AND x.name < y.name JOIN kept z ON x.id = z.id AND y.name < z.name),
counted AS (
  SELECT * EXCLUDE (bad), count(*) AS records, sum(bad) AS bad FROM sets GROUP BY ALL
  HAVING 100 * sum(bad) >= (SELECT bad FROM total) AND sum(bad) > 0)
SELECT a1, v1, a2, v2, a3, v3, records, bad FROM counted c
WHERE bad * (SELECT records FROM total) >= 2 * records * (SELECT bad FROM total)
  AND NOT EXISTS (SELECT 1 FROM counted p WHERE len(p.s) < len(c.s) AND list_has_all(c.s, p.s)
                  AND c.bad * p.records <= p.bad * c.records)"""


VIOLATION_HOTSPOTS_SQL = _hotspots_sql()

#: The exact counts; estimates lie within 5 % of them.
IMPRESSIONS_IN_ANY_PERIOD_SQL = f"""WITH {inputs.CONFORMED_RECORDS_CTE},
seen AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, orderid, lineitemid, keypart FROM valid WHERE time IS NOT NULL),
days AS (SELECT DISTINCT day FROM seen)
SELECT a.day AS first_day, b.day AS last_day,
       CAST(count(DISTINCT (orderid, lineitemid, keypart)) AS DOUBLE) AS impressions
FROM days a JOIN days b ON a.day <= b.day JOIN seen s ON s.day BETWEEN a.day AND b.day GROUP BY 1, 2"""
