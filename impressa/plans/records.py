"""Jobs over landed records: conversion, checks, profiles and merge analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions import parse_event_time as parse_time_expr
from impressa.functions import parse_flag
from impressa.operators import conform as conform_ops
from impressa.operators import merge as merge_ops
from impressa.operators import profiles
from impressa.operators.dedup import keep_latest
from impressa.operators.ledger import new_objects
from impressa.plans import inputs
from impressa.schema import FACT_NAMES, FLAG_COLUMNS, RAW_COLUMNS


def _valid(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("violations") == 0).drop("violations")


def _new_batch(spark: SparkSession, data_dir: str, keep=("object_id", "line_no")) -> DataFrame:
    """Valid typed records of objects the ledger has not recorded."""
    return _valid(conform_ops.conform(inputs.new_text_records(spark, data_dir), list(keep)))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records of new objects: path, line_no, violations and their text.

    These are the records a load sets aside; their original text shows what a
    delivery has to fix.
    """
    checked = conform_ops.conform(inputs.new_text_records(spark, data_dir),
                                  ["object_id", "path", "line_no"], with_text=True)
    return (checked.where(F.size("violations") > 0)
            .select("object_id", "path", "line_no", "violations",
                    *[F.col(f"original.{c}").alias(c) for c in RAW_COLUMNS]))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ops.conform_to_schema(inputs.text_records(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.text_records(spark, data_dir).select(
        "object_id", "line_no", parse_time_expr("time").alias("time"))


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.text_records(spark, data_dir).select(
        "object_id", "line_no", *[parse_flag(c).alias(c) for c in FLAG_COLUMNS])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ops.check_constraints(inputs.text_records(spark, data_dir))


def violations_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.violations_by_rule(inputs.conformed_records(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rows_per_file(inputs.listing(spark, data_dir),
                                  inputs.conformed_records(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    conformed = inputs.conformed_records(spark, data_dir, ("object_id", "created_at"))
    return profiles.late_arrival_profile(_valid(conformed))


def top_keys_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_keys_by_records(_valid(inputs.conformed_records(spark, data_dir)))


def key_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = _valid(inputs.conformed_records(spark, data_dir)).select(*FACT_NAMES)
    return profiles.key_version_counts(landed.unionByName(inputs.stored(spark, data_dir)))


def approx_distinct_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_keys_per_day(
        _valid(inputs.conformed_records(spark, data_dir)))


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest row per key among the valid records of every loadable object."""
    return keep_latest(_valid(inputs.conformed_records(spark, data_dir)).select(*FACT_NAMES))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ops.duplicate_count(_new_batch(spark, data_dir), inputs.stored(spark, data_dir))


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ops.merge_outcome_counts(_new_batch(spark, data_dir),
                                          inputs.stored(spark, data_dir))


def stale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ops.stale_records(_new_batch(spark, data_dir), inputs.stored(spark, data_dir))


def duplicates_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    fresh = new_objects(inputs.listing(spark, data_dir), inputs.ledger(spark, data_dir))
    return merge_ops.duplicates_per_file(_new_batch(spark, data_dir),
                                         inputs.stored(spark, data_dir), fresh)


# Reference SQL (DuckDB); the common table expressions are in
# `impressa.plans.inputs.CONFORMED_RECORDS_CTE`.

def _with(body: str) -> str:
    """Prefix the shared CTEs; a body starting with `,` adds more CTEs first."""
    from impressa.plans.inputs import CONFORMED_RECORDS_CTE
    return f"WITH {CONFORMED_RECORDS_CTE}\n{body.lstrip()}"


def _fact_list() -> str:
    return ", ".join(FACT_NAMES)


CONFORM_TO_SCHEMA_SQL = _with(f"SELECT object_id, line_no, {_fact_list()} FROM conformed")

PARSE_EVENT_TIME_SQL = _with("SELECT object_id, line_no, time FROM conformed")

COERCE_FLAGS_SQL = _with(
    "SELECT object_id, line_no, " + ", ".join(FLAG_COLUMNS) + " FROM conformed")

QUARANTINED_RECORDS_SQL = _with(
    "SELECT t.object_id, t.path, t.line_no, c.violations, "
    + ", ".join(f"t.{c}" for c in RAW_COLUMNS)
    + " FROM texts t JOIN conformed c ON c.object_id = t.object_id AND c.line_no = t.line_no"
    " WHERE len(c.violations) > 0 AND t.object_id IN (SELECT object_id FROM new_objects)")

CHECK_CONSTRAINTS_SQL = _with(
    "SELECT object_id, line_no, violations FROM conformed WHERE len(violations) > 0")

VIOLATIONS_BY_RULE_SQL = _with("""
SELECT object_id, violation, count(*) AS records
FROM (SELECT object_id, unnest(violations) AS violation FROM conformed)
GROUP BY 1, 2""")

ROWS_PER_FILE_SQL = _with("""
SELECT l.object_id, l.path,
       count(c.object_id) AS records,
       count(c.object_id) FILTER (WHERE len(c.violations) = 0) AS valid_records,
       count(c.object_id) FILTER (WHERE len(c.violations) > 0) AS invalid_records,
       min(c.time) FILTER (WHERE len(c.violations) = 0) AS min_time,
       max(c.time) FILTER (WHERE len(c.violations) = 0) AS max_time
FROM loadable l LEFT JOIN conformed c ON c.object_id = l.object_id
GROUP BY l.object_id, l.path""")

LATE_ARRIVAL_PROFILE_SQL = _with("""
, lags AS (
  SELECT CAST(time AS DATE) AS day,
         (epoch_us(created_at) - epoch_us(time)) / 60000000.0 AS lag
  FROM valid WHERE time IS NOT NULL),
ranked AS (
  SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS r,
         count(*) OVER (PARTITION BY day) AS n
  FROM lags)
SELECT day, max(n) AS records,
       max(lag) FILTER (WHERE r = CAST(ceil(n * 0.5) AS BIGINT)) AS lag_p50_minutes,
       max(lag) FILTER (WHERE r = CAST(ceil(n * 0.95) AS BIGINT)) AS lag_p95_minutes,
       max(lag) AS lag_max_minutes
FROM ranked GROUP BY day""")

TOP_KEYS_BY_RECORDS_SQL = _with("""
, counts AS (SELECT orderid, lineitemid, keypart, count(*) AS records FROM valid GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank FROM counts)
SELECT * FROM ranked WHERE rank <= 20""")

KEY_VERSION_COUNTS_SQL = _with(f"""
, rows_ AS (SELECT {_fact_list()} FROM valid UNION ALL SELECT {_fact_list()} FROM ad_data)
SELECT orderid, lineitemid, keypart, count(*) AS rows, count(DISTINCT time) AS distinct_times,
       max(time) AS latest_time
FROM rows_ GROUP BY 1, 2, 3 HAVING count(*) >= 2""")


def _dedup_sql() -> str:
    from impressa.plans.inputs import duck_newest_row_sql
    return _with(duck_newest_row_sql("SELECT * FROM valid"))


DEDUP_KEEP_LATEST_SQL = _dedup_sql()

DUPLICATE_COUNT_SQL = _with("""
SELECT (SELECT count(*) FROM new_valid) + (SELECT count(*) FROM ad_data)
     - (SELECT count(*) FROM (SELECT DISTINCT orderid, lineitemid, keypart FROM new_valid
                              UNION SELECT DISTINCT orderid, lineitemid, keypart FROM ad_data))
       AS duplicates""")


def _merge_outcome_sql() -> str:
    from impressa.plans.inputs import duck_newest_row_sql
    facts = _fact_list()
    winners = duck_newest_row_sql(
        f"SELECT {facts} FROM new_valid UNION ALL SELECT {facts} FROM ad_data")
    stored_best = duck_newest_row_sql(f"SELECT {facts} FROM ad_data")
    same = " AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in FACT_NAMES)
    return _with(f"""
, winners AS ({winners}),
stored_best AS ({stored_best}),
batch_keys AS (SELECT DISTINCT orderid, lineitemid, keypart FROM new_valid),
outcomes AS (
  SELECT CASE WHEN s.orderid IS NULL THEN 'inserted'
              WHEN b.orderid IS NULL THEN 'untouched'
              WHEN {same} THEN 'kept' ELSE 'replaced' END AS outcome
  FROM winners w
  LEFT JOIN stored_best s ON w.orderid = s.orderid AND w.lineitemid = s.lineitemid
                          AND w.keypart = s.keypart
  LEFT JOIN batch_keys b ON w.orderid = b.orderid AND w.lineitemid = b.lineitemid
                         AND w.keypart = b.keypart)
SELECT outcome, count(*) AS keys FROM outcomes GROUP BY outcome""")


MERGE_OUTCOME_COUNTS_SQL = _merge_outcome_sql()

STALE_RECORDS_SQL = _with("""
, stored_best AS (
  SELECT orderid, lineitemid, keypart, time AS stored_time, impressionid AS stored_id FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid, lineitemid, keypart
                                 ORDER BY time DESC NULLS LAST, impressionid DESC NULLS LAST) rn
    FROM ad_data) WHERE rn = 1)
SELECT b.object_id, b.line_no, b.orderid, b.lineitemid, b.keypart, b.time, s.stored_time
FROM new_valid b JOIN stored_best s
  ON b.orderid = s.orderid AND b.lineitemid = s.lineitemid AND b.keypart = s.keypart
WHERE (b.time IS NULL AND s.stored_time IS NOT NULL) OR b.time < s.stored_time
   OR (b.time IS NOT DISTINCT FROM s.stored_time
       AND ((b.impressionid IS NULL AND s.stored_id IS NOT NULL) OR b.impressionid < s.stored_id))
""")

DUPLICATES_PER_FILE_SQL = _with("""
, rows_ AS (SELECT orderid, lineitemid, keypart, time, impressionid FROM new_valid
            UNION ALL SELECT orderid, lineitemid, keypart, time, impressionid FROM ad_data),
best AS (
  SELECT orderid, lineitemid, keypart, time AS best_time, impressionid AS best_id FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid, lineitemid, keypart
                                 ORDER BY time DESC NULLS LAST, impressionid DESC NULLS LAST) rn
    FROM rows_) WHERE rn = 1),
flagged AS (
  SELECT b.object_id,
         ((b.time IS NULL AND s.best_time IS NOT NULL) OR b.time < s.best_time
          OR (b.time IS NOT DISTINCT FROM s.best_time
              AND ((b.impressionid IS NULL AND s.best_id IS NOT NULL)
                   OR b.impressionid < s.best_id))) AS superseded
  FROM new_valid b JOIN best s
    ON b.orderid = s.orderid AND b.lineitemid = s.lineitemid AND b.keypart = s.keypart)
SELECT o.object_id, o.path, count(f.object_id) AS records_valid,
       count(f.object_id) FILTER (WHERE f.superseded) AS records_superseded
FROM new_objects o LEFT JOIN flagged f ON f.object_id = o.object_id
GROUP BY o.object_id, o.path""")
