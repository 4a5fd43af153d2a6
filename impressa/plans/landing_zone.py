"""Jobs over the landing listing and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.operators import ledger as ops
from impressa.operators import redelivery
from impressa.plans import inputs
from impressa.schema import FACT_NAMES
from impressa.sources import landing


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_source_files(inputs.listing(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.new_files(inputs.listing(spark, data_dir), inputs.ledger(spark, data_dir))


def already_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.already_processed(inputs.listing(spark, data_dir), inputs.ledger(spark, data_dir))


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.skipped_files(inputs.listing(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ledger_reconciliation(inputs.listing(spark, data_dir),
                                     inputs.ledger(spark, data_dir))


def basename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basename_collisions(inputs.listing(spark, data_dir))


def rewritten_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rewritten_after_load(inputs.listing(spark, data_dir),
                                    inputs.ledger(spark, data_dir))


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.schema_drift_by_file(inputs.listing(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with nine tenths of their records in an earlier file, whatever their names."""
    return redelivery.redelivered_files(
        inputs.conformed_records(spark, data_dir, ("object_id", "created_at")).drop("violations"))


# Reference SQL (DuckDB) over the views `landing_objects` and `processed_files`.

_NAMED = """
named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS base_name FROM landing_objects),
typed AS (
  SELECT *, CASE WHEN suffix(base_name, '.csv.gz') THEN 'csv_gzip'
                 WHEN suffix(base_name, '.csv') THEN 'csv'
                 WHEN suffix(base_name, '.json') THEN 'json' END AS format
  FROM named)"""

LIST_SOURCE_FILES_SQL = f"WITH {_NAMED} SELECT path, base_name, format FROM typed"

NEW_FILES_SQL = f"""WITH {_NAMED}
SELECT object_id, path, base_name FROM typed t
WHERE format IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.filename = t.base_name)"""

ALREADY_PROCESSED_SQL = f"""WITH {_NAMED},
names AS (SELECT filename, count(*) AS entries, max(processed_at) AS last_processed_at
          FROM processed_files GROUP BY filename)
SELECT object_id, path, entries, last_processed_at
FROM typed t JOIN names n ON n.filename = t.base_name"""

SKIPPED_FILES_SQL = f"""WITH {_NAMED}
SELECT object_id, path,
       CASE WHEN strpos(base_name, '.') > 0 THEN substr(base_name, strpos(base_name, '.') + 1)
            ELSE '' END AS suffix
FROM typed WHERE format IS NULL"""

LEDGER_RECONCILIATION_SQL = f"""WITH {_NAMED},
listed AS (SELECT base_name, count(*) AS n FROM named GROUP BY base_name),
recorded AS (SELECT filename AS base_name, count(*) AS n FROM processed_files GROUP BY 1),
names AS (SELECT base_name FROM listed UNION SELECT base_name FROM recorded)
SELECT names.base_name,
       coalesce(listed.n, 0) AS listed_objects,
       coalesce(recorded.n, 0) AS ledger_entries,
       (suffix(names.base_name, '.csv.gz') OR suffix(names.base_name, '.csv')
        OR suffix(names.base_name, '.json')) AS loadable,
       CASE WHEN coalesce(listed.n, 0) > 0 AND coalesce(recorded.n, 0) > 0 THEN 'processed'
            WHEN coalesce(listed.n, 0) > 0 AND (suffix(names.base_name, '.csv.gz')
                 OR suffix(names.base_name, '.csv') OR suffix(names.base_name, '.json')) THEN 'new'
            WHEN coalesce(listed.n, 0) > 0 THEN 'skipped'
            ELSE 'gone' END AS status
FROM names LEFT JOIN listed USING (base_name) LEFT JOIN recorded USING (base_name)"""

BASENAME_COLLISIONS_SQL = f"""WITH {_NAMED}
SELECT base_name, count(*) AS objects, list_sort(list(path)) AS paths
FROM named GROUP BY base_name HAVING count(*) >= 2"""

REWRITTEN_AFTER_LOAD_SQL = f"""WITH {_NAMED},
last AS (SELECT filename, max(processed_at) AS last_processed_at FROM processed_files
         WHERE processed_at IS NOT NULL GROUP BY filename)
SELECT object_id, path, updated_at, last_processed_at
FROM typed t JOIN last l ON l.filename = t.base_name
WHERE t.format IS NOT NULL AND t.updated_at > l.last_processed_at"""


def _schema_drift_sql() -> str:
    from impressa.schema import RAW_COLUMNS
    expected = "[" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]"
    return f"""
WITH h AS (
  SELECT object_id, path, string_split(header, ',') AS names,
         list_transform(string_split(header, ','), lambda n: lower(n)) AS lowered
  FROM landing_objects WHERE header IS NOT NULL),
p AS (
  SELECT *, list_transform(list_filter(lowered, lambda n: list_contains({expected}, n)),
                           lambda n: list_position({expected}, n)) AS positions
  FROM h)
SELECT object_id, path,
       list_sort(list_filter({expected}, lambda e: NOT list_contains(lowered, e))) AS missing_fields,
       list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains({expected}, lower(n)))))
         AS unknown_fields,
       positions = list_sort(positions) AS in_order
FROM p"""


SCHEMA_DRIFT_BY_FILE_SQL = _schema_drift_sql()

REDELIVERED_FILES_SQL = f"""WITH {inputs.CONFORMED_RECORDS_CTE},
held AS (
  SELECT DISTINCT object_id, created_at, ROW({", ".join(FACT_NAMES)}) AS record FROM conformed),
sizes AS (SELECT object_id, count(*) AS records FROM held GROUP BY object_id)
SELECT b.object_id, a.object_id AS earlier_object_id, any_value(s.records) AS records, count(*) AS repeated_records
FROM held a JOIN held b ON a.record = b.record AND (a.created_at, a.object_id) < (b.created_at, b.object_id)
JOIN sizes s ON s.object_id = b.object_id
GROUP BY b.object_id, a.object_id HAVING 10 * count(*) >= 9 * any_value(s.records)"""
