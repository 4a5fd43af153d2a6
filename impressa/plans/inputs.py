"""Reading the job inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.operators.conform import conform
from impressa.operators.ledger import new_objects
from impressa.schema import FACT_NAMES
from impressa.session import tune
from impressa.sources.landing import staged_text_records


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder. Applies the jobs' optimizer settings first."""
    tune(spark)
    return spark.read.parquet(table_path(data_dir, name))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing listing: one row per object."""
    return read_table(spark, data_dir, "landing_objects")


def raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing record as the text in its file."""
    return read_table(spark, data_dir, "raw_impressions")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored impression table, 46 columns."""
    return read_table(spark, data_dir, "ad_data").select(*FACT_NAMES)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of processed base names."""
    return read_table(spark, data_dir, "processed_files")


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records of loadable objects, CSV missing-value markers nulled."""
    return staged_text_records(listing(spark, data_dir), raw_text(spark, data_dir))


def new_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records of the loadable objects that the ledger has not recorded."""
    fresh = new_objects(listing(spark, data_dir), ledger(spark, data_dir))
    return staged_text_records(fresh, raw_text(spark, data_dir))


def conformed_records(spark: SparkSession, data_dir: str,
                      keep: tuple[str, ...] = ("object_id", "line_no")) -> DataFrame:
    """Typed records of loadable objects with their `violations`."""
    return conform(text_records(spark, data_dir), list(keep))


# Reference SQL (DuckDB dialect) for the same inputs, used by the tests to
# check the Spark jobs. `landing_objects`, `raw_impressions`, `ad_data` and
# `processed_files` are views over the folder's tables. The text below states
# each rule directly in SQL, independently of the Spark expressions.

def _duck_token_list() -> str:
    from impressa.schema import CSV_NULL_TOKENS
    return ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS)


def _duck_conversion(name: str, type_name: str) -> str:
    v = f"t.{name}"
    if type_name == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[-T ]"
                f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') THEN TRY_CAST("
                f"substr({v}, 1, 10) || ' ' || substr({v}, 12) AS TIMESTAMP) END")
    if type_name in ("int", "bigint"):
        duck = "INTEGER" if type_name == "int" else "BIGINT"
        return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST("
                f"regexp_extract({v}, '^[+-]?[0-9]+') AS {duck}) END")
    if type_name == "double":
        return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
                f"([eE][+-]?[0-9]+)?') THEN TRY_CAST({v} AS DOUBLE) END")
    if type_name == "boolean":
        return f"NOT coalesce(lower({v}) IN ('0', 'false'), false)"
    return v


def _duck_conformed_sql() -> str:
    from impressa.schema import FACT_COLUMNS, KEY, RAW_COLUMNS, STRING_LIMITS
    tokens = _duck_token_list()
    texts = ",\n    ".join(
        f"CASE WHEN o.layout = 'csv' AND r.{c} IN ({tokens}) THEN NULL ELSE r.{c} END AS {c}"
        for c in RAW_COLUMNS)
    typed = ",\n    ".join(f"{_duck_conversion(n, t)} AS {n}" for n, t in FACT_COLUMNS)
    checks = []
    for n in KEY:
        checks.append(f"CASE WHEN t.{n} IS NULL THEN 'missing_key:{n}' END")
    for n, t in FACT_COLUMNS:
        if t in ("timestamp_ntz", "int", "bigint", "double"):
            checks.append(f"CASE WHEN t.{n} IS NOT NULL AND ({_duck_conversion(n, t)}) IS NULL "
                          f"THEN 'bad_value:{n}' END")
    for n, limit in STRING_LIMITS.items():
        checks.append(f"CASE WHEN length(t.{n}) > {limit} THEN 'too_long:{n}' END")
    violations = "list_sort(list_distinct([" + ",\n      ".join(checks) + "]))"
    return f"""
objects AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS base_name FROM landing_objects
),
loadable AS (
  SELECT *, CASE WHEN suffix(base_name, '.csv.gz') THEN 'csv_gzip'
                 WHEN suffix(base_name, '.csv') THEN 'csv'
                 WHEN suffix(base_name, '.json') THEN 'json' END AS format
  FROM objects
  WHERE suffix(base_name, '.csv.gz') OR suffix(base_name, '.csv') OR suffix(base_name, '.json')
),
texts AS (
  SELECT r.object_id, r.line_no, o.path, o.base_name, o.created_at,
    {texts}
  FROM raw_impressions r JOIN loadable o ON r.object_id = o.object_id
),
conformed AS (
  SELECT t.object_id, t.line_no, t.path, t.base_name, t.created_at,
    {typed},
    {violations} AS violations
  FROM texts t
),
valid AS (
  SELECT * EXCLUDE (violations) FROM conformed WHERE len(violations) = 0
),
new_objects AS (
  SELECT * FROM loadable o
  WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.filename = o.base_name)
),
new_valid AS (
  SELECT * FROM valid WHERE object_id IN (SELECT object_id FROM new_objects)
)"""


# Common table expressions shared by the reference SQL: `loadable` objects,
# their `texts`, `conformed` records with `violations`, `valid` records,
# `new_objects` and their valid records `new_valid`.
CONFORMED_RECORDS_CTE = _duck_conformed_sql()


def duck_newest_row_sql(source: str) -> str:
    """Reference SQL for the newest whole row per key among rows of `source`."""
    from impressa.schema import FACT_NAMES
    order = ["time", "impressionid"] + [c for c in FACT_NAMES if c not in ("time", "impressionid")]
    order_by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    cols = ", ".join(FACT_NAMES)
    return (f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY orderid, "
            f"lineitemid, keypart ORDER BY {order_by}) AS rn FROM ({source})) WHERE rn = 1")
