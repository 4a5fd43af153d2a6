"""Conversion of raw text records to the typed table, and constraint checks.

`conform` turns the 46 fact fields from text into their declared types in one
projection and records, per record, the list of constraint violations:

- `missing_key:C`  a key column is NULL after missing-value markers;
- `bad_value:C`    the text is present but does not convert (time, integers,
                   doubles);
- `too_long:C`     a string has more characters than its column allows.

Flags never violate and the dropped fields are not checked. Valid records are
those with an empty list; only they enter the stored table, so an invalid row
can never displace a valid one in the newest-row merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.functions.text import conversion_sql, sql_name, sql_string
from impressa.schema import (
    FACT_COLUMNS,
    FACT_NAMES,
    FLAG_COLUMNS,
    KEY,
    RAW_COLUMNS,
    STRING_LIMITS,
)

# Columns whose text is kept next to the converted value, so a violation can
# tell "no text" from "text that does not convert".
_CONVERTED = [n for n, t in FACT_COLUMNS if t in ("timestamp_ntz", "int", "bigint", "double")]


def _text(name: str) -> str:
    return f"_text_{name}"


def _violation_checks() -> list[tuple[str, str]]:
    """(condition, violation) pairs, as SQL over converted columns and kept text."""
    checks: list[tuple[str, str]] = []
    for name in KEY:
        source = sql_name(_text(name)) if name in _CONVERTED else sql_name(name)
        checks.append((f"{source} IS NULL", f"missing_key:{name}"))
    for name in _CONVERTED:
        checks.append((f"{sql_name(_text(name))} IS NOT NULL AND {sql_name(name)} IS NULL",
                       f"bad_value:{name}"))
    for name, limit in STRING_LIMITS.items():
        checks.append((f"char_length({sql_name(name)}) > {limit}", f"too_long:{name}"))
    return checks


def violation_sql() -> str:
    """Ascending list of distinct violations (empty if none), as SQL.

    It reads the converted columns and the `_text_` columns kept beside them,
    so the conversions are not repeated inside the list. The list is only
    built for rows that break some rule; valid rows get an empty list.
    """
    checks = _violation_checks()
    any_broken = " OR ".join(f"({cond})" for cond, _ in checks)
    entries = ", ".join(f"CASE WHEN {cond} THEN {sql_string(label)} END" for cond, label in checks)
    # array_except drops the NULL placeholders and repeats in one step.
    listed = f"array_sort(array_except(array({entries}), array(CAST(NULL AS STRING))))"
    return (f"CASE WHEN coalesce({any_broken}, false) THEN {listed} "
            f"ELSE CAST(array() AS ARRAY<STRING>) END")


def violation_list() -> Column:
    """Column form of `violation_sql`."""
    return F.expr(violation_sql())


def _typed_sql(flags: str) -> list[str]:
    return [f"{conversion_sql(sql_name(n), t, flags)} AS {sql_name(n)}" for n, t in FACT_COLUMNS]


_TYPED_SQL = {mode: _typed_sql(mode) for mode in ("truthy", "cast")}
_KEPT_TEXT_SQL = [f"{sql_name(n)} AS {sql_name(_text(n))}" for n in _CONVERTED]
# The list depends on spark_partition_id(), which Catalyst treats as
# non-deterministic: a filter on `violations` (every valid-records query has
# one) then stays above the conversion projection instead of being pushed
# below it with every conversion inlined, so each field converts once.
_VIOLATIONS_SQL = f"CASE WHEN spark_partition_id() >= 0 THEN {violation_sql()} END AS violations"


# Text that the typed columns no longer show: converted values, flags and the
# fields that loads drop.
_LOST = [c for c in RAW_COLUMNS if c in FLAG_COLUMNS or c not in FACT_NAMES]
_ORIGINAL_SQL = "CASE WHEN size(violations) > 0 THEN named_struct(" + ", ".join(
    f"{sql_string(c)}, {sql_name(_text(c) if c in _LOST or c in _CONVERTED else c)}"
    for c in RAW_COLUMNS) + ") END AS original"


def conform(text_records: DataFrame, keep: list[str] | None = None,
            flags: str = "truthy", with_text: bool = False) -> DataFrame:
    """Typed records with a `violations` column.

    `keep` names pass-through columns (for example `object_id`, `line_no`,
    `path`) placed before the 46 fact columns. `flags` chooses how flag text
    reads: `truthy` (false only for `0` / `false`, the load's rule) or `cast`
    (Spark's boolean cast, NULL for other text). `with_text` adds `original`,
    the 49 fields as text, for records with violations (else NULL).
    """
    keep = keep if keep is not None else [c for c in ("object_id", "line_no")
                                          if c in text_records.columns]
    kept = [sql_name(k) for k in keep]
    lost = [f"{sql_name(c)} AS {sql_name(_text(c))}" for c in _LOST] if with_text else []
    staged = text_records.selectExpr(*kept, *_TYPED_SQL[flags], *_KEPT_TEXT_SQL, *lost)
    typed = [*kept, *[sql_name(n) for n in FACT_NAMES]]
    if not with_text:
        return staged.selectExpr(*typed, _VIOLATIONS_SQL)
    return staged.selectExpr("*", _VIOLATIONS_SQL).selectExpr(*typed, "violations", _ORIGINAL_SQL)


def conform_to_schema(text_records: DataFrame) -> DataFrame:
    """object_id, line_no and the 46 typed fact columns, one row per record."""
    return conform(text_records, ["object_id", "line_no"]).drop("violations")


def check_constraints(text_records: DataFrame) -> DataFrame:
    """Records with at least one violation: object_id, line_no, violations."""
    return (conform(text_records, ["object_id", "line_no"])
            .where(F.size("violations") > 0)
            .select("object_id", "line_no", "violations"))


def valid_records(text_records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records without violations (the ones a load merges)."""
    return (conform(text_records, keep)
            .where(F.size("violations") == 0)
            .drop("violations"))


def split_valid_invalid(text_records: DataFrame, keep: list[str] | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """(valid typed records, quarantined records with their violations)."""
    conformed = conform(text_records, keep)
    valid = conformed.where(F.size("violations") == 0).drop("violations")
    invalid = conformed.where(F.size("violations") > 0)
    return valid, invalid


def fact_columns(df: DataFrame) -> DataFrame:
    """Just the 46 fact columns, in table order."""
    return df.select(*FACT_NAMES)
