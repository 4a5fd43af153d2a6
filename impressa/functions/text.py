"""Rules that turn landing text into typed values, as Spark SQL expressions.

Each rule is written once, as SQL expression text over an input expression
(`*_sql` functions); the column functions wrap that text with `F.expr`. Wide
projections (49 text fields, 46 conversions) are built from the text with one
`selectExpr` call, which keeps the cost of building a plan independent of the
number of literals in it. All of these are built-in Spark expressions, so
they run inside whole-stage code generation; none is a Python UDF. Each
returns NULL for text it cannot convert; `check_constraints` tells such
values apart from real NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from impressa.schema import CSV_NULL_TOKENS, LOADABLE_SUFFIXES

# `\z` ends all patterns: `$` would also match before a final line feed.

# Event-time text: a date, one of the separators `-`, `T` or space, a time of
# day and an optional fraction of one to six digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[-T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Integer text: optional sign, digits, and an optional dot followed by zeros.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"

# Floating-point text in decimal or exponent notation.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


_TOKENS = ", ".join(sql_string(t) for t in CSV_NULL_TOKENS)


def null_csv_tokens_sql(x: str) -> str:
    """NULL when the whole text is a CSV missing-value marker, else the text."""
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def event_time_sql(x: str) -> str:
    """Wall-clock timestamp from event-time text, NULL when it is no real time.

    The separator between date and time is normalised to a space and the
    result is cast without a zone, so the value never depends on the session
    zone. The cast rejects impossible values such as month 13 or 30 February.
    """
    return (f"CASE WHEN {x} RLIKE {sql_string(EVENT_TIME_PATTERN)} THEN "
            f"try_cast(concat(substring({x}, 1, 10), ' ', substring({x}, 12)) AS TIMESTAMP_NTZ) END")


def integer_sql(x: str, type_name: str) -> str:
    """`int` or `bigint` from integer text; NULL when malformed or out of range.

    Once the pattern holds, the integer part is the text before the dot.
    """
    return (f"CASE WHEN {x} RLIKE {sql_string(INTEGER_PATTERN)} THEN "
            f"try_cast(substring_index({x}, '.', 1) AS {type_name.upper()}) END")


def double_sql(x: str) -> str:
    """Double from decimal or exponent text; NULL for anything else."""
    return f"CASE WHEN {x} RLIKE {sql_string(DOUBLE_PATTERN)} THEN try_cast({x} AS DOUBLE) END"


def flag_sql(x: str) -> str:
    """Truthiness of a flag: false only for `0` or `false` in any case.

    Every other text, and NULL, is true: a missing or odd flag counts as set,
    which is how the stored table has always read them.
    """
    return f"coalesce(NOT (lower({x}) IN ('0', 'false')), true)"


def strict_flag_sql(x: str) -> str:
    """Strict reading of a flag: Spark's boolean cast (`true`/`false`, `1`/`0`,
    `yes`/`no`, ... in any case), NULL for anything else and for NULL."""
    return f"try_cast({x} AS BOOLEAN)"


def conversion_sql(x: str, type_name: str, flags: str = "truthy") -> str:
    """The conversion of text `x` to a fact column of type `type_name`.

    `flags` is `truthy` (the load's rule) or `cast` (strict booleans).
    """
    if type_name == "timestamp_ntz":
        return event_time_sql(x)
    if type_name in ("int", "bigint"):
        return integer_sql(x, type_name)
    if type_name == "double":
        return double_sql(x)
    if type_name == "boolean":
        return strict_flag_sql(x) if flags == "cast" else flag_sql(x)
    return x


def null_csv_tokens(name: str) -> Column:
    """Column form of `null_csv_tokens_sql` for a column name."""
    return F.expr(null_csv_tokens_sql(sql_name(name)))


def parse_event_time(name: str) -> Column:
    """Column form of `event_time_sql` for a column name."""
    return F.expr(event_time_sql(sql_name(name)))


def parse_integer(name: str, type_name: str) -> Column:
    """Column form of `integer_sql` for a column name."""
    return F.expr(integer_sql(sql_name(name), type_name))


def parse_double(name: str) -> Column:
    """Column form of `double_sql` for a column name."""
    return F.expr(double_sql(sql_name(name)))


def parse_flag(name: str, mode: str = "truthy") -> Column:
    """Column form of `flag_sql` (or `strict_flag_sql` with mode `cast`)."""
    x = sql_name(name)
    return F.expr(strict_flag_sql(x) if mode == "cast" else flag_sql(x))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The text after the last `/`: a file's identity in the ledger."""
    return F.substring_index(_col(path), "/", -1)


def reader_format(name: Column | str) -> Column:
    """Reader chosen by a base name's ending (case-sensitive), NULL if unsupported."""
    name = _col(name)
    expr = F.lit(None).cast("string")
    for suffix, fmt in reversed(LOADABLE_SUFFIXES):
        expr = F.when(name.endswith(suffix), F.lit(fmt)).otherwise(expr)
    return expr


def is_loadable(name: Column | str) -> Column:
    """True when a base name ends in a suffix some reader handles."""
    return reader_format(name).isNotNull()


def name_suffix(name: Column | str) -> Column:
    """Text after the first dot of a base name, empty when it has none."""
    name = _col(name)
    pos = F.instr(name, ".")
    return F.when(pos > 0, F.substr(name, pos + 1)).otherwise(F.lit(""))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def event_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(_col(ts))
