"""Column expressions: conversions of landing text and file-name tests."""

from impressa.functions.text import (
    base_name,
    event_date,
    event_hour,
    is_loadable,
    name_suffix,
    null_csv_tokens,
    parse_double,
    parse_event_time,
    parse_flag,
    parse_integer,
    reader_format,
)

__all__ = [
    "base_name", "event_date", "event_hour", "is_loadable", "name_suffix",
    "null_csv_tokens", "parse_double", "parse_event_time", "parse_flag",
    "parse_integer", "reader_format",
]
