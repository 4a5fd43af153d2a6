"""Conversion and constraint rules on hand-built text records (values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from impressa.functions import parse_event_time, parse_flag, parse_integer
from impressa.operators.conform import conform
from impressa.schema import RAW_COLUMNS
from impressa.sources.landing import staged_text_records


def _text(spark, records: list[dict]):
    rows = [tuple([i + 1, i + 1] + [r.get(c) for c in RAW_COLUMNS]) for i, r in enumerate(records)]
    schema = "object_id bigint, line_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _valid_base(**over):
    row = {"orderid": "1", "lineitemid": "2", "keypart": "k", "time": "2024-03-01 10:00:00"}
    row.update(over)
    return row


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01-13:45:10", dt.datetime(2024, 3, 1, 13, 45, 10)),
    ("2024-03-01 13:45:10", dt.datetime(2024, 3, 1, 13, 45, 10)),
    ("2024-03-01T13:45:10.123456", dt.datetime(2024, 3, 1, 13, 45, 10, 123456)),
    ("2024-03-01 13:45:10.5", dt.datetime(2024, 3, 1, 13, 45, 10, 500000)),
    ("2024-13-01 00:00:00", None),
    ("2024-02-30 00:00:00", None),
    ("soon", None),
    ("1709300000", None),
    (" 2024-03-01 13:45:10", None),
    ("2024-03-01 13:45:10.1234567", None),
    (None, None),
])
def test_event_time_formats(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time("t")).first()[0] == expected


@pytest.mark.parametrize("text,type_name,expected", [
    ("123", "bigint", 123), ("123.0", "bigint", 123), ("123.000", "int", 123),
    ("9007199254740993", "bigint", 9007199254740993), ("-7", "int", -7), ("+7", "int", 7),
    ("007", "int", 7), ("1.5", "int", None), ("3000000000", "int", None),
    (" 5", "int", None), ("1e3", "int", None), ("", "int", None),
])
def test_integer_text(spark, text, type_name, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_integer("t", type_name)).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("true", True), ("1", True), ("2", True), ("yes", True), ("no", True), ("Pixel", True),
    (None, True), ("false", False), ("FALSE", False), ("False", False), ("0", False),
])
def test_flag_truthiness(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_flag("t")).first()[0] is expected


def test_one_violation_each(spark):
    records = [
        _valid_base(keypart=None),
        _valid_base(creativesize="x" * 11),
        _valid_base(time="soon"),
        _valid_base(cityid="3000000000"),
        _valid_base(orderid="1.5", osversion="v" * 257),
        _valid_base(),
    ]
    got = {r["line_no"]: r["violations"] for r in conform(_text(spark, records)).collect()}
    assert got == {1: ["missing_key:keypart"], 2: ["too_long:creativesize"],
                   3: ["bad_value:time"], 4: ["bad_value:cityid"],
                   5: ["bad_value:orderid", "too_long:osversion"], 6: []}


def test_values_keep_text_and_leading_zeros(spark):
    rec = _valid_base(keypart="007", buyer=" morvik trading desk ", orderid="123.0")
    row = conform(_text(spark, [rec])).first()
    assert (row["keypart"], row["buyer"], row["orderid"], row["dealid"]) == (
        "007", " morvik trading desk ", 123, None)


def test_missing_markers_only_in_csv(spark):
    listing = spark.createDataFrame(
        [(1, "in/a.csv", "csv"), (2, "in/b.json", "json_records")],
        "object_id bigint, path string, layout string").withColumn(
        "created_at", F.lit(None).cast("timestamp_ntz"))
    raw = _text(spark, [_valid_base(buyer="NA"), _valid_base(buyer="NA")])
    got = {r["object_id"]: r["buyer"] for r in staged_text_records(listing, raw).collect()}
    assert got == {1: None, 2: "NA"}


@pytest.mark.parametrize("text,expected", [
    ("true", True), ("FALSE", False), ("1", True), ("0", False), (None, None),
    ("Pixel", None), ("2", None),
])
def test_strict_flag_mode(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_flag("t", mode="cast")).first()[0] is expected
