"""Small typed impression rows built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from impressa.schema import FACT_NAMES, FACT_SCHEMA


def fact_row(**values) -> tuple:
    """A 46-column row; unnamed columns are NULL."""
    unknown = set(values) - set(FACT_NAMES)
    if unknown:
        raise KeyError(unknown)
    return tuple(values.get(c) for c in FACT_NAMES)


def fact_frame(spark, rows: list[dict]):
    return spark.createDataFrame([fact_row(**r) for r in rows], FACT_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A history table and a new batch exercising every merge rule: a newer row,
# an older row, a tie on time broken by impression id, an exact copy, a NULL
# time, and a key with NULL buyer, advertiser and device category.
HISTORY = [
    dict(impressionid="h1", time=ts("2024-01-01 10:05:00"), orderid=1, lineitemid=10, keypart="a",
         buyer="B1", advertiser="A1", devicecategory="Desktop", estimatedbackfillrevenue=0.5),
    dict(impressionid="h2", time=ts("2024-01-02 00:00:00"), orderid=1, lineitemid=10, keypart="b",
         buyer="B2", advertiser="A1", devicecategory="Tablet", estimatedbackfillrevenue=1.0),
    dict(impressionid="h3", time=ts("2024-01-01 23:59:59"), orderid=2, lineitemid=20, keypart="a",
         buyer="B1", advertiser="A2", devicecategory="Desktop", estimatedbackfillrevenue=2.0),
]
BATCH = [
    dict(impressionid="n1", time=ts("2024-01-01 11:00:00"), orderid=1, lineitemid=10, keypart="a",
         buyer="B1", advertiser="A1", devicecategory="Smartphone", estimatedbackfillrevenue=0.25),
    dict(impressionid="n2", time=ts("2024-01-01 09:00:00"), orderid=1, lineitemid=10, keypart="b",
         buyer="B2", advertiser="A1", devicecategory="Desktop", estimatedbackfillrevenue=8.0),
    dict(impressionid="n3", time=ts("2024-01-01 23:59:59"), orderid=2, lineitemid=20, keypart="a",
         buyer="B2", advertiser="A2", devicecategory="Desktop", estimatedbackfillrevenue=4.0),
    dict(impressionid="n4", time=ts("2024-01-01 11:30:00"), orderid=3, lineitemid=30, keypart="a",
         buyer=None, advertiser="A1", devicecategory="Smartphone", estimatedbackfillrevenue=0.125),
    dict(impressionid="n4", time=ts("2024-01-01 11:30:00"), orderid=3, lineitemid=30, keypart="a",
         buyer=None, advertiser="A1", devicecategory="Smartphone", estimatedbackfillrevenue=0.125),
    dict(impressionid="n5", time=None, orderid=3, lineitemid=30, keypart="a",
         buyer="B1", advertiser="A1", devicecategory="Tablet", estimatedbackfillrevenue=16.0),
    dict(impressionid="n6", time=None, orderid=4, lineitemid=40, keypart="a",
         buyer="B3", advertiser=None, devicecategory=None, estimatedbackfillrevenue=None),
]
