"""Running totals, copies, combinations and outliers on small tables made up here."""

from __future__ import annotations

import random

import pytest

from impressa.operators import combinations, copies, outliers, running
from tests.rows import fact_frame, ts


def test_running_revenue_by_microsecond(spark):
    times = ["2024-03-31 01:59:59.999999", "2024-03-31 02:00:00", "2024-03-31 02:00:00.000001",
             "2024-03-31 02:00:00.000001", "2024-03-31 03:00:00", "1969-12-31 23:59:59.5", None]
    rows = [dict(orderid=i, lineitemid=1, keypart="k", time=t and ts(t), estimatedbackfillrevenue=r)
            for i, (t, r) in enumerate(zip(times, [1.0, 2.0, 4.0, None, 8.0, None, 16.0]))]
    got = {r["orderid"]: r["running_revenue"] for r in running.running_revenue(fact_frame(spark, rows)).collect()}
    assert got == {5: 0.0, 0: 1.0, 1: 3.0, 2: 7.0, 3: 7.0, 4: 15.0, 6: 31.0}


@pytest.mark.parametrize("bits, rows, nodes", [(3, 4, 1 << 20), (1, 2, 2), (10, 64, 1 << 20)])
def test_copy_differences_equal_a_plain_comparison(spark, monkeypatch, bits, rows, nodes):
    for name, value in (("NODE_BITS", bits), ("NODE_ROWS", rows), ("MAX_NODES", nodes)):
        monkeypatch.setattr(copies, name, value)
    draw = random.Random(bits)
    a = {i: (draw.choice([None, "", "x"]), draw.choice([None, float("nan"), 1.0])) for i in range(60)}
    b = {i: v if draw.random() < 0.9 else (v[0], 7.0) for i, v in a.items() if draw.random() < 0.9}
    b[99] = (None, None)
    del a[5]
    frames = [spark.createDataFrame([(k, *v) for k, v in t.items()], "k bigint, s string, d double") for t in (a, b)]
    want = {(k, "missing") for k in a if k not in b} | {(k, "extra") for k in b if k not in a} | {
        (k, "changed") for k in a if k in b and repr(a[k]) != repr(b[k])}
    got = copies.copy_differences(*frames, ["k"]).collect()
    assert {(r["k"], r["difference"]) for r in got} == want
    assert all(r["changed_columns"] == (["d"] if r["difference"] == "changed" else None) for r in got)
    swapped = {"missing": "extra", "extra": "missing", "changed": "changed"}
    back = copies.copy_differences(*frames[::-1], ["k"]).collect()
    assert {(r["k"], swapped[r["difference"]]) for r in back} == want
    assert copies.copy_differences(frames[0], frames[0], ["k"]).count() == 0


def test_targeting_sets_at_the_threshold(spark):
    held = ["b=2;a=1;;a=1", "a=1;b=2;c=3", "A=1;b=2", "a=1", "", "x;y"]
    rows = [dict(orderid=i, lineitemid=1, keypart=k, estimatedbackfillrevenue=r)
            for i, (k, r) in enumerate(zip(held, [1.0, None, 4.0, 8.0, 16.0, None]))]
    got = combinations.targeting_combinations(fact_frame(spark, rows), per_mille=333).collect()
    assert [tuple(r) for r in got] == [("a=1;b=2", 2, 1.0)]
    got = combinations.targeting_combinations(fact_frame(spark, rows), per_mille=166).collect()
    assert {r["targeting"]: r["total_revenue"] for r in got} == {
        "a=1;b=2": 1.0, "a=1;c=3": None, "b=2;c=3": None, "a=1;b=2;c=3": None, "A=1;b=2": 4.0, "x;y": None}


def test_hotspots_beat_the_parts_they_are_made_of(spark):
    rows = ([("a", "x", None, ["bad"])] * 8 + [("a", "y", None, [])] * 8 + [("b", "x", None, [])] * 8
            + [("b", "y", "z", [])] * 24 + [("b", "y", "z", ["bad"])])
    records = spark.createDataFrame(rows, "p string, q string, r string, violations array<string>")
    got = combinations.violation_hotspots(records, ("q", "p", "r"), percent=20).collect()
    assert {tuple(r) for r in got} == {("p", "a", None, None, None, None, 16, 8), ("q", "x", None, None, None, None, 16, 8),
                                       ("p", "a", "q", "x", None, None, 8, 8)}
    assert combinations.violation_hotspots(records.where("size(violations) = 0"), ("q", "p", "r")).count() == 0
    assert combinations.violation_hotspots(records.limit(0), ("q", "p", "r")).count() == 0


def test_one_outlier_hides_no_other(spark):
    def table(first):
        amounts = [10.0, 10.5, 9.5, 10.2, 9.9, 10.1, 40.0, first]
        return fact_frame(spark, [dict(orderid=i, lineitemid=1, keypart="k", time=ts(f"2024-01-0{i + 1} 07:10:00"),
                                       estimatedbackfillrevenue=a) for i, a in enumerate(amounts)])
    found = [{r["date"].day for r in outliers.unusual_revenue_hours(table(a)).collect()} for a in (60.0, 1e12)]
    assert found == [{7, 8}, {7, 8}]
