"""The newest-row merge and the four reports on a hand-built case."""

from __future__ import annotations

import datetime as dt

from impressa.operators import merge, reports
from impressa.operators.dedup import duplicates_removed, keep_latest, keep_latest_with_counts
from impressa.operators.dedup import union_with_history
from tests.rows import BATCH, HISTORY, fact_frame


def _merged(spark):
    rows = union_with_history(fact_frame(spark, BATCH), fact_frame(spark, HISTORY))
    return keep_latest_with_counts(rows)


def test_winners_follow_time_then_impression_id(spark):
    winners = {r["impressionid"] for r in _merged(spark).collect()}
    assert winners == {"n1", "h2", "n3", "n4", "n6"}


def test_duplicates_count_copies_and_history_collisions(spark):
    assert duplicates_removed(_merged(spark)).first()["duplicates"] == 5


def test_records_and_revenue_per_day_hour_in_order(spark):
    table = _merged(spark).drop("versions")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    counts = [tuple(r) for r in reports.records_per_day_hour(table).collect()]
    assert counts == [(d1, 11, 2), (d1, 23, 1), (d2, 0, 1), (None, None, 1)]
    revenue = [tuple(r) for r in reports.revenue_per_day_hour(table).collect()]
    assert revenue == [(d1, 11, 0.375), (d1, 23, 4.0), (d2, 0, 1.0), (None, None, None)]


def test_buyer_summary_and_device_pairs(spark):
    table = _merged(spark).drop("versions")
    buyers = {tuple(r) for r in reports.buyer_summary(table).collect()}
    assert buyers == {("B1", 1, 0.25), ("B2", 2, 5.0), ("B3", 1, None), (None, 1, 0.125)}
    pairs = {tuple(r) for r in reports.advertiser_device_categories(table).collect()}
    assert pairs == {("A1", "Smartphone"), ("A1", "Tablet"), ("A2", "Desktop"), (None, None)}


def test_merge_outcomes(spark):
    out = {r["outcome"]: r["keys"] for r in
           merge.merge_outcome_counts(fact_frame(spark, BATCH), fact_frame(spark, HISTORY)).collect()}
    # (1,10,a) and (2,20,a) replaced, (1,10,b) kept, (3,30,a) and (4,40,a) inserted.
    assert out == {"replaced": 2, "kept": 1, "inserted": 2}


def test_batch_order_does_not_matter(spark):
    forward = keep_latest(fact_frame(spark, HISTORY + BATCH)).collect()
    backward = keep_latest(fact_frame(spark, list(reversed(BATCH + HISTORY)))).collect()
    assert sorted(map(tuple, forward), key=str) == sorted(map(tuple, backward), key=str)


def test_column_helpers(spark):
    from impressa.operators.columns import (drop_columns, lowercase_columns, sort_newest_first,
                                            union_files)
    a = spark.createDataFrame([("1", "x", "d")], "OrderId string, KeyPart string, Domain string")
    b = spark.createDataFrame([("2",)], "OrderId string")
    out = union_files([drop_columns(lowercase_columns(a)), lowercase_columns(b)])
    assert out.columns == ["orderid", "keypart"]
    assert sorted(map(tuple, out.collect()), key=str) == [("1", "x"), ("2", None)]
    newest = sort_newest_first(fact_frame(spark, BATCH)).collect()
    assert [r["impressionid"] for r in newest][:2] == ["n3", "n4"]
    assert newest[-1]["time"] is None


def test_hot_key_matches_a_plain_python_merge(spark):
    import datetime as dt
    import random
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0  # a third of all rows share one key
        rows.append(dict(orderid=1 if hot else rng.randint(2, 60), lineitemid=1,
                         keypart="pos=default" if hot else rng.choice(["a", "b", "c"]),
                         time=None if i % 17 == 0 else dt.datetime(2024, 3, 1) + dt.timedelta(
                             minutes=rng.randint(0, 500)),
                         impressionid=rng.choice([None, f"i{rng.randint(0, 50)}"]),
                         buyer=rng.choice([None, "B1", "B2"]),
                         estimatedbackfillrevenue=rng.choice([None, 0.5, 1.5])))
    merged = keep_latest_with_counts(fact_frame(spark, rows)).collect()

    def rank(r):
        # time, impression id, then the other set columns in table order
        # (revenue stands before buyer); NULL lowest.
        return ((r["time"] is not None, r["time"] or dt.datetime.min),
                (r["impressionid"] is not None, r["impressionid"] or ""),
                (r["estimatedbackfillrevenue"] is not None, r["estimatedbackfillrevenue"] or 0.0),
                (r["buyer"] is not None, r["buyer"] or ""))

    best: dict = {}
    for r in rows:
        key = (r["orderid"], r["lineitemid"], r["keypart"])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    got = {(r["orderid"], r["lineitemid"], r["keypart"]): r for r in merged}
    assert set(got) == set(best)
    for key, want in best.items():
        assert rank(got[key].asDict()) == rank(want)
    assert sum(r["versions"] for r in merged) == len(rows)
