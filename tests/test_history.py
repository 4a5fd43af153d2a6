"""Row versions, hourly figures by changes, and redelivered files on small tables made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from impressa.operators import figures, history, redelivery
from impressa.operators.dedup import keep_latest
from impressa.operators.reports import revenue_per_day_hour
from impressa.schema import FACT_NAMES
from tests.rows import fact_frame, ts


def _random_rows(draw, n, amounts=(0.5, 2.0, None)):
    return [dict(orderid=draw.randrange(5), lineitemid=1, keypart="k", impressionid=draw.choice("abc"),
                 time=draw.choice([None, *(ts(f"2024-01-01 0{h}:30:00") for h in range(4))]),
                 estimatedbackfillrevenue=draw.choice(amounts)) for _ in range(n)]


def test_each_moment_equals_a_merge_of_what_had_landed(spark):
    draw = random.Random(3)
    moments = [dt.datetime(2024, 1, day) for day in range(1, 7)]
    rows = _random_rows(draw, 80)
    landed = fact_frame(spark, rows).coalesce(1)
    day = F.pmod(F.xxhash64("impressionid", "time", "orderid", "estimatedbackfillrevenue"), F.lit(6)) + 1
    records = landed.withColumn("created_at", F.make_timestamp_ntz(F.lit(2024), F.lit(1), day.cast("int"),
                                                                   F.lit(0), F.lit(0), F.lit(0)))
    versions = history.row_versions(records).cache()
    for moment in moments:
        want = keep_latest(records.where(F.col("created_at") <= F.lit(moment)).select(*FACT_NAMES))
        got = history.rows_as_of(versions, moment)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert versions.where("valid_to <= valid_from").count() == 0


def test_changed_figures_equal_a_recount(spark):
    draw = random.Random(9)
    amounts = (None, 0.0, 0.1, -3.25, 1e300, -1e300, 1e-9, 7e15, math.nan, math.inf, -math.inf)
    table = keep_latest(fact_frame(spark, _random_rows(draw, 6, amounts)))
    kept = figures.count_hourly_figures(table)
    for _ in range(4):
        batch = fact_frame(spark, _random_rows(draw, 5, amounts))
        kept = figures.add_changes(kept, figures.hourly_changes(batch, table))
        table = spark.createDataFrame(keep_latest(batch.unionByName(table)).collect(), table.schema)
        kept = spark.createDataFrame(kept.collect(), kept.schema)
        got = {(r["date"], r["hour"]): r["total_backfill_revenue"] for r in figures.hourly_totals(kept).collect()}
        want = {(r["date"], r["hour"]): r["total_backfill_revenue"] for r in revenue_per_day_hour(table).collect()}
        assert got.keys() == want.keys()
        for hour, revenue in want.items():
            assert (got[hour] is None) == (revenue is None)
            assert revenue is None or repr(got[hour]) == repr(revenue) or math.isclose(got[hour], revenue, rel_tol=1e-12)
        assert {r["record_count"] for r in figures.hourly_totals(kept).agg(
            F.sum("record_count").alias("record_count")).collect()} == {table.count()}


def test_a_replaced_large_amount_leaves_no_trace(spark):
    row = dict(orderid=1, lineitemid=1, keypart="k", time=ts("2024-01-01 05:00:00"))
    small = dict(row, orderid=2, estimatedbackfillrevenue=0.1)
    for large in (1e300, math.nan):
        stored = fact_frame(spark, [dict(row, estimatedbackfillrevenue=large), small])
        batch = fact_frame(spark, [dict(row, estimatedbackfillrevenue=0.2, time=ts("2024-01-01 05:01:00"))])
        now = figures.add_changes(figures.count_hourly_figures(stored), figures.hourly_changes(batch, stored))
        [hour] = figures.hourly_totals(now).collect()
        assert hour["record_count"] == 2 and math.isclose(hour["total_backfill_revenue"], 0.3)


def test_redelivered_files_equal_a_plain_search(spark):
    draw = random.Random(1)
    files = {}
    for i in range(40):
        own = {draw.randrange(400) for _ in range(draw.choice([1, 5, 10, 20, 30]))}
        if files and draw.random() < 0.6:
            source = sorted(draw.choice(list(files.values())))
            own = set(source[:draw.randrange(1, len(source) + 1)]) | {draw.randrange(400) for _ in range(draw.randrange(4))}
        files[i] = own
    created = {i: dt.datetime(2024, 1, 1 + i % 7) for i in files}
    rows = [(i, created[i], n) for i, own in files.items() for n in own for _ in range(draw.choice([1, 1, 2]))]
    records = spark.createDataFrame(rows, "object_id bigint, created_at timestamp_ntz, n int").withColumns(
        {c: F.lit(None) for c in FACT_NAMES if c not in ("buyer", "advertiser")}).withColumns(
        # Equal but for the column that is NULL.
        {"buyer": F.when(F.col("n") % 2 == 0, F.col("n").cast("string")),
         "advertiser": F.when(F.col("n") % 2 == 1, (F.col("n") - 1).cast("string"))})
    want = {(b, a, len(files[b]), len(files[a] & files[b])) for a in files for b in files
            if (created[a], a) < (created[b], b) and 10 * len(files[a] & files[b]) >= 9 * len(files[b])}
    assert len(want) > 5
    assert {tuple(r) for r in redelivery.redelivered_files(records.drop("n")).collect()} == want
