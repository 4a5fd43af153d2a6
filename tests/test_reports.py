"""Ranking with ties, the whole-run report and the approximate reports."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from impressa.functions.text import parse_double, parse_event_time, parse_integer
from impressa.operators.ranking import top_k_with_ties
from impressa.plans import loads, records, reporting


def test_ties_at_the_edge_are_kept_and_null_never_ranks(spark):
    rows = spark.createDataFrame(
        [("a", 3.0), ("b", 2.0), ("c", 2.0), ("d", 1.0), ("e", None)], "k string, v double")
    ranked = {r["k"]: r["rank"] for r in top_k_with_ties(rows, "v", 2).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 2}


def test_text_with_a_final_line_feed_does_not_convert(spark):
    row = spark.createDataFrame([("5\n", "5.5\n", "2024-03-01 10:00:00\n")], "i string, d string, t string")
    assert row.select(parse_integer("i", "int"), parse_double("d"), parse_event_time("t")).first() == (
        None, None, None)


def test_the_whole_run_gives_four_reports_and_the_duplicates(spark, tiny_dir):
    rows = defaultdict(list)
    for r in loads.load_and_report(spark, tiny_dir).collect():
        rows[r["report"]].append(r)
    table = loads.merged_table(spark, tiny_dir).collect()
    buyers = Counter(r["buyer"] for r in table)
    assert {r["buyer"]: r["record_count"] for r in rows["buyer_summary"]} == buyers
    assert sum(r["record_count"] for r in rows["records_per_day_hour"]) == len(table)
    assert len(rows["revenue_per_day_hour"]) == len(rows["records_per_day_hour"])
    assert {(r["advertiser"], r["device_category"]) for r in rows["advertiser_device_categories"]} == {
        (r["advertiser"], r["devicecategory"]) for r in table}
    duplicates = loads.ingest_run_summary(spark, tiny_dir).first()["duplicates"]
    assert [r["record_count"] for r in rows["duplicates_removed"]] == [duplicates]


def test_approximate_reports_stay_close(spark, small_dir):
    stored = reporting.scan_table(spark, small_dir).collect()
    ids, revenues = defaultdict(set), defaultdict(list)
    for r in stored:
        ids[r["buyer"]].add(r["impressionid"])
        if r["estimatedbackfillrevenue"] is not None:
            revenues[r["buyer"]].append(r["estimatedbackfillrevenue"])
    for r in reporting.approx_distinct_impressions_per_buyer(spark, small_dir).collect():
        assert r["impressions_estimate"] == pytest.approx(len(ids[r["buyer"]] - {None}), rel=0.05, abs=1)
    for r in reporting.approx_revenue_quantiles_per_buyer(spark, small_dir).collect():
        values = sorted(revenues[r["buyer"]])
        assert r["revenue_p50"] in values
        assert values[0] <= r["revenue_p50"] <= r["revenue_p90"] <= r["revenue_p99"] <= values[-1]
    keys = defaultdict(set)
    for r in records.conform_to_schema(spark, small_dir).collect():
        if r["time"]:
            keys[r["time"].date()].add((r["orderid"], r["lineitemid"], r["keypart"]))
    for r in records.approx_distinct_keys_per_day(spark, small_dir).collect():
        assert r["distinct_keys_estimate"] == pytest.approx(len(keys[r["day"]]), rel=0.1, abs=3)
