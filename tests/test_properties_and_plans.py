"""Merge properties on generated rows, and checks of the physical plans."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from impressa.operators.dedup import keep_latest, keep_latest_with_counts
from impressa.operators.reports import buyer_summary, records_per_day_hour
from impressa.plans import loads, records, reporting
from impressa.schema import KEY
from tests.rows import fact_frame

_times = st.one_of(st.none(), st.sampled_from(
    [dt.datetime(2024, 3, 1, h, m) for h in (0, 5, 23) for m in (0, 30)]))
_rows = st.lists(st.fixed_dictionaries({
    "orderid": st.integers(1, 3), "lineitemid": st.integers(1, 2),
    "keypart": st.sampled_from(["a", "A", "a ", "007"]),
    "time": _times,
    "impressionid": st.one_of(st.none(), st.sampled_from(["i1", "i2", "i3"])),
    "buyer": st.one_of(st.none(), st.sampled_from(["B1", "b1", "NA"])),
    "estimatedbackfillrevenue": st.one_of(st.none(), st.sampled_from([0.5, 1.25, 2.0])),
}), min_size=0, max_size=25)

_settings = settings(max_examples=12, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@_settings
@given(rows=_rows)
def test_keys_unique_and_rows_add_up(spark, rows):
    merged = keep_latest_with_counts(fact_frame(spark, rows)).collect()
    keys = [tuple(r[k] for k in KEY) for r in merged]
    assert len(keys) == len(set(keys))
    assert sum(r["versions"] for r in merged) == len(rows)


@_settings
@given(rows=_rows, cut=st.integers(0, 25))
def test_merging_in_two_batches_equals_one(spark, rows, cut):
    first, second = rows[:cut], rows[cut:]
    stepwise = keep_latest(keep_latest(fact_frame(spark, first))
                           .unionByName(fact_frame(spark, second)))
    assert _as_set(stepwise) == _as_set(keep_latest(fact_frame(spark, rows)))


@_settings
@given(rows=_rows)
def test_report_counts_add_up_to_table_size(spark, rows):
    table = keep_latest(fact_frame(spark, rows))
    size = table.count()
    assert sum(r["record_count"] for r in records_per_day_hour(table).collect()) == size
    assert sum(r["record_count"] for r in buyer_summary(table).collect()) == size


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_has_one_shuffle_and_combines_map_side(spark, small_dir):
    plan = _plan(records.dedup_keep_latest(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_no_python_udf_in_plans(spark, small_dir):
    jobs = [records.conform_to_schema, records.dedup_keep_latest, records.merge_outcome_counts,
            records.late_arrival_profile, records.top_keys_by_records, reporting.buyer_summary,
            reporting.top_buyers_by_revenue, loads.planned_ledger_entries]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(reporting.buyer_summary(spark, small_dir))
    assert "ReadSchema: struct<estimatedbackfillrevenue:double,buyer:string>" in plan
