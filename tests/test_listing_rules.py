"""Listing and ledger rules on a hand-built listing (names made up)."""

from __future__ import annotations

import datetime as dt

from impressa.operators import ledger as ops

T0 = dt.datetime(2024, 3, 1, 10, 0)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(i + 1, path, 10, T0, updated, "csv", header) for i, (path, updated, header) in
         enumerate(rows)],
        "object_id bigint, path string, size_bytes bigint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, layout string, header string")


def _ledger(spark, rows):
    return spark.createDataFrame([(i + 1, n, t) for i, (n, t) in enumerate(rows)],
                                 "id bigint, filename string, processed_at timestamp_ntz")


def test_suffixes_status_and_collisions(spark):
    listing = _listing(spark, [
        ("in/a.csv", T0, "Time,OrderId"), ("in/README", T0, None), ("in/b.json.gz", T0, None),
        ("re/in/a.csv", T0, "Time,OrderId"), ("in/c.CSV", T0, None),
    ])
    ledger = _ledger(spark, [("a.csv", T0), ("gone.csv", T0)])
    suffixes = {r["path"]: r["suffix"] for r in ops.skipped_files(listing).collect()}
    assert suffixes == {"in/README": "", "in/b.json.gz": "json.gz", "in/c.CSV": "CSV"}
    status = {r["base_name"]: (r["listed_objects"], r["ledger_entries"], r["status"])
              for r in ops.ledger_reconciliation(listing, ledger).collect()}
    assert status == {"a.csv": (2, 1, "processed"), "README": (1, 0, "skipped"),
                      "b.json.gz": (1, 0, "skipped"), "c.CSV": (1, 0, "skipped"),
                      "gone.csv": (0, 1, "gone")}
    collisions = [(r["base_name"], r["paths"]) for r in ops.basename_collisions(listing).collect()]
    assert collisions == [("a.csv", ["in/a.csv", "re/in/a.csv"])]
    assert ops.new_files(listing, ledger).count() == 0


def test_rewritten_after_load_and_header_drift(spark):
    later = T0 + dt.timedelta(days=1)
    listing = _listing(spark, [
        ("in/a.csv", later, "OrderId,Time,Extra"), ("in/b.csv", T0, "time,orderid"),
    ])
    ledger = _ledger(spark, [("a.csv", T0 + dt.timedelta(hours=1)), ("b.csv", None)])
    rewritten = [r["path"] for r in ops.rewritten_after_load(listing, ledger).collect()]
    assert rewritten == ["in/a.csv"]
    drift = {r["path"]: r for r in ops.schema_drift_by_file(listing).collect()}
    assert drift["in/a.csv"]["unknown_fields"] == ["Extra"]
    assert drift["in/a.csv"]["in_order"] is False
    assert drift["in/b.csv"]["in_order"] is True
    assert "keypart" in drift["in/b.csv"]["missing_fields"]
    assert "time" not in drift["in/b.csv"]["missing_fields"]
