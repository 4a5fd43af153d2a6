"""Each job against its DuckDB reference SQL, on the sample and the odd data."""

from __future__ import annotations

import pytest

from impressa.plans import analysis
from tests.helpers import duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_estimated_impressions_lie_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(a, b): n for a, b, n in duck_rows(data_dir, analysis.IMPRESSIONS_IN_ANY_PERIOD_SQL)}
    got = {(r["first_day"], r["last_day"]): r["impressions_estimate"]
           for r in analysis.impressions_in_any_period(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())
