"""Drift of player features: reference SQL, a worked case and repeated landings."""

from __future__ import annotations

import pytest
from wicketline.operators.drift import feature_drift, value_counts


@pytest.mark.parametrize("old,new,drift", [
    ([0.0, 0.0, 1.0, 2.0], [1.0, 2.0], 0.5), ([3.0], [3.0000001], 0.0), ([1.0], [2.0], 1.0), ([1.0], [], None), ([], [], None),
    ([None, 1.0], [1.0], 0.5)])
@pytest.mark.parametrize("ranges", [1, 3, 1000])
def test_worked_drift(spark, old, new, drift, ranges):
    rows = spark.createDataFrame([(x, False) for x in old] + [(x, True) for x in new], "form double, landed boolean")
    found = feature_drift(value_counts(rows, ["form"], "landed"), ["form"], ranges).collect()
    assert [tuple(r) for r in found] == [("form", len(old), len(new), drift)]
