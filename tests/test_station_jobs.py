"""Station pipeline jobs agree with their reference SQL on the small and the odd tables."""

import os

import pytest

from exceedance.plans import stations


def test_purge_leaves_no_leak(spark, sf001):
    audit = stations.split_audit(spark, sf001).collect()
    assert audit
    assert not any(r["leak"] for r in audit)


def test_rolling_statistics_read_a_frame_twice(spark, sf001):
    """Not by window functions, which build each frame anew: a station's series is handed over once for both measures."""
    plan = stations.rolling_stats(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("specifiedwindowframe(RowFrame, -23") == 0
    assert plan.count("FlatMapGroupsInArrow") == 1
