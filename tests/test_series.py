"""The hourly series: rolling statistics against plain Python, and how their work is spread."""

import datetime as dt
import math
import statistics

import pytest

from exceedance.operators import series as S

START = dt.datetime(2024, 1, 1)


def _series(spark):
    """Two made-up stations with gaps, one of them longer than a chunk of frames."""
    value = lambda s, i: None if i % 7 == s or 40 < i < 60 else float((i * 37 + s) % 101) - 20
    rows = [(s, START + dt.timedelta(hours=i), value(s, i)) for s, n in ((1, 17_000), (2, 90)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, pm25 double").repartition(5)


def test_rolling_statistics_are_those_of_the_last_values(spark):
    rows, df = _series(spark)
    got = {(r.station_id, r.ts): r for r in S.with_rolling_stats(df, {"pm25": "x"}, 24, 12).collect()}
    assert len(got) == len(rows)
    for k, (station, ts, _) in enumerate(rows):
        near = [v for s, _, v in rows[max(0, k - 23) : k + 1] if s == station and v is not None]
        r = got[station, ts]
        if len(near) < 12:
            assert (r.x_min, r.x_max, r.x_median, r.x_variance) == (None,) * 4
        else:
            assert (r.x_min, r.x_max, r.x_median) == (min(near), max(near), statistics.median(near))
            assert r.x_variance == pytest.approx(statistics.variance(near), rel=1e-12)


def test_an_infinite_value_keeps_its_statistics(spark):
    rows = [(1, START + dt.timedelta(hours=i), math.inf if i == 3 else float(i)) for i in range(13)]
    df = spark.createDataFrame(rows, "station_id long, ts timestamp_ntz, pm25 double")
    last = S.with_rolling_stats(df, {"pm25": "x"}).orderBy("ts").collect()[-1]
    assert (last.x_min, last.x_max, last.x_median) == (0.0, math.inf, 7.0) and math.isnan(last.x_variance)


def test_frames_are_not_built_by_window_functions(spark):
    _, df = _series(spark)
    plan = S.with_rolling_stats(df, {"pm25": "x"})._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_stations_are_dealt_to_all_partitions(spark):
    _, df = _series(spark)
    assert S.hourly_grid(df, ["pm25"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
