"""Episodes of alerts and cities against walking through the hours one by one."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from exceedance.operators import episodes
from exceedance.plans import episodes as jobs
from exceedance.plans import stations
from exceedance.tables import PREDICTIONS_SCHEMA, read_table

HOUR = timedelta(hours=1)
START = datetime(2024, 2, 28, 20)


def series(rows, field):
    """Lists of consecutive rows in which ``field`` is 1."""
    found, last = [], None
    for ts in sorted(rows):
        if rows[ts][field] == 1:
            if last is not None and ts - last == HOUR:
                found[-1].append(ts)
            else:
                found.append([ts])
            last = ts
    return found


def judged(rows):
    real, alarms = series(rows, 0), series(rows, 1)
    delays = [next((i for i, ts in enumerate(e) if rows[ts][1] == 1), None) for e in real]
    caught = [d for d in delays if d is not None]
    return (
        len(real), len(caught), len(caught) / len(real) if real else None, sum(caught) / len(caught) if caught else None,
        max(map(len, real), default=0), len(alarms), sum(all(rows[ts][0] != 1 for ts in a) for a in alarms),
    )


def check_runs(table, result):
    runs = defaultdict(dict)
    for r in table.collect():
        runs[r.station, r.model, r.seed, r.train_size][r.timestamp] = (r.y_true, r.y_pred)
    got = {(r.station, r.model, r.seed, r.train_size): tuple(r)[4:] for r in result.collect()}
    assert got.keys() == runs.keys()
    for run, rows in runs.items():
        assert got[run] == pytest.approx(judged(rows)), run


def test_alerts_with_gaps_overlaps_and_quiet_runs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for run in range(12):
        true, alert, gap = rng.random(3) * (run % 4 > 0)
        for h in range(150):
            if rng.random() >= gap / 3:
                values = [int(rng.random() < true), float(h), int(rng.random() < alert)]
                rows.append(("s", START + h * HOUR, *values, 0.5, "m", run, 200, h))
    table = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    check_runs(table, episodes.alert_episodes(table))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_job(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    check_runs(read_table(spark, root, "predictions"), jobs.alert_episodes(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_city_job(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    limit = {r.station_id: r.threshold for r in stations.percentile_label(spark, root).select("station_id", "threshold").distinct().collect()}
    city = {r.station_id: r.city_id for r in read_table(spark, root, "stations").collect()}
    cities = defaultdict(lambda: defaultdict(dict))
    for r in stations.ingest_observations(spark, root).where("pm25 is not null").collect():
        if r.station_id in limit and r.pm25 is not None:
            cities[city[r.station_id]][r.ts][r.station_id] = r.pm25
    expected = set()
    for city_id, hours in cities.items():
        over = {ts: {s for s, v in found.items() if v >= limit[s]} for ts, found in hours.items()}
        for e in series({ts: (int(2 * len(over[ts]) >= len(hours[ts])),) for ts in hours}, 0):
            def lead(s):
                n = 0
                while s in over.get(e[0] - (n + 1) * HOUR, ()):
                    n += 1
                return n

            first = min(over[e[0]], key=lambda s: (-lead(s), s))
            peak, _, at = max((hours[ts][s], e[0] - ts, ts) for ts in e for s in over[ts])
            expected.add((city_id, e[0], len(e), len(set().union(*[over[ts] for ts in e])), first, lead(first), peak, at))
    got = [tuple(r) for r in jobs.city_episodes(spark, root).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected
