"""No reading less than 24 hours before a target hour changes its forecast, each run
of targets has its own models, and reruns give the same values.  Readings and targets
are made up here."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from frostline.plans.boosted import forecast_targets
from frostline.schema import READINGS_SCHEMA

START = dt.datetime(2025, 6, 1)


def _readings(spark, bump_after=None):
    rows = []
    for h in range(24 * 30):
        t = START + dt.timedelta(hours=h)
        for v in range(3):
            power = 1000.0 + 300 * math.sin(2 * math.pi * (h % 24) / 24) + 100 * v
            if bump_after is not None and t >= bump_after:
                power *= 5
            rows.append((f"v{v}", "u1", f"c{v}", "ML3", t, power, power, power, -18.0, 15.0 + (h % 24) / 4,
                         -17.0, -19.0, 40.0, 1.0, "T1", t + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def targets(spark):
    """Two runs, 14 days apart, and hours that get no forecast."""
    texts = [(START + dt.timedelta(days=day, hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ") for day in (15, 29) for h in range(36)]
    texts += ["not a time", "2025-05-01T00:00:00Z"]
    return spark.createDataFrame([("T1", t) for t in texts], "terminal_code string, timestamp_utc string")


def _run(spark, readings, targets, folder):
    out = forecast_targets(spark, readings, targets, str(folder), trees=20)
    return {r.timestamp_utc: (r.pred_power_kw, r.pred_p90_kw) for r in out.collect()}


def test_each_run_has_models_and_no_hour_sees_the_day_before_it(spark, targets, tmp_path):
    base = _run(spark, _readings(spark), targets, tmp_path / "a")
    assert sorted(os.listdir(tmp_path / "a")) == ["run-2025-05-01T00", "run-2025-06-16T00", "run-2025-06-30T00"]
    assert base.pop("not a time") == base.pop("2025-05-01T00:00:00Z") == (None, None)
    assert len(base) == 72 and all(p >= 0 and q >= 1.05 * p - 1e-9 for p, q in base.values())
    by_hour = [base[f"2025-06-30T{hour:02}:00:00Z"][0] for hour in range(24)]
    assert max(by_hour[3:9]) > max(by_hour[15:21])  # load peaks at 6 and is lowest at 18
    # A change in the second run's history leaves the first run alone, and each hour
    # of the second that lies less than 24 hours after the change.
    changed_at = START + dt.timedelta(days=28, hours=6)
    changed = _run(spark, _readings(spark, bump_after=changed_at), targets, tmp_path / "b")
    first_free = (changed_at + dt.timedelta(hours=24)).strftime("%Y-%m-%dT%H:%M:%SZ")
    assert all(changed[t] == base[t] for t in base if t < first_free)
    assert any(changed[t] != base[t] for t in base if t >= first_free)
