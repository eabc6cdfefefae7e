"""Small hand-checked cases: dirty telemetry, a ramp series, the seasonal
blend and the score metrics.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.operators import features, metrics, rollup, timeline
from frostline.plans import feature_frame as ff
from frostline.sources.exports import parse_export_lines

HEADER = (
    "container_visit_uuid;customer_uuid;container_uuid;HardwareType;EventTime;AvPowerCons;"
    "TtlEnergyConsHour;TtlEnergyCons;TemperatureSetPoint;TemperatureAmbient;TemperatureReturn;"
    "RemperatureSupply;ContainerSize;stack_tier"
)
DIRTY = [
    HEADER,
    "v1;u1;c1;ML3;2025-01-01 00:00:00;1000,5;1000,5;1000,5;-20,0;4,0;-19,0;-21,0;40;1",
    "v1;u1;c1;ML3;2025-01-01 00:00:00;1000,5;1000,5;1000,5;-20,0;4,0;-19,0;-21,0;40;1",
    "v2;;c2;SCC6;2025-01-01 00:00:00;-5,0;0,0;0,0;4,0;8,0;5,0;3,0;20;",
    "v1;u1;c1;ML3;2025-01-01 03:00:00;2000,0;2000,0;3000,5;-20,0;12,0;-19,0;-21,0;40;1",
    "v3;u2;c3;ML3;not-a-time;700,0;700,0;700,0;0,0;5,0;1,0;-1,0;40;2",
    "v2;;c2;SCC6;2025-01-01 04:00:00;;0,0;0,0;4,0;10,0;5,0;3,0;20;",
]


def _h(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour)


@pytest.fixture(scope="module")
def dirty(spark):
    lines = spark.createDataFrame(
        [("golden.csv", i + 1, line) for i, line in enumerate(DIRTY)], "file_name string, line_no long, line string"
    )
    readings, quarantine = parse_export_lines(lines, numeric_size=True)
    assert quarantine.count() == 0
    return readings.drop("file_name", "line_no").withColumns(
        {"terminal_code": F.lit("T1"), "ingested_at": F.lit(_h(6))}
    ).withColumnRenamed("TemperatureSupply", "RemperatureSupply")


def test_dirty_telemetry_pipeline(dirty):
    hourly = ff.clean_hourly(dirty)
    assert hourly.count() == 3
    dense = ff.filled_grid(hourly)
    rows = {r.EventTime.hour: r for r in dense.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    want = {
        0: (1000.5, 2, 1, 6.008, 2.828427, 500.25),
        1: (None, 2, 1, 8.004, None, 500.25),
        2: (None, 2, 1, 10.0, None, 500.25),
        3: (2000.0, 1, 1, 11.996, None, 2000.0),
        4: (0.0, 1, 0, 10.0, None, 2000.0),
    }
    for h, (p, cc, cu, amb, amb_std, ppc) in want.items():
        r = rows[h]
        assert r.AvPowerCons == p
        assert (r.container_count, r.customer_count) == (cc, cu)
        assert r.TemperatureAmbient == pytest.approx(amb, abs=1e-6)
        assert (r.TemperatureAmbient_std is None) == (amb_std is None)
        if amb_std is not None:
            assert r.TemperatureAmbient_std == pytest.approx(amb_std, abs=1e-6)
        assert r.power_per_container == pytest.approx(ppc)


def test_uncleaned_load_kw(dirty):
    rows = {r.hour.hour: r.load_kw for r in rollup.hourly_load_kw(dirty).collect()}
    assert rows == {0: pytest.approx(1.996), 3: pytest.approx(2.0)}


@pytest.fixture(scope="module")
def ramp(spark):
    rows = [("T1", dt.datetime(2025, 3, 1) + dt.timedelta(hours=h), float(h)) for h in range(200)]
    return spark.createDataFrame(rows, "terminal_code string, EventTime timestamp_ntz, AvPowerCons double")


def _by_hour(df, col):
    base = dt.datetime(2025, 3, 1)
    return {int((r.EventTime - base).total_seconds() // 3600): r[col] for r in df.select("EventTime", col).collect()}


def test_ramp_windows(ramp):
    out = features.lag_features(ramp, ["AvPowerCons"], (24,))
    out = features.lagged_rolling_stats(out)
    out = features.strict_rolling_mean(out)
    out = features.seasonal_diff(out)
    lag = _by_hour(out, "AvPowerCons_lag_24")
    assert lag[23] is None and lag[24] == 0 and lag[150] == 126
    mean24, std24 = _by_hour(out, "power_roll_mean_24"), _by_hour(out, "power_roll_std_24")
    assert mean24[28] is None and mean24[29] == pytest.approx(2.5) and std24[29] == pytest.approx(1.870829, abs=1e-6)
    assert mean24[120] == pytest.approx(120 - 35.5) and std24[120] == pytest.approx(7.071068, abs=1e-6)
    mean168 = _by_hour(out, "power_roll_mean_168")
    assert mean168[46] is None and mean168[47] == pytest.approx(11.5) and mean168[199] == pytest.approx(199 - 107.5)
    strict = _by_hour(out, "Power_roll_mean_24_to_48")
    assert strict[46] is None and strict[47] == pytest.approx(11.5) and strict[100] == pytest.approx(64.5)
    diff = _by_hour(out, "power_diff_24")
    assert diff[23] is None and all(diff[h] == 24 for h in range(24, 200))


def test_ramp_trailing_and_row_lags(ramp):
    sparse = ramp.withColumnsRenamed({"EventTime": "timestamp", "AvPowerCons": "total_power"})
    trail = features.trailing_mean(sparse)
    vals = {r.timestamp: r.power_rolling_6h for r in trail.collect()}
    ordered = [vals[k] for k in sorted(vals)]
    assert ordered[4] is None and ordered[5] == pytest.approx(2.5) and ordered[50] == pytest.approx(47.5)
    gap = sparse.where(F.col("total_power") != 100)
    rowlag = features.lag_features(gap, ["total_power"], (24,), ["terminal_code"], "timestamp")
    at124 = rowlag.where(F.col("total_power") == 124).first()
    assert at124.total_power_lag_24 == 99
    dense = timeline.densify(ramp.where(F.col("AvPowerCons") != 100))
    hourlag = features.lag_features(dense, ["AvPowerCons"], (24,))
    assert _by_hour(hourlag, "AvPowerCons_lag_24")[124] is None


def test_ramp_trainable_rows(ramp):
    lagged = features.lag_features(ramp, ["AvPowerCons"], (168,))
    assert lagged.where(F.col("AvPowerCons_lag_168").isNotNull()).count() == 32


def test_score_metrics(spark):
    rows = [("s", 100.0, 110.0, 120.0), ("s", 200.0, 190.0, 210.0), ("s", 300.0, 300.0, 330.0),
            ("s", 400.0, 380.0, 399.0), ("s", 500.0, 450.0, 480.0)]
    df = spark.createDataFrame(rows, "k string, y double, point double, p90 double")
    c = metrics.contest_scores(df, ["k"]).first()
    assert (c.n, c.mae_all, c.mae_peak) == (5, pytest.approx(18), pytest.approx(50))
    assert c.pinball_p90 == pytest.approx(4.98) and c.combined == pytest.approx(24.996)
    r = metrics.regression_metrics(df.withColumnRenamed("point", "p"), ["k"]).first()
    assert r.rmse == pytest.approx(24.899799, abs=1e-6) and r.r2 == pytest.approx(0.969)
    assert r.mape_pct == pytest.approx(6.0) and r.relative_mae_pct == pytest.approx(6.0)
    assert r.precision_pct == pytest.approx(94.0) and r.accuracy_pct == pytest.approx(96.9)
    w = forecasts_weights(spark)
    assert w == [1, 1, 1, 1, 2]


def forecasts_weights(spark):
    from frostline.jobs.forecasts import peak_weights

    df = spark.createDataFrame([("T", float(v)) for v in (100, 200, 300, 400, 500)], "terminal_code string, load_kw double")
    out = peak_weights(df, "load_kw").orderBy("load_kw").collect()
    assert out[0].p80 == pytest.approx(420)
    return [r.weight for r in out]


def test_constant_actual_r2(spark):
    df = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 5.0, 5.0), ("b", 5.0, 6.0)], "k string, y double, p double")
    got = {r.k: r.r2 for r in metrics.regression_metrics(df, ["k"]).collect()}
    assert got == {"a": 1.0, "b": 0.0}
