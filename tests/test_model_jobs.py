"""Jobs that build training tables, fit models and forecast, on the given tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frostline.jobs import models, timeline
from frostline.operators import rollup
from frostline.operators.targets import valid_targets
from frostline.plans import boosted, training
from frostline.sources.tables import readings, targets
from tests.oracle import assert_same_rows


def test_feature_frame_is_an_hourly_grid_with_exact_lags(spark, mid_dir):
    frame = timeline.build_feature_frame(spark, mid_dir)
    assert len(frame.columns) == 53
    for _, series in frame.toPandas().sort_values("EventTime").groupby("terminal_code"):
        assert (series.EventTime.diff().dropna() == pd.Timedelta(hours=1)).all()
        load = series.AvPowerCons.astype(float)
        for lag in (24, 168):
            assert np.allclose(series[f"AvPowerCons_lag_{lag}"].astype(float), load.shift(lag), equal_nan=True)


def test_training_split_matches_sql_and_its_files(spark, mid_dir, tmp_path):
    out = str(tmp_path / "split")
    manifest = training.run_training_split(spark, os.path.join(mid_dir, "reefer_readings.parquet"), out)
    assert_same_rows(manifest, mid_dir, models.PREPARE_TRAINING_SPLIT_SQL)
    for side in ("train", "validation"):
        rows = spark.read.parquet(os.path.join(out, side))
        assert rows.count() == manifest.agg(F.sum(f"{side}_rows")).first()[0]


def test_feature_export_writes_trainable_hours(spark, mid_dir, tmp_path):
    out = str(tmp_path / "export")
    export = models.export_feature_tables(spark, mid_dir, out)
    assert len(export.columns) == 27
    assert export.where("AvPowerCons IS NULL OR AvPowerCons_lag_168 IS NULL").isEmpty()
    frame = spark.read.parquet(os.path.join(out, "features"))
    assert export.join(frame, ["terminal_code", "EventTime"], "left_anti").isEmpty()


def test_backtest_scores_add_up(spark, mid_dir):
    readings = spark.read.parquet(os.path.join(mid_dir, "reefer_readings.parquet"))
    rows = boosted.backtest(readings, trees=20).collect()
    assert rows
    for r in rows:
        assert 0 < r.n_hours <= 721
        assert r.combined == pytest.approx(0.5 * r.mae_all + 0.3 * r.mae_peak + 0.2 * r.pinball_p90, abs=1e-9)


def test_warmer_air_shifts_load_by_the_fitted_slope(spark, mid_dir):
    slope = {r.terminal_code: r.coef_avg_ambient for r in models.fit_linear_load(spark, mid_dir).collect()}
    rows = models.what_if_ambient(spark, mid_dir).collect()
    assert {r.terminal_code for r in rows} == set(slope)
    for r in rows:
        if slope[r.terminal_code] is None:
            assert r.base_mean_w is None and r.pct_change is None
        else:
            assert r.shifted_mean_w - r.base_mean_w == pytest.approx(5 * slope[r.terminal_code], rel=1e-6, abs=1e-6)


def test_valid_requests_are_scored_and_others_keep_their_error(spark, mid_dir):
    scored = models.score_scoring_requests(spark, mid_dir).toPandas()
    checked = models.validate_scoring_requests(spark, mid_dir).toPandas().set_index("request_id")
    assert sorted(scored.request_id) == sorted(checked.index)
    valid = checked.is_valid.loc[scored.request_id].to_numpy()
    assert valid.any() and not valid.all()
    assert (scored.predicted_power_load.notna() == valid).all() and (scored.error.isna() == valid).all()
    assert np.isfinite(scored.predicted_power_load[valid]).all()


def test_last_state_forecast_covers_every_valid_target_alike_on_reruns(spark, mid_dir):
    def forecast():
        return sorted(map(tuple, models.forecast_from_last_state(spark, mid_dir).collect()))

    rows = forecast()
    assert len(rows) == valid_targets(targets(spark, mid_dir)).count() > 0
    assert all(np.isfinite(power) for *_, power in rows)
    assert forecast() == rows


def test_early_stopped_model_beats_the_training_mean(spark, mid_dir):
    found = models.early_stopped_model(spark, mid_dir).first()
    rows = models.sparse_training_rows(rollup.hourly_rollup_compact(readings(spark, mid_dir))).toPandas()
    held_out = rows.is_validation
    assert (found.train_rows, found.validation_rows) == ((~held_out).sum(), held_out.sum())
    by_mean = (rows.total_power[held_out] - rows.total_power[~held_out].mean()).abs().mean()
    assert 1 <= found.trees <= 1000 and found.validation_mae < by_mean
