"""Model jobs: boosted point/P90 load models, forecasts, backtests, linear
fits, operating-state clustering and bulk request scoring."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions import format_utc
from frostline.jobs.rollups import CLEAN_TELEMETRY_SQL
from frostline.jobs.timeline import backtest_grid
from frostline.ml import boosting, clustering, gbt, linear
from frostline.operators import forecasts, rollup
from frostline.operators.features import lag_features
from frostline.operators.requests import REQUEST_FIELDS, validate_requests
from frostline.operators.targets import valid_targets
from frostline.plans import boosted, training
from frostline.plans.feature_frame import MAIN_FEATURES
from frostline.schema import EVENT_TIME, TERMINAL
from frostline.session import materialize, work_dir
from frostline.sources.tables import readings, scoring_requests, targets


def _path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


# --- training split and exports ----------------------------------------------------

def prepare_training_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, val_days: int = 30) -> DataFrame:
    """Write train, validation and manifest tables; return the manifest."""
    out = out_dir or work_dir(spark, "training_split")
    return training.run_training_split(spark, _path(data_dir, "reefer_readings"), out, val_days).select(
        TERMINAL, "split_date", "train_rows", "validation_rows", "validation_days"
    )


# Train and validation hours per terminal: observed hours with an observed hour a week earlier.
PREPARE_TRAINING_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_TELEMETRY_SQL}),
hours AS (SELECT DISTINCT terminal_code, date_trunc('hour', EventTime)::TIMESTAMP AS h FROM clean),
known AS (SELECT terminal_code FROM clean GROUP BY 1
          HAVING count(TemperatureAmbient) > 0 AND count(TemperatureSetPoint) > 0),
trainable AS (SELECT a.terminal_code, a.h FROM hours a
              JOIN hours b ON a.terminal_code = b.terminal_code AND b.h = a.h - INTERVAL 168 HOUR
              JOIN known k ON a.terminal_code = k.terminal_code),
cut AS (SELECT terminal_code, max(h) - INTERVAL 30 DAY AS split_date FROM trainable GROUP BY 1)
SELECT terminal_code, split_date, count(*) FILTER (WHERE h < split_date)::BIGINT AS train_rows,
       count(*) FILTER (WHERE h >= split_date)::BIGINT AS validation_rows, 30::INTEGER AS validation_days
FROM trainable JOIN cut USING (terminal_code) GROUP BY 1, 2
"""


def export_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training export and the full feature frame; return the export."""
    out = out_dir or work_dir(spark, "feature_export")
    paths = training.run_feature_export(spark, _path(data_dir, "reefer_readings"), _path(data_dir, "target_hours"), out)
    return spark.read.parquet(paths["training"])


# --- boosted point and P90 models --------------------------------------------------

def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(boosted.main_training_rows(readings(spark, data_dir)))


def fit_point_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = boosted.TREES
) -> DataFrame:
    """Peak-weighted absolute-error boosted trees; in-sample predictions."""
    train = materialize(boosted.with_peak_weights(_train_rows(spark, data_dir), "y_kw"))
    model = boosting.fit_boosted_quantile(train, MAIN_FEATURES, "y_kw", 0.5, "weight", trees, boosted.LEAVES)
    model.save(spark, model_dir or work_dir(spark, "point_model"))
    return model.predict_column(train, "pred_kw").select(TERMINAL, EVENT_TIME, "y_kw", "pred_kw")


def fit_p90_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = boosted.TREES
) -> DataFrame:
    """Pinball-loss (0.9) boosted trees; in-sample P90 predictions."""
    train = _train_rows(spark, data_dir)
    model = boosting.fit_boosted_quantile(train, MAIN_FEATURES, "y_kw", 0.9, None, trees, boosted.LEAVES)
    model.save(spark, model_dir or work_dir(spark, "p90_model"))
    return model.predict_column(train, "p90_kw").select(TERMINAL, EVENT_TIME, "y_kw", "p90_kw")


def feature_importance(spark: SparkSession, data_dir: str, trees: int = boosted.TREES) -> DataFrame:
    """Inputs of the point model ranked by share of loss reduction."""
    train = materialize(boosted.with_peak_weights(_train_rows(spark, data_dir), "y_kw"))
    model = boosting.fit_boosted_quantile(train, MAIN_FEATURES, "y_kw", 0.5, "weight", trees, boosted.LEAVES)
    stats = materialize(boosting.split_statistics(spark, model))
    total = stats.select(F.sum("gain")).scalar()
    share = F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0))
    ranked = stats.withColumn("gain_share", share)
    # One row per model input (a fixed, small list), so a single ordered
    # window is bounded.
    order = Window.orderBy(F.col("gain_share").desc(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select("feature", "gain_share", "splits", "rank")


def save_and_reload_model(spark: SparkSession, data_dir: str, trees: int = boosted.TREES) -> DataFrame:
    """Save both models, reload them and rescore the training rows; every
    row shows both predictions and whether they are identical."""
    train = materialize(boosted.with_peak_weights(_train_rows(spark, data_dir), "y_kw"))
    point, p90 = boosted.fit_point_and_p90(train, MAIN_FEATURES, trees=trees)
    root = work_dir(spark, "models")
    point.save(spark, os.path.join(root, "point"))
    p90.save(spark, os.path.join(root, "p90"))
    again = boosting.BoostedQuantileModel.load(spark, os.path.join(root, "point"))
    before = point.predict_column(train, "pred_kw")
    after = again.predict_column(before, "reloaded_pred_kw")
    return after.select(
        TERMINAL, EVENT_TIME, "pred_kw", "reloaded_pred_kw",
        (F.col("pred_kw") == F.col("reloaded_pred_kw")).alias("identical"),
    )


def forecast_peak_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point and P90 forecasts (kW) of every target row from boosted trees."""
    out = out_dir or work_dir(spark, "peak_forecast")
    return boosted.run_peak_forecast(spark, _path(data_dir, "reefer_readings"), _path(data_dir, "target_hours"), out)


def backtest_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contest score per terminal of boosted trees on the last 30 days."""
    return boosted.backtest(readings(spark, data_dir)).select(
        TERMINAL, "n_hours", "mae_all", "mae_peak", "pinball_p90", "combined"
    )


# --- early-stopped model on the sparse series ---------------------------------------

SPARSE_FEATURES = ["hour", "day_of_week", "avg_ambient", "reefer_count", "power_lag_24", "power_lag_168"]


def sparse_training_rows(compact: DataFrame, val_days: int = 7) -> DataFrame:
    """Compact rollup with row lags, complete rows only, split by the last
    ``val_days`` days of each terminal."""
    lagged = lag_features(compact, ["total_power"], (24, 168), [TERMINAL], "timestamp").withColumnsRenamed(
        {"total_power_lag_24": "power_lag_24", "total_power_lag_168": "power_lag_168"}
    )
    rows = lagged.withColumns({"hour": F.hour("timestamp"), "day_of_week": F.weekday("timestamp")}).dropna(
        subset=SPARSE_FEATURES
    )
    latest = rows.groupBy(TERMINAL).agg(F.max("timestamp").alias("_latest"))
    return rows.join(latest, TERMINAL).withColumn(
        "is_validation", F.col("timestamp") >= F.col("_latest") - F.make_dt_interval(days=F.lit(val_days))
    ).drop("_latest")


def _early_stopped(compact: DataFrame):
    rows = materialize(sparse_training_rows(compact))
    model = gbt.fit_early_stopped(rows, SPARSE_FEATURES, "total_power", "is_validation")
    return rows, model


def early_stopped_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees kept, row counts and validation MAE of the early-stopped model."""
    rows, model = _early_stopped(materialize(rollup.hourly_rollup_compact(readings(spark, data_dir))))
    held_out = gbt.fill_missing(rows.where("is_validation"), SPARSE_FEATURES)
    error = F.avg(F.abs(F.col("total_power") - F.col("pred"))).alias("validation_mae")
    counts = rows.agg(
        F.lit(model.stages[-1].getNumTrees).cast("int").alias("trees"),
        F.count_if(~F.col("is_validation")).alias("train_rows"),
        F.count_if(F.col("is_validation")).alias("validation_rows"),
    )
    return counts.crossJoin(gbt.score(model, held_out, "pred").agg(error))


def forecast_from_last_state(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Early-stopped model forecast of every valid target row in watts, with
    count and ambient frozen at each terminal's last observed values."""
    history = materialize(rollup.hourly_rollup_compact(readings(spark, data_dir)))
    _, model = _early_stopped(history)
    rows = valid_targets(targets(spark, data_dir)).select(TERMINAL, "target_time")
    rows = forecasts.attach_last_state(rows, history, ["reefer_count", "avg_ambient"])
    rows = forecasts.lookup_lags_with_fallback(rows, history)
    rows = rows.withColumns({"hour": F.hour("target_time"), "day_of_week": F.weekday("target_time")})
    scored = gbt.score(model, gbt.fill_missing(rows, SPARSE_FEATURES), "Power_Predicted")
    out = materialize(scored.select(TERMINAL, format_utc("target_time").alias("timestamp_utc"), "Power_Predicted"))
    (
        out.select("timestamp_utc", "Power_Predicted").orderBy("timestamp_utc")
        .write.option("header", True).csv(out_path or work_dir(spark, "last_state_forecast"))
    )
    return out


# --- linear load model and what-if ----------------------------------------------------

LINEAR_INPUTS = ["avg_ambient", "reefer_count", "power_lag_168"]


def linear_rows(raw: DataFrame) -> DataFrame:
    """Compact rollup with the load exactly 168 hours earlier; complete rows."""
    compact = rollup.hourly_rollup_compact(raw)
    rows = forecasts.lookup_shifted(
        compact, compact, 168, "power_lag_168", [TERMINAL], "timestamp", "timestamp", "total_power"
    )
    return rows.dropna(subset=["total_power", *LINEAR_INPUTS]).withColumn("reefer_count", F.col("reefer_count").cast("double"))


def fit_linear_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-terminal least squares of load on ambient, visits and last week's load."""
    rows = materialize(linear_rows(readings(spark, data_dir)))
    fit = linear.fit_ols(rows, [TERMINAL], LINEAR_INPUTS, "total_power")
    quality = linear.fit_quality(rows, fit, [TERMINAL], LINEAR_INPUTS, "total_power")
    return fit.join(quality, TERMINAL, "left").select(
        TERMINAL, "n", "intercept", *[f"coef_{x}" for x in LINEAR_INPUTS], "r2"
    )


def what_if_ambient(spark: SparkSession, data_dir: str, delta: float = 5.0) -> DataFrame:
    """Percent change of mean predicted load if ambient were ``delta`` higher."""
    rows = materialize(linear_rows(readings(spark, data_dir)))
    fit = linear.fit_ols(rows, [TERMINAL], LINEAR_INPUTS, "total_power")
    base = linear.predict(rows, fit, [TERMINAL], LINEAR_INPUTS, "base")
    shifted = base.withColumn("avg_ambient", F.col("avg_ambient") + delta)
    shifted = shifted.drop("intercept", *[f"coef_{x}" for x in LINEAR_INPUTS], "n")
    both = linear.predict(shifted, fit, [TERMINAL], LINEAR_INPUTS, "shifted")
    agg = both.groupBy(TERMINAL).agg(F.avg("base").alias("base_mean_w"), F.avg("shifted").alias("shifted_mean_w"))
    pct = F.when(F.col("base_mean_w") != 0, 100 * (F.col("shifted_mean_w") - F.col("base_mean_w")) / F.col("base_mean_w"))
    terminals = fit.select(TERMINAL)
    return terminals.join(agg, TERMINAL, "left").select(TERMINAL, "base_mean_w", "shifted_mean_w", pct.alias("pct_change"))


# --- operating states ----------------------------------------------------------------

STATE_FEATURES = ["avg_ambient", "reefer_count"]


def _state_points(raw: DataFrame) -> DataFrame:
    compact = rollup.hourly_rollup_compact(raw).where(F.col("avg_ambient").isNotNull())
    return compact.withColumn("reefer_count", F.col("reefer_count").cast("double"))


def cluster_hourly_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means operating states of terminal-hours (ambient, visits)."""
    points = materialize(_state_points(readings(spark, data_dir)))
    labelled = clustering.cluster_states(points, STATE_FEATURES, 3, 42)
    return labelled.select(
        TERMINAL, "timestamp", "cluster",
        F.col("_centre_0").alias("centre_ambient"), F.col("_centre_1").alias("centre_count"),
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the three-state clustering, with its error bound."""
    points = materialize(_state_points(readings(spark, data_dir)))
    labelled = materialize(clustering.cluster_states(points, STATE_FEATURES, 3, 42))
    return clustering.silhouette(labelled, STATE_FEATURES)


# --- scoring requests ----------------------------------------------------------------

REQUEST_INPUTS = [name for name, _ in REQUEST_FIELDS]


def request_model_rows(raw: DataFrame) -> DataFrame:
    """Backtest grid hours with load, with the request inputs as columns."""
    grid = backtest_grid(raw).where(F.col("AvPowerCons").isNotNull())
    t = F.col(EVENT_TIME)
    return grid.withColumns(
        {"YardVolume": F.col("YardVolume").cast("double"), "Hour": F.hour(t), "DayOfWeek": F.weekday(t), "Month": F.month(t)}
    )


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inputs of valid requests and the first failing field of the rest."""
    return validate_requests(scoring_requests(spark, data_dir))


def score_requests(spark: SparkSession, requests: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model, check its inputs and score valid requests."""
    model = PipelineModel.load(model_path)
    if gbt.input_list(model) != REQUEST_INPUTS:
        raise ValueError(f"model inputs {gbt.input_list(model)} differ from the request fields {REQUEST_INPUTS}")
    checked = validate_requests(requests)
    valid = checked.where(F.col("is_valid"))
    scored = gbt.score(model, valid, "predicted_power_load").select("request_id", "predicted_power_load")
    return checked.join(scored, "request_id", "left").select("request_id", "error", "predicted_power_load")


def score_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the six-input load model, save it, and score every request."""
    rows = materialize(gbt.fill_missing(request_model_rows(readings(spark, data_dir)), REQUEST_INPUTS))
    model = gbt.fit_regressor(rows, REQUEST_INPUTS, "AvPowerCons")
    path = work_dir(spark, "request_model")
    model.write().save(path)
    return score_requests(spark, scoring_requests(spark, data_dir), path)
