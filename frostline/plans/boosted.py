"""Boosted-tree point and P90 load models: fitting, forecasting, backtesting.

The feature frame is hourly, so it is checkpointed once and every boosting
round reads that small table, never the raw readings.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from frostline.jobs.timeline import backtest_grid
from frostline.ml.boosting import BoostedQuantileModel, fit_boosted_quantile
from frostline.operators import features as feat
from frostline.operators.metrics import contest_scores
from frostline.operators.quantiles import pooled_quantile
from frostline.operators.targets import parse_targets
from frostline.plans.feature_frame import MAIN_FEATURES, clean_hourly, frame_for_run, model_frame
from frostline.plans.training import chronological_split, trainable_rows
from frostline.schema import EVENT_TIME, POWER, TERMINAL
from frostline.session import materialize

#: Trees and leaves of the forecast models, and of the smaller ones of the backtest.
TREES, LEAVES = 400, 63
BACKTEST_TREES, BACKTEST_LEAVES = 300, 31
#: Runs of target hours that are forecast at the same time.
PARALLEL_RUNS = 4


def with_peak_weights(rows: DataFrame, label: str, q: float = 0.8) -> DataFrame:
    """Weight 2 where the label is at or above the pooled ``q`` quantile."""
    thr = pooled_quantile(rows, label, q)
    return rows.withColumn("weight", F.when(F.col(label) >= thr, F.lit(2)).otherwise(F.lit(1)))


def fit_point_and_p90(
    train: DataFrame, features: Sequence[str], label: str = "y_kw", trees: int = TREES, leaves: int = LEAVES
) -> tuple[BoostedQuantileModel, BoostedQuantileModel]:
    """Peak-weighted absolute-error model and unweighted pinball(0.9) model, fitted
    side by side."""
    weighted = materialize(with_peak_weights(train, label))
    with ThreadPoolExecutor(2) as pool:
        fits = [
            pool.submit(fit_boosted_quantile, weighted, list(features), label, alpha, weight, trees, leaves)
            for alpha, weight in ((0.5, "weight"), (0.9, None))
        ]
        return fits[0].result(), fits[1].result()


def adjust_forecast(df: DataFrame, point: str = "_point", p90: str = "_p90") -> DataFrame:
    """Clamp the point forecast at 0 and floor the P90 at 1.05 x point."""
    clamped = F.when(F.col(point) < 0, F.lit(0.0)).otherwise(F.col(point))
    return df.withColumn(point, clamped).withColumn(
        p90, F.when(F.col(p90) < 1.05 * F.col(point), 1.05 * F.col(point)).otherwise(F.col(p90))
    )


def main_training_rows(readings: DataFrame, val_days: int = 30) -> DataFrame:
    """Train side of the trainable hours, with ``y_kw`` in kW."""
    split = chronological_split(trainable_rows(model_frame(readings)), val_days)
    return split.where(F.col("side") == "train").withColumn("y_kw", F.col(POWER) / 1000.0)


def target_runs(parsed: DataFrame) -> list[datetime]:
    """First hour of each run: the valid target hours of all terminals, in order, cut
    where more than 24 hours lie between two.  Every run gets models of its own."""
    hours = parsed.where(F.col("target_time").isNotNull()).select("target_hour").distinct()
    # One row for each requested hour, however long the list is.
    before = F.lag("target_hour").over(Window.orderBy("target_hour"))
    firsts = hours.withColumn("_before", before).where("_before IS NULL OR target_hour > _before + INTERVAL 24 HOURS")
    return [r.target_hour for r in firsts.orderBy("target_hour").collect()]


def forecast_run(spark: SparkSession, hourly: DataFrame, asked: DataFrame, first: datetime, model_dir: str, trees: int) -> DataFrame:
    """Forecasts of the ``asked`` hours of one run, from models trained on all hours
    earlier than 24 hours before its ``first``."""
    cut = first - timedelta(hours=24)
    frame = materialize(frame_for_run(hourly, cut, asked.withColumnRenamed("target_hour", "target_time")))
    train = trainable_rows(frame).where(F.col(EVENT_TIME) < cut).withColumn("y_kw", F.col(POWER) / 1000.0)
    point, p90 = fit_point_and_p90(train, MAIN_FEATURES, trees=trees)
    name = first.strftime("run-%Y-%m-%dT%H")
    point.save(spark, os.path.join(model_dir, name, "point"))
    p90.save(spark, os.path.join(model_dir, name, "p90"))
    # A terminal without earlier readings has no frame; its hours keep their calendar inputs.
    known = [c for c in MAIN_FEATURES if c not in feat.CALENDAR]
    rows = feat.calendar_features(asked.withColumnRenamed("target_hour", EVENT_TIME)).join(
        frame.select(TERMINAL, EVENT_TIME, *known), [TERMINAL, EVENT_TIME], "left"
    )
    scored = adjust_forecast(p90.predict_column(point.predict_column(rows, "_point"), "_p90"))
    return scored.select(TERMINAL, F.col(EVENT_TIME).alias("target_hour"), "_point", "_p90")


def forecast_targets(
    spark: SparkSession, readings: DataFrame, targets: DataFrame, model_dir: str, trees: int = TREES
) -> DataFrame:
    """Forecast every target row in kW, run by run.

    No reading of an hour later than 24 hours before a target hour can change its
    forecast.  Hours whose day-old load is unknown have NULL lags, which the trees
    route to their own branch.
    """
    parsed = materialize(parse_targets(targets).withColumn("_row", F.monotonically_increasing_id()))
    hourly = materialize(clean_hourly(readings))
    first_hour = hourly.groupBy(TERMINAL).agg(F.min(EVENT_TIME).alias("_first"))
    asked = parsed.where(F.col("target_time").isNotNull()).select(TERMINAL, "target_hour").distinct()
    runs = target_runs(parsed)
    scored = spark.createDataFrame([], StructType([*asked.schema.fields, StructField("_point", DoubleType()), StructField("_p90", DoubleType())]))

    def forecast(first: datetime, after: datetime) -> DataFrame:
        own = asked.where((F.col("target_hour") >= first) & (F.col("target_hour") < after))
        return forecast_run(spark, hourly, own, first, model_dir, trees)

    with ThreadPoolExecutor(PARALLEL_RUNS) as pool:
        for part in pool.map(forecast, runs, [*runs[1:], datetime.max]):
            scored = scored.unionByName(part)
    out = (
        parsed.join(first_hour, TERMINAL, "left")
        .join(scored, [TERMINAL, "target_hour"], "left")
        .withColumn("_ok", F.col("target_time").isNotNull() & (F.col("target_hour") >= F.col("_first")))
    )
    return out.select(
        "_row", TERMINAL, "timestamp_utc",
        F.when(F.col("_ok"), F.col("_point")).alias("pred_power_kw"),
        F.when(F.col("_ok"), F.col("_p90")).alias("pred_p90_kw"),
    )


def run_peak_forecast(
    spark: SparkSession, readings_path: str, targets_path: str, out_dir: str, trees: int = TREES
) -> DataFrame:
    """Entry point: fit both models of each run, save them under ``out_dir/models`` and
    write ``out_dir/forecast`` (CSV, in target-list order).

    The output is range-partitioned by row order, so its part files read in
    sequence give the target list's order without funnelling it through one
    task.
    """
    fc = materialize(
        forecast_targets(
            spark, spark.read.parquet(readings_path), spark.read.parquet(targets_path),
            os.path.join(out_dir, "models"), trees,
        )
    )
    (
        fc.orderBy("_row").drop("_row")
        .write.option("header", True).csv(os.path.join(out_dir, "forecast"))
    )
    return fc.drop("_row")


# Inputs of the backtest models.
BACKTEST_FEATURES = [
    "Hour", "DayOfWeek", "Month", "DayOfYear",
    "Power_lag_24", "Power_lag_48", "Power_lag_168",
    "Yard_lag_24", "Temp_lag_24", "Temp_Set_lag_24", "Temp_Delta_lag_24",
    "Power_roll_mean_24_to_48",
]


def backtest_frame(readings: DataFrame) -> DataFrame:
    """Uncleaned hourly grid with forward-filled covariates and the backtest
    features (load in kW)."""
    dense = backtest_grid(readings).withColumn("y_kw", F.col(POWER) / 1000.0)
    t = F.col(EVENT_TIME)
    out = dense.withColumns(
        {"Hour": F.hour(t), "DayOfWeek": F.weekday(t), "Month": F.month(t), "DayOfYear": F.dayofyear(t)}
    )
    out = feat.lag_features(out, ["y_kw"], (24, 48, 168))
    out = feat.lag_features(out, ["YardVolume", "TempAmbient", "TempSetPoint"], (24,))
    out = out.withColumnsRenamed(
        {
            "y_kw_lag_24": "Power_lag_24", "y_kw_lag_48": "Power_lag_48", "y_kw_lag_168": "Power_lag_168",
            "YardVolume_lag_24": "Yard_lag_24", "TempAmbient_lag_24": "Temp_lag_24",
            "TempSetPoint_lag_24": "Temp_Set_lag_24",
        }
    ).withColumn("Temp_Delta_lag_24", F.col("Temp_lag_24") - F.col("Temp_Set_lag_24"))
    return feat.strict_rolling_mean(out, "y_kw")


def backtest(readings: DataFrame, val_days: int = 30, trees: int = BACKTEST_TREES) -> DataFrame:
    """Hold out each terminal's last ``val_days`` of scoring hours, fit both
    models on earlier hours and score the held-out hours per terminal."""
    frame = backtest_frame(readings)
    scoring = frame.where(F.col(POWER).isNotNull() & F.col("Power_lag_168").isNotNull())
    split = materialize(chronological_split(scoring, val_days))
    train = split.where(F.col("side") == "train")
    point, p90 = fit_point_and_p90(train, BACKTEST_FEATURES, trees=trees, leaves=BACKTEST_LEAVES)
    val = split.where(F.col("side") == "validation")
    scored = adjust_forecast(p90.predict_column(point.predict_column(val, "_point"), "_p90"))
    rows = scored.select(TERMINAL, F.col("y_kw").alias("y"), F.col("_point").alias("point"), F.col("_p90").alias("p90"))
    return contest_scores(rows, [TERMINAL], count_name="n_hours")
