"""Seasonal-blend baseline: forecast file and holdout score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import format_utc
from frostline.operators import forecasts, rollup
from frostline.operators.metrics import contest_scores
from frostline.operators.targets import valid_targets
from frostline.schema import TERMINAL
from frostline.session import materialize


def baseline_forecast_table(readings: DataFrame, targets: DataFrame, keep_time: bool = False) -> DataFrame:
    """Seasonal-blend point and P90 forecast (kW) of every valid target row.

    The hourly load (terminals x hours) is checkpointed once, so both
    lookups read it instead of rescanning the readings.
    """
    load = materialize(rollup.hourly_load_kw(readings))
    rows = valid_targets(targets).select(TERMINAL, "target_time")
    out = forecasts.seasonal_blend(load, rows)
    cols = [TERMINAL, format_utc("target_time").alias("timestamp_utc"), "pred_power_kw", "pred_p90_kw"]
    if keep_time:
        cols.append("target_time")
    return out.select(*cols)


def write_forecast(forecast: DataFrame, path: str, time_col: str = "timestamp_utc") -> None:
    """Write CSV part files with headers, rows ordered by time (then terminal).

    The global sort range-partitions the rows, so part files read in name
    order are in time order and no single task holds the whole forecast.
    """
    (
        forecast.orderBy(time_col, TERMINAL)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def run_baseline_forecast(
    spark: SparkSession, readings_path: str, targets_path: str, out_path: str
) -> DataFrame:
    """Entry point: read readings and targets (Parquet), write the forecast."""
    forecast = baseline_forecast_table(spark.read.parquet(readings_path), spark.read.parquet(targets_path))
    write_forecast(forecast, out_path)
    return forecast


def blend_holdout(readings: DataFrame, days: int = 7) -> DataFrame:
    """Contest score of the seasonal blend on each series' last ``days`` days
    of observed hours."""
    load = materialize(rollup.hourly_load_kw(readings))
    latest = load.groupBy(TERMINAL).agg(F.max("hour").alias("_latest"))
    evaluation = (
        load.join(latest, TERMINAL)
        .where(F.col("hour") >= F.col("_latest") - F.make_dt_interval(days=F.lit(days)))
        .select(TERMINAL, F.col("hour").alias("target_time"), F.col("load_kw").alias("y"))
    )
    scored = forecasts.seasonal_blend(load, evaluation, digits=None).select(
        TERMINAL, "y", F.col("pred_power_kw").alias("point"), F.col("pred_p90_kw").alias("p90")
    )
    return contest_scores(scored, [TERMINAL])
