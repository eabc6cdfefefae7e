"""Target-hour parsing, seasonal baselines, history lookups and splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.rollups import HOURLY_LOAD_KW_SQL, HOURLY_ROLLUP_COMPACT_SQL
from frostline.operators import forecasts, rollup
from frostline.operators.metrics import contest_scores
from frostline.operators.targets import parse_targets, valid_targets
from frostline.plans.baseline import baseline_forecast_table, blend_holdout, run_baseline_forecast
from frostline.session import materialize, work_dir
from frostline.schema import TERMINAL
from frostline.sources.tables import readings, targets
from frostline.sqltext import parse_utc

# Target rows with their parsed UTC time.
READ_TARGET_HOURS_SQL = f"""
SELECT terminal_code, timestamp_utc, {parse_utc('timestamp_utc')} AS target_time FROM target_hours
"""


def read_target_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested hours with the original text and the parsed UTC time."""
    return parse_targets(targets(spark, data_dir)).select(TERMINAL, "timestamp_utc", "target_time")


_VALID_T = f"SELECT terminal_code, t FROM (SELECT terminal_code, {parse_utc('timestamp_utc')} AS t FROM target_hours) WHERE t IS NOT NULL"
_FMT = "strftime(t, '%Y-%m-%dT%H:%M:%SZ')"

# Yesterday's load at the same hour, P90 +10 %.
SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}), t AS ({_VALID_T})
SELECT t.terminal_code, {_FMT} AS timestamp_utc, l.load_kw AS pred_power_kw, l.load_kw * 1.10 AS pred_p90_kw
FROM t LEFT JOIN l ON l.terminal_code = t.terminal_code AND l.hour = t.t - INTERVAL 24 HOUR
"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same hour yesterday as the point forecast, P90 a 10 % uplift, in kW."""
    load = rollup.hourly_load_kw(readings(spark, data_dir))
    return forecasts.seasonal_naive(load, valid_targets(targets(spark, data_dir)))


# Seasonal blend of yesterday and last week, rounded to 6 places.
BASELINE_FORECAST_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}), t AS ({_VALID_T}),
j AS (SELECT t.terminal_code, t.t, d.load_kw AS d, w.load_kw AS w FROM t
      LEFT JOIN l d ON d.terminal_code = t.terminal_code AND d.hour = t.t - INTERVAL 24 HOUR
      LEFT JOIN l w ON w.terminal_code = t.terminal_code AND w.hour = t.t - INTERVAL 168 HOUR),
p AS (SELECT terminal_code, t, coalesce(0.7 * d + 0.3 * w, d, w, 0.0) AS point FROM j)
SELECT terminal_code, {_FMT} AS timestamp_utc, round(point, 6) AS pred_power_kw,
       round(1.10 * point, 6) AS pred_p90_kw
FROM p
"""


def baseline_forecast(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Seasonal-blend forecast of every valid target row, in kW.

    Writes the forecast file (ordered by time) and returns the forecast.
    """
    return run_baseline_forecast(
        spark,
        os.path.join(data_dir, "reefer_readings.parquet"),
        os.path.join(data_dir, "target_hours.parquet"),
        out_path or work_dir(spark, "baseline_forecast"),
    )


_BLEND_EVAL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}),
e AS (SELECT * FROM l WHERE hour >= (SELECT max(hour) FROM l m WHERE m.terminal_code = l.terminal_code) - INTERVAL 7 DAY),
j AS (SELECT e.terminal_code, e.hour, e.load_kw AS y, coalesce(0.7 * d.load_kw + 0.3 * w.load_kw, d.load_kw, w.load_kw, 0.0) AS point
      FROM e LEFT JOIN l d ON d.terminal_code = e.terminal_code AND d.hour = e.hour - INTERVAL 24 HOUR
             LEFT JOIN l w ON w.terminal_code = e.terminal_code AND w.hour = e.hour - INTERVAL 168 HOUR),
s AS (SELECT *, 1.10 * point AS p90, quantile_cont(y, 0.8) OVER (PARTITION BY terminal_code) AS q FROM j)
"""


def _score_sql(source: str, keys: str, n_name: str) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS {n_name}, avg(abs(y - point)) AS mae_all,
       avg(CASE WHEN y >= q THEN abs(y - point) END) AS mae_peak,
       avg(greatest(0.9 * (y - p90), -0.1 * (y - p90))) AS pinball_p90,
       0.5 * avg(abs(y - point)) + 0.3 * avg(CASE WHEN y >= q THEN abs(y - point) END)
         + 0.2 * avg(greatest(0.9 * (y - p90), -0.1 * (y - p90))) AS combined
FROM {source} GROUP BY {keys}"""


# Contest score of the seasonal blend on each terminal's last 7 days.
BLEND_HOLDOUT_SCORE_SQL = _BLEND_EVAL + _score_sql("s", "terminal_code", "n")


def blend_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contest score of the seasonal blend on each terminal's last 7 days."""
    return blend_holdout(readings(spark, data_dir), days=7)


# Load at exactly t - 24 h and t - 168 h, else the terminal's mean.
TARGET_LAG_LOOKUP_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_COMPACT_SQL}),
t AS (SELECT terminal_code, timestamp_utc, {parse_utc('timestamp_utc')} AS target_time FROM target_hours),
m AS (SELECT terminal_code, avg(total_power) AS mean_power FROM h GROUP BY 1)
SELECT t.terminal_code, t.timestamp_utc, t.target_time,
       coalesce(d.total_power, m.mean_power) AS power_lag_24,
       coalesce(w.total_power, m.mean_power) AS power_lag_168
FROM t LEFT JOIN h d ON d.terminal_code = t.terminal_code AND d.timestamp = t.target_time - INTERVAL 24 HOUR
       LEFT JOIN h w ON w.terminal_code = t.terminal_code AND w.timestamp = t.target_time - INTERVAL 168 HOUR
       LEFT JOIN m ON m.terminal_code = t.terminal_code
WHERE t.target_time IS NOT NULL
"""


def target_lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 24 and 168 hours before each target, falling back to the mean."""
    history = materialize(rollup.hourly_rollup_compact(readings(spark, data_dir)))
    rows = valid_targets(targets(spark, data_dir)).select(TERMINAL, "timestamp_utc", "target_time")
    return forecasts.lookup_lags_with_fallback(rows, history).select(
        TERMINAL, "timestamp_utc", "target_time", "power_lag_24", "power_lag_168"
    )


# Last observed visit count and ambient temperature on every target row.
ATTACH_LAST_STATE_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_COMPACT_SQL}),
s AS (SELECT terminal_code, arg_max(reefer_count, timestamp) AS reefer_count,
             arg_max(avg_ambient, timestamp) AS avg_ambient FROM h GROUP BY 1),
t AS (SELECT terminal_code, timestamp_utc, {parse_utc('timestamp_utc')} AS target_time FROM target_hours)
SELECT t.terminal_code, t.timestamp_utc, t.target_time, s.reefer_count::BIGINT AS reefer_count, s.avg_ambient
FROM t LEFT JOIN s USING (terminal_code) WHERE t.target_time IS NOT NULL
"""


def attach_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's last visit count and ambient copied onto its targets."""
    history = rollup.hourly_rollup_compact(readings(spark, data_dir))
    rows = valid_targets(targets(spark, data_dir)).select(TERMINAL, "timestamp_utc", "target_time")
    return forecasts.attach_last_state(rows, history, ["reefer_count", "avg_ambient"]).select(
        TERMINAL, "timestamp_utc", "target_time", "reefer_count", "avg_ambient"
    )


# The 24 latest existing hours of each terminal, ranked from the latest.
LATEST_OBSERVED_HOURS_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY terminal_code ORDER BY hour DESC)::INT AS recency FROM l)
SELECT terminal_code, hour, load_kw, recency FROM r WHERE recency <= 24
"""


def latest_observed_hours(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Each terminal's ``n`` most recent observed hours of load in kW."""
    load = rollup.hourly_load_kw(readings(spark, data_dir))
    return forecasts.latest_rows(load, n).select(TERMINAL, "hour", "load_kw", F.col("recency").cast("int"))


# Last week of history followed by the baseline forecast, per terminal.
HISTORY_AND_FORECAST_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY terminal_code ORDER BY hour DESC) AS rn FROM l),
f AS ({BASELINE_FORECAST_SQL})
SELECT terminal_code, 'history' AS kind, hour, load_kw FROM r WHERE rn <= 168
UNION ALL
SELECT DISTINCT terminal_code, 'forecast' AS kind, strptime(timestamp_utc, '%Y-%m-%dT%H:%M:%SZ') AS hour,
       pred_power_kw AS load_kw FROM f
"""


def history_and_forecast(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Last week of observed load and the baseline forecast, labelled by kind."""
    raw = readings(spark, data_dir)
    load = materialize(rollup.hourly_load_kw(raw))
    history = forecasts.latest_rows(load, n).select(
        TERMINAL, F.lit("history").alias("kind"), "hour", "load_kw"
    )
    forecast = (
        baseline_forecast_table(raw, targets(spark, data_dir), keep_time=True)
        .select(TERMINAL, F.lit("forecast").alias("kind"), F.col("target_time").alias("hour"),
                F.col("pred_power_kw").alias("load_kw"))
        .dropDuplicates([TERMINAL, "hour"])
    )
    return history.unionByName(forecast)


# Train / validation label per observed hour, holding out the last 30 days.
TIME_SPLIT_HOURLY_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}),
s AS (SELECT *, max(hour) OVER (PARTITION BY terminal_code) - INTERVAL 30 DAY AS split_date FROM l)
SELECT terminal_code, hour, load_kw, CASE WHEN hour < split_date THEN 'train' ELSE 'validation' END AS side,
       split_date::TIMESTAMP AS split_date
FROM s
"""


def time_split(load: DataFrame, val_days: int = 30, time_col: str = "hour") -> DataFrame:
    cut = load.groupBy(TERMINAL).agg(
        (F.max(time_col) - F.make_dt_interval(days=F.lit(val_days))).alias("split_date")
    )
    return load.join(cut, TERMINAL).withColumn(
        "side", F.when(F.col(time_col) < F.col("split_date"), "train").otherwise("validation")
    )


def time_split_hourly(spark: SparkSession, data_dir: str, val_days: int = 30) -> DataFrame:
    """Label each observed hour train or validation (last ``val_days`` held out)."""
    load = materialize(rollup.hourly_load_kw(readings(spark, data_dir)))
    return time_split(load, val_days).select(TERMINAL, "hour", "load_kw", "side", "split_date")


# Weight 2 for training hours at or above the terminal's training P80.
PEAK_WEIGHTS_SQL = f"""
WITH s AS ({TIME_SPLIT_HOURLY_SQL}),
t AS (SELECT * FROM s WHERE side = 'train'),
q AS (SELECT terminal_code, quantile_cont(load_kw, 0.8) AS p80 FROM t GROUP BY 1)
SELECT terminal_code, hour, load_kw, p80, CASE WHEN load_kw >= p80 THEN 2 ELSE 1 END AS weight
FROM t JOIN q USING (terminal_code)
"""


def peak_weights(rows: DataFrame, value: str, q: float = 0.8, weight: int = 2, keys=(TERMINAL,)) -> DataFrame:
    """Weight ``weight`` where ``value`` >= the group's ``q`` quantile, else 1."""
    thr = rows.groupBy(*keys).agg(F.percentile(value, q).alias("p80"))
    return rows.join(thr, list(keys)).withColumn(
        "weight", F.when(F.col(value) >= F.col("p80"), F.lit(weight)).otherwise(F.lit(1))
    )


def peak_weights_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double weight for training hours at or above the training P80."""
    load = materialize(rollup.hourly_load_kw(readings(spark, data_dir)))
    train = time_split(load, 30).where(F.col("side") == "train")
    return peak_weights(train, "load_kw").select(TERMINAL, "hour", "load_kw", "p80", "weight")


__all__ = ["contest_scores"]
