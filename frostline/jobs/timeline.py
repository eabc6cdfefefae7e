"""Hour-grid, gap-fill and feature jobs per terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.rollups import (
    HOURLY_ROLLUP_BACKTEST_SQL,
    HOURLY_ROLLUP_COMPACT_SQL,
    HOURLY_ROLLUP_SQL,
    CLEAN_READINGS_SQL,
)
from frostline.operators import clean, features, rollup, timeline
from frostline.operators.targets import parse_targets
from frostline.plans import feature_frame as ff
from frostline.schema import COUNTS, EVENT_TIME, POWER, TEMPERATURES, TERMINAL
from frostline.session import materialize
from frostline.sources.tables import readings, targets
from frostline.sqltext import floor_hour, parse_utc

KEYS = [TERMINAL]


# --- reference SQL building blocks -------------------------------------------------

def _grid_sql(source: str, time_col: str = "EventTime") -> str:
    return (
        f"SELECT terminal_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS {time_col} "
        f"FROM (SELECT terminal_code, min({time_col}) AS lo, max({time_col}) AS hi "
        f"FROM {source} GROUP BY 1)"
    )


def _clip_sql(c: str) -> str:
    return (
        f"CASE WHEN h.{c} < b.{c}_lo THEN b.{c}_lo WHEN h.{c} > b.{c}_hi THEN b.{c}_hi "
        f"ELSE h.{c} END AS {c}"
    )


_BOUNDS = ", ".join(
    f"quantile_cont({c}, 0.001) AS {c}_lo, quantile_cont({c}, 0.999) AS {c}_hi"
    for c in TEMPERATURES
)

# Hourly means clipped to each terminal's 0.1 and 99.9 percentiles.
WINSORIZE_TEMPERATURES_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
b AS (SELECT terminal_code, {_BOUNDS} FROM h GROUP BY 1)
SELECT h.terminal_code, h.EventTime, {", ".join(_clip_sql(c) for c in TEMPERATURES)}
FROM h LEFT JOIN b USING (terminal_code)
"""

_W_ASC = "PARTITION BY terminal_code ORDER BY EventTime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_W_DESC = "PARTITION BY terminal_code ORDER BY EventTime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"


def _interp_sql(c: str) -> str:
    t0 = f"last_value(CASE WHEN {c} IS NOT NULL THEN EventTime END IGNORE NULLS) OVER ({_W_ASC})"
    v0 = f"last_value({c} IGNORE NULLS) OVER ({_W_ASC})"
    t1 = f"first_value(CASE WHEN {c} IS NOT NULL THEN EventTime END IGNORE NULLS) OVER ({_W_DESC})"
    v1 = f"first_value({c} IGNORE NULLS) OVER ({_W_DESC})"
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {t0} IS NULL THEN {v1} "
        f"WHEN {t1} IS NULL THEN {v0} "
        f"ELSE {v0} + ({v1} - {v0}) * date_diff('hour', {t0}, EventTime) "
        f"/ date_diff('hour', {t0}, {t1}) END AS {c}"
    )


def _ffill_bfill_sql(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER ({_W_ASC}), "
        f"first_value({c} IGNORE NULLS) OVER ({_W_DESC})) AS {c}"
    )


# Winsorized temperatures interpolated over each terminal's hour grid.
INTERPOLATE_TEMPERATURES_SQL = f"""
WITH w AS ({WINSORIZE_TEMPERATURES_SQL}),
d AS (SELECT * FROM ({_grid_sql('w')}) g LEFT JOIN w USING (terminal_code, EventTime))
SELECT terminal_code, EventTime, {", ".join(_interp_sql(c) for c in TEMPERATURES)} FROM d
"""


def winsorize_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperatures clipped to each terminal's 0.1/99.9 percentiles."""
    hourly = ff.stored_clean_hourly(readings(spark, data_dir))
    return ff.winsorized_hourly(hourly).select(TERMINAL, EVENT_TIME, *TEMPERATURES)


def interpolate_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorized hourly temperatures, gaps filled by linear interpolation."""
    hourly = ff.stored_clean_hourly(readings(spark, data_dir))
    dense = timeline.densify(ff.winsorized_hourly(hourly).select(TERMINAL, EVENT_TIME, *TEMPERATURES))
    return timeline.interpolate_time(dense, TEMPERATURES)


# Counts and power per container filled forward then backward on the grid.
FILL_COUNTS_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
d AS (SELECT * FROM ({_grid_sql('h')}) g LEFT JOIN h USING (terminal_code, EventTime))
SELECT terminal_code, EventTime, AvPowerCons,
       {", ".join(_ffill_bfill_sql(c) for c in [*COUNTS, "power_per_container"])}
FROM d
"""


def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and power per container filled forward, then backward."""
    hourly = ff.stored_clean_hourly(readings(spark, data_dir))
    dense = timeline.densify(hourly.select(TERMINAL, EVENT_TIME, POWER, *COUNTS, "power_per_container"))
    return timeline.fill_forward_backward(dense, ff.FILLED_COLUMNS)


# Valid target hours per terminal, floored.
_VALID_TARGETS_SQL = f"""
SELECT terminal_code, {floor_hour(parse_utc('timestamp_utc'))} AS target_hour
FROM target_hours WHERE {parse_utc('timestamp_utc')} IS NOT NULL
"""

# The rollup on a grid that reaches each terminal's latest valid target.
DENSIFY_HOURLY_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
t AS ({_VALID_TARGETS_SQL}),
b AS (SELECT terminal_code, min(EventTime) AS lo, max(EventTime) AS hi FROM h GROUP BY 1),
m AS (SELECT terminal_code, max(target_hour) AS reach FROM t GROUP BY 1),
r AS (SELECT b.terminal_code, lo, greatest(hi, coalesce(reach, hi)) AS hi
      FROM b LEFT JOIN m USING (terminal_code)),
g AS (SELECT terminal_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS EventTime FROM r)
SELECT g.terminal_code, g.EventTime, h.AvPowerCons, h.container_count
FROM g LEFT JOIN h USING (terminal_code, EventTime)
"""


def densify_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup on a complete hour grid reaching the latest valid target."""
    hourly = ff.stored_clean_hourly(readings(spark, data_dir)).select(
        TERMINAL, EVENT_TIME, POWER, "container_count"
    )
    until = parse_targets(targets(spark, data_dir)).select(
        TERMINAL, F.col("target_hour").alias("target_time")
    )
    return timeline.densify(hourly, KEYS, EVENT_TIME, until)


# Uncleaned rollup on its grid with covariates carried forward.
FILL_FORWARD_BACKTEST_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_BACKTEST_SQL}),
d AS (SELECT * FROM ({_grid_sql('h')}) g LEFT JOIN h USING (terminal_code, EventTime))
SELECT terminal_code, EventTime, AvPowerCons,
       last_value(YardVolume IGNORE NULLS) OVER ({_W_ASC}) AS YardVolume,
       last_value(TempAmbient IGNORE NULLS) OVER ({_W_ASC}) AS TempAmbient,
       last_value(TempSetPoint IGNORE NULLS) OVER ({_W_ASC}) AS TempSetPoint
FROM d
"""


def backtest_grid(raw: DataFrame) -> DataFrame:
    dense = timeline.densify(materialize(rollup.hourly_rollup_backtest(raw)))
    return timeline.fill_forward(dense, ["YardVolume", "TempAmbient", "TempSetPoint"])


def fill_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned backtest rollup on its grid, covariates carried forward."""
    return backtest_grid(readings(spark, data_dir)).select(
        TERMINAL, EVENT_TIME, POWER, "YardVolume", "TempAmbient", "TempSetPoint"
    )


# Gap-filled count of readings per terminal and hour.
OCCUPANCY_SERIES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
h AS (SELECT terminal_code, {floor_hour('EventTime')} AS EventTime, count(*)::BIGINT AS container_count
      FROM c GROUP BY ALL),
d AS (SELECT * FROM ({_grid_sql('h')}) g LEFT JOIN h USING (terminal_code, EventTime))
SELECT terminal_code, EventTime, {_ffill_bfill_sql('container_count')} FROM d
"""


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly count of readings per terminal, for occupancy charts."""
    cleaned = clean.clean_readings(readings(spark, data_dir))
    counts = materialize(cleaned.groupBy(TERMINAL, rollup.floor_hour(EVENT_TIME).alias(EVENT_TIME)).agg(
        F.count(F.lit(1)).alias("container_count")
    ))
    return timeline.fill_forward_backward(timeline.densify(counts), ["container_count"])


_GRID_OF_HOURLY = f"WITH h AS ({HOURLY_ROLLUP_SQL}), g AS ({_grid_sql('h')})"

# Calendar and cyclical fields of every grid hour.
CALENDAR_FEATURES_SQL = f"""
{_GRID_OF_HOURLY}
SELECT terminal_code, EventTime, hour(EventTime)::INT AS hour,
       (isodow(EventTime) - 1)::INT AS dayofweek, month(EventTime)::INT AS month,
       dayofyear(EventTime)::INT AS dayofyear,
       CASE WHEN isodow(EventTime) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(EventTime) / 24.0) AS hour_sin,
       cos(2 * pi() * hour(EventTime) / 24.0) AS hour_cos,
       sin(2 * pi() * dayofyear(EventTime) / 365.25) AS doy_sin,
       cos(2 * pi() * dayofyear(EventTime) / 365.25) AS doy_cos
FROM g
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and cyclical time features of each terminal's hour grid."""
    grid = timeline.hour_grid(ff.stored_clean_hourly(readings(spark, data_dir)))
    return features.calendar_features(grid)


def filled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ff.filled_grid(ff.stored_clean_hourly(readings(spark, data_dir)))


_FILLED_SQL = f"""
WITH i AS ({INTERPOLATE_TEMPERATURES_SQL}),
f AS ({FILL_COUNTS_SQL}),
d AS (SELECT * FROM f JOIN i USING (terminal_code, EventTime))
"""

_LAG_COLS = [POWER, *TEMPERATURES, *COUNTS]
_LAGS = ", ".join(
    f"lag({c}, {n}) OVER (PARTITION BY terminal_code ORDER BY EventTime) AS {c}_lag_{n}"
    for c in _LAG_COLS
    for n in (24, 48, 168)
)

# Values 24, 48 and 168 hours earlier on each terminal's grid.
HOURLY_LAG_FEATURES_SQL = f"""
{_FILLED_SQL}
SELECT terminal_code, EventTime, {_LAGS} FROM d
"""


def hourly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power, temperatures and counts 24, 48 and 168 hours earlier."""
    lagged = features.lag_features(filled_frame(spark, data_dir), _LAG_COLS, (24, 48, 168))
    return lagged.select(TERMINAL, EVENT_TIME, *[f"{c}_lag_{n}" for c in _LAG_COLS for n in (24, 48, 168)])


def _range_sql(agg: str, lo: int, hi: int) -> str:
    return (
        f"{agg} OVER (PARTITION BY terminal_code ORDER BY EventTime "
        f"RANGE BETWEEN INTERVAL {lo} HOUR PRECEDING AND INTERVAL {hi} HOUR PRECEDING)"
    )


_POWER_GRID_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
d AS (SELECT g.terminal_code, g.EventTime, h.AvPowerCons FROM ({_grid_sql('h')}) g
      LEFT JOIN h USING (terminal_code, EventTime))
"""

# Rolling mean and spread over windows ending 24 hours back.
LAGGED_ROLLING_STATS_SQL = f"""
{_POWER_GRID_SQL}
SELECT terminal_code, EventTime,
  CASE WHEN {_range_sql('count(AvPowerCons)', 47, 24)} >= 6 THEN {_range_sql('avg(AvPowerCons)', 47, 24)} END AS power_roll_mean_24,
  CASE WHEN {_range_sql('count(AvPowerCons)', 47, 24)} >= 6 THEN {_range_sql('stddev_samp(AvPowerCons)', 47, 24)} END AS power_roll_std_24,
  CASE WHEN {_range_sql('count(AvPowerCons)', 191, 24)} >= 24 THEN {_range_sql('avg(AvPowerCons)', 191, 24)} END AS power_roll_mean_168
FROM d
"""


def lagged_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling load mean and spread over day- and week-long lagged windows."""
    dense = timeline.densify(ff.stored_clean_hourly(readings(spark, data_dir)).select(TERMINAL, EVENT_TIME, POWER))
    return features.lagged_rolling_stats(dense).select(
        TERMINAL, EVENT_TIME, "power_roll_mean_24", "power_roll_std_24", "power_roll_mean_168"
    )


# Load minus the load 24 hours earlier on the grid.
SEASONAL_DIFF_24_SQL = f"""
{_POWER_GRID_SQL}
SELECT terminal_code, EventTime,
  AvPowerCons - lag(AvPowerCons, 24) OVER (PARTITION BY terminal_code ORDER BY EventTime) AS power_diff_24
FROM d
"""


def seasonal_diff_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load minus the load 24 hours earlier on each terminal's grid."""
    dense = timeline.densify(ff.stored_clean_hourly(readings(spark, data_dir)).select(TERMINAL, EVENT_TIME, POWER))
    return features.seasonal_diff(dense).select(TERMINAL, EVENT_TIME, "power_diff_24")


# Day-old ambient minus day-old set point.
TEMPERATURE_DELTA_SQL = f"""
WITH l AS ({HOURLY_LAG_FEATURES_SQL})
SELECT terminal_code, EventTime,
       TemperatureAmbient_lag_24 - TemperatureSetPoint_lag_24 AS temp_delta_lag_24
FROM l
"""


def temperature_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-old ambient minus day-old set point per terminal hour."""
    lagged = features.lag_features(
        filled_frame(spark, data_dir), ["TemperatureAmbient", "TemperatureSetPoint"], (24,)
    )
    return features.temperature_delta(lagged).select(TERMINAL, EVENT_TIME, "temp_delta_lag_24")


# Mean over t-47..t-24 of the uncleaned rollup, only with all 24 hours present.
STRICT_ROLLING_MEAN_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_BACKTEST_SQL}),
d AS (SELECT g.terminal_code, g.EventTime, h.AvPowerCons FROM ({_grid_sql('h')}) g
      LEFT JOIN h USING (terminal_code, EventTime))
SELECT terminal_code, EventTime,
  CASE WHEN {_range_sql('count(AvPowerCons)', 47, 24)} = 24
       THEN {_range_sql('avg(AvPowerCons)', 47, 24)} END AS Power_roll_mean_24_to_48
FROM d
"""


def strict_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of hours t-47..t-24 only when all 24 are present."""
    dense = timeline.densify(materialize(rollup.hourly_rollup_backtest(readings(spark, data_dir))))
    return features.strict_rolling_mean(dense).select(TERMINAL, EVENT_TIME, "Power_roll_mean_24_to_48")


# Mean of the current and five previous observed rows.
TRAILING_MEAN_6H_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_COMPACT_SQL})
SELECT terminal_code, timestamp,
  CASE WHEN count(*) OVER w = 6 THEN avg(total_power) OVER w END AS power_rolling_6h
FROM h WINDOW w AS (PARTITION BY terminal_code ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def trailing_mean_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load of the last six observed rows including the current one."""
    sparse = rollup.hourly_rollup_compact(readings(spark, data_dir))
    return features.trailing_mean(sparse).select(TERMINAL, "timestamp", "power_rolling_6h")


# Load 24 and 168 rows earlier on the sparse series.
ROW_LAG_FEATURES_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_COMPACT_SQL})
SELECT terminal_code, timestamp, total_power,
  lag(total_power, 24) OVER (PARTITION BY terminal_code ORDER BY timestamp) AS power_lag_24,
  lag(total_power, 168) OVER (PARTITION BY terminal_code ORDER BY timestamp) AS power_lag_168
FROM h
"""


def row_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 24 and 168 observed rows earlier (row lags, not hour lags)."""
    sparse = rollup.hourly_rollup_compact(readings(spark, data_dir))
    lagged = features.lag_features(sparse, ["total_power"], (24, 168), KEYS, "timestamp")
    return lagged.select(
        TERMINAL, "timestamp", "total_power",
        F.col("total_power_lag_24").alias("power_lag_24"),
        F.col("total_power_lag_168").alias("power_lag_168"),
    )


def build_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense hourly feature frame per terminal, reaching the target hours."""
    return ff.feature_frame(readings(spark, data_dir), targets(spark, data_dir))
