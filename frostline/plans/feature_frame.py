"""The dense hourly feature frame of each series.

readings -> clean -> hourly rollup -> winsorize temperatures -> hour grid
(optionally reaching the requested target hours) -> interpolate
temperatures, fill counts -> calendar -> lags -> rolling statistics ->
seasonal difference -> temperature delta.

The raw feed is touched once (one shuffle for the exact dedup, then a
partially aggregated rollup).  Everything after the rollup runs on one row
per series and hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators import clean, features, rollup, timeline
from frostline.operators.targets import parse_targets
from frostline.schema import COUNTS, EVENT_TIME, POWER, TEMPERATURES, TERMINAL
from frostline.session import materialize

DEFAULT_KEYS = (TERMINAL,)

LAG_COLUMNS = [POWER, *TEMPERATURES, *COUNTS]
FILLED_COLUMNS = [*COUNTS, "power_per_container"]

# Model inputs of the main forecast (24).  power_diff_24 holds the label and
# is deliberately left out.
MAIN_FEATURES = [
    "hour", "dayofweek", "month", "dayofyear", "is_weekend",
    "hour_sin", "hour_cos", "doy_sin", "doy_cos",
    "AvPowerCons_lag_24", "AvPowerCons_lag_48", "AvPowerCons_lag_168",
    "TemperatureSetPoint_lag_24", "TemperatureAmbient_lag_24",
    "TemperatureReturn_lag_24", "TemperatureSupply_lag_24",
    "container_count_lag_24", "visit_count_lag_24", "customer_count_lag_24",
    "power_roll_mean_24", "power_roll_std_24", "power_roll_mean_168", "power_roll_std_168",
    "temp_delta_lag_24",
]
# The columns of the training export: the label-bearing difference stands in
# for the weekly spread.
MAIN_PRESET_WITH_DIFF = ["power_diff_24" if c == "power_roll_std_168" else c for c in MAIN_FEATURES]


def clean_hourly(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Hourly rollup of cleaned readings (observed hours only)."""
    return rollup.hourly_rollup(clean.clean_readings(rollup.rollup_inputs(readings, keys)), keys)


def stored_clean_hourly(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """:func:`clean_hourly`, checkpointed: the one pass over the readings
    that every later step (bounds, quantiles, grid joins) reads."""
    return materialize(clean_hourly(readings, keys))


def winsorized_hourly(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return timeline.winsorize(hourly, TEMPERATURES, keys=keys)


def filled_grid(
    hourly: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    until: DataFrame | None = None,
) -> DataFrame:
    """Winsorize, place on the hour grid and fill temperatures and counts.

    The target column ``AvPowerCons`` and the ``*_std`` columns stay
    unfilled.
    """
    dense = timeline.densify(winsorized_hourly(hourly, keys), keys, EVENT_TIME, until)
    dense = timeline.interpolate_time(dense, TEMPERATURES, keys)
    return timeline.fill_forward_backward(dense, FILLED_COLUMNS, keys)


def add_features(dense: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Calendar, lag, rolling, difference and delta columns of a filled grid."""
    out = features.calendar_features(dense)
    out = features.lag_features(out, LAG_COLUMNS, (24, 48, 168), keys)
    out = features.lagged_rolling_stats(out, POWER, keys)
    out = features.seasonal_diff(out, POWER, 24, keys)
    return features.temperature_delta(out)


def feature_frame_from_hourly(
    hourly: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    until: DataFrame | None = None,
) -> DataFrame:
    return add_features(filled_grid(hourly, keys, until), keys)


def feature_frame(
    readings: DataFrame,
    targets: DataFrame | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """The dense hourly feature frame; ``targets`` (raw target rows) extend
    each series' grid to its latest valid requested hour."""
    until = None
    if targets is not None:
        parsed = parse_targets(targets)
        until = parsed.where(F.col("target_time").isNotNull()).select(
            *keys, F.col("target_hour").alias("target_time")
        )
    return feature_frame_from_hourly(stored_clean_hourly(readings, keys), keys, until)


def frame_for_run(hourly: DataFrame, cut: datetime, until: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Inputs of the main forecast models up to the ``until`` hours.

    Hours before ``cut`` are cleaned and filled with each other's help.  Later ones
    only take values that were known by then, so the inputs of an hour, which are a
    day old or more, never depend on what came after.
    """
    known = filled_grid(hourly.where(F.col(EVENT_TIME) < cut), keys, until)
    filled = [*TEMPERATURES, *FILLED_COLUMNS]
    later = hourly.where(F.col(EVENT_TIME) >= cut).select(*keys, EVENT_TIME, F.struct(POWER, *filled).alias("_later"))
    is_known = F.col(EVENT_TIME) < cut
    dense = known.join(later, [*keys, EVENT_TIME], "left").withColumns(
        {c: F.when(is_known, F.col(c)).otherwise(F.col(f"_later.{c}")) for c in [POWER, *filled]}
    )
    return features.lagged_weekly_std(add_features(timeline.fill_forward(dense.drop("_later"), filled, keys), keys))


def model_frame(readings: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """:func:`feature_frame` with every input of the main forecast models."""
    return features.lagged_weekly_std(feature_frame(readings, targets))
