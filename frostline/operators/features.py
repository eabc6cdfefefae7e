"""Calendar, lag, rolling and difference features of hourly series.

Lags on a dense grid are row lags (one row is one hour).  Rolling windows
use a range frame over the integer hour index, so hours missing from the
grid count as missing values rather than shifting the window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import hour_index
from frostline.schema import EVENT_TIME, POWER, TERMINAL

DEFAULT_KEYS = (TERMINAL,)


CALENDAR = (
    "hour", "dayofweek", "month", "dayofyear", "is_weekend", "hour_sin", "hour_cos", "doy_sin", "doy_cos",
)


def calendar_features(df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Hour, weekday (Monday = 0), month, day of year, weekend flag and
    cyclical encodings of hour (period 24) and day of year (period 365.25)."""
    t = F.col(time_col)
    hour = F.hour(t)
    doy = F.dayofyear(t)
    return df.withColumns(
        {
            "hour": hour,
            "dayofweek": F.weekday(t),
            "month": F.month(t),
            "dayofyear": doy,
            "is_weekend": F.when(F.weekday(t) >= 5, 1).otherwise(0),
            "hour_sin": F.sin(2 * math.pi * hour / 24.0),
            "hour_cos": F.cos(2 * math.pi * hour / 24.0),
            "doy_sin": F.sin(2 * math.pi * doy / 365.25),
            "doy_cos": F.cos(2 * math.pi * doy / 365.25),
        }
    )


def _ordered(keys: Sequence[str], time_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time_col)


def lag_features(
    dense: DataFrame,
    cols: Sequence[str],
    lags: Sequence[int] = (24, 48, 168),
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """``{col}_lag_{n}``: the value ``n`` rows earlier in each key's order.

    On a dense hourly grid this is the value ``n`` hours earlier; on a sparse
    series it reaches past gaps (row lags).
    """
    w = _ordered(keys, time_col)
    return dense.withColumns(
        {f"{c}_lag_{n}": F.lag(c, n).over(w) for c in cols for n in lags}
    )


def _hour_range(keys: Sequence[str], time_col: str, start: int, end: int) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(hour_index(time_col))
        .rangeBetween(start, end)
    )


def lagged_weekly_std(
    dense: DataFrame, col: str = POWER, keys: Sequence[str] = DEFAULT_KEYS, time_col: str = EVENT_TIME
) -> DataFrame:
    """Add ``power_roll_std_168``, the spread of the values behind ``power_roll_mean_168``."""
    week = _hour_range(keys, time_col, -191, -24)
    spread = F.when(F.count(col).over(week) >= 24, F.stddev_samp(col).over(week))
    return dense.withColumn("power_roll_std_168", spread)


def lagged_rolling_stats(
    dense: DataFrame,
    col: str = POWER,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Day-old and week-long rolling statistics that end 24 hours back.

    ``power_roll_mean_24`` and ``power_roll_std_24`` cover hours t-47..t-24
    and need 6 values; ``power_roll_mean_168`` covers t-191..t-24 and needs 24.
    """
    day = _hour_range(keys, time_col, -47, -24)
    week = _hour_range(keys, time_col, -191, -24)
    y = F.col(col)
    return dense.withColumns(
        {
            "power_roll_mean_24": F.when(F.count(y).over(day) >= 6, F.avg(y).over(day)),
            "power_roll_std_24": F.when(F.count(y).over(day) >= 6, F.stddev_samp(y).over(day)),
            "power_roll_mean_168": F.when(F.count(y).over(week) >= 24, F.avg(y).over(week)),
        }
    )


def strict_rolling_mean(
    dense: DataFrame,
    col: str = POWER,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
    out: str = "Power_roll_mean_24_to_48",
) -> DataFrame:
    """Mean over hours t-47..t-24, only when all 24 hours have a value."""
    day = _hour_range(keys, time_col, -47, -24)
    y = F.col(col)
    return dense.withColumn(out, F.when(F.count(y).over(day) == 24, F.avg(y).over(day)))


def trailing_mean(
    sparse: DataFrame,
    col: str = "total_power",
    n: int = 6,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "timestamp",
    out: str = "power_rolling_6h",
) -> DataFrame:
    """Mean of the current row and the ``n - 1`` rows before it, all required."""
    w = _ordered(keys, time_col).rowsBetween(-(n - 1), Window.currentRow)
    return sparse.withColumn(
        out, F.when(F.count(F.lit(1)).over(w) == n, F.avg(col).over(w))
    )


def seasonal_diff(
    dense: DataFrame,
    col: str = POWER,
    lag: int = 24,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """``power_diff_{lag}`` = y(t) - y(t - lag) on the dense grid.

    It contains the current value, so it must not be an input for hours
    whose load is unknown.
    """
    w = _ordered(keys, time_col)
    return dense.withColumn(f"power_diff_{lag}", F.col(col) - F.lag(col, lag).over(w))


def temperature_delta(df: DataFrame) -> DataFrame:
    """``temp_delta_lag_24`` = day-old ambient minus day-old set point."""
    return df.withColumn(
        "temp_delta_lag_24",
        F.col("TemperatureAmbient_lag_24") - F.col("TemperatureSetPoint_lag_24"),
    )
