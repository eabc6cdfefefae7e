"""Dense hourly grids and gap filling for hourly series.

A series is one key (by default a terminal) over hours.  After the rollup a
series has one row per hour of its time span (8,760 a year), however many
readings fed it, so the window functions here run over partitions bounded by
the span, never by the size of the raw feed.

Backward-looking fills use ascending running frames; forward-looking ones
use the same frame over a descending order, which keeps every window linear
in the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import hour_index
from frostline.schema import EVENT_TIME, TERMINAL

DEFAULT_KEYS = (TERMINAL,)


def hour_grid(
    hourly: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
    until: DataFrame | None = None,
    until_col: str = "target_time",
) -> DataFrame:
    """Every hour from each key's first to last hour of ``hourly``, inclusive.

    ``until`` optionally extends a key's grid to its latest ``until_col``
    hour (such as requested target hours); the grid never starts earlier.
    """
    bounds = hourly.groupBy(*keys).agg(
        F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi")
    )
    if until is not None:
        reach = (
            until.where(F.col(until_col).isNotNull())
            .groupBy(*keys)
            .agg(F.max(until_col).alias("_reach"))
        )
        bounds = bounds.join(reach, list(keys), "left").select(
            *keys,
            "_lo",
            F.when(F.col("_reach") > F.col("_hi"), F.col("_reach"))
            .otherwise(F.col("_hi"))
            .alias("_hi"),
        )
    return bounds.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(time_col),
    )


def densify(
    hourly: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
    until: DataFrame | None = None,
    until_col: str = "target_time",
) -> DataFrame:
    """Left-join ``hourly`` onto its hour grid; missing hours get NULL values."""
    grid = hour_grid(hourly, keys, time_col, until, until_col)
    return grid.join(hourly, [*keys, time_col], "left")


def _forward_window(keys: Sequence[str], time_col: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col(time_col).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _backward_window(keys: Sequence[str], time_col: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col(time_col).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_forward(
    dense: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Carry each column's last non-null value forward; leading gaps stay NULL."""
    w = _forward_window(keys, time_col)
    return dense.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_forward_backward(
    dense: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Forward fill, then backward fill the leading gap from the first value."""
    fw = _forward_window(keys, time_col)
    bw = _backward_window(keys, time_col)
    return dense.withColumns(
        {
            c: F.coalesce(
                F.last(c, ignorenulls=True).over(fw), F.last(c, ignorenulls=True).over(bw)
            )
            for c in cols
        }
    )


def interpolate_time(
    dense: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Linear interpolation in time between the nearest known values.

    Before the first or after the last value the nearest value is used; a
    column with no value stays NULL.  No gap is too long to fill.
    """
    fw = _forward_window(keys, time_col)
    bw = _backward_window(keys, time_col)
    h = hour_index(time_col)
    out = {}
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(h.alias("h"), F.col(c).alias("v")))
        before = F.last(point, ignorenulls=True).over(fw)
        after = F.last(point, ignorenulls=True).over(bw)
        span = after["h"] - before["h"]
        out[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(before.isNull(), after["v"])
            .when(after.isNull(), before["v"])
            .when(span == 0, before["v"])
            .otherwise(before["v"] + (after["v"] - before["v"]) * (h - before["h"]) / span)
        )
    return dense.withColumns(out)


def clip_to_bounds(df: DataFrame, bounds: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Clip each column to per-key ``{col}_lo`` / ``{col}_hi`` bounds; NULL stays NULL."""
    # One row per key; AQE broadcasts it only when its measured size is small.
    joined = df.join(bounds, list(keys), "left")
    clipped = {}
    for c in cols:
        lo, hi, v = F.col(f"{c}_lo"), F.col(f"{c}_hi"), F.col(c)
        clipped[c] = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return joined.withColumns(clipped).drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def winsorize(
    hourly: DataFrame,
    cols: Sequence[str],
    lo: float = 0.001,
    hi: float = 0.999,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Clip hourly columns to their own per-key ``lo`` and ``hi`` quantiles.

    Quantiles interpolate linearly between order statistics.  Each key's
    group is its hourly rows, bounded by the hours in the time span, so
    Spark's ``percentile`` can hold one group in a task.
    """
    aggs = []
    for c in cols:
        q = F.percentile(F.col(c), F.array(F.lit(lo), F.lit(hi)))
        aggs.append(q.alias(f"_{c}_q"))
    bounds = hourly.groupBy(*keys).agg(*aggs)
    bounds = bounds.select(
        *keys,
        *[F.col(f"_{c}_q")[i].alias(f"{c}_{s}") for c in cols for i, s in ((0, "lo"), (1, "hi"))],
    )
    return clip_to_bounds(hourly, bounds, cols, keys)
