"""Forecast scores: the contest score and general regression metrics.

All metrics are one aggregation per group (plus a per-group percentile for
the peak-hour threshold), computed over scored rows, which are hourly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pinball(y: str, q: str, alpha: float = 0.9):
    d = F.col(y) - F.col(q)
    return F.greatest(alpha * d, (alpha - 1) * d)


def contest_scores(
    scored: DataFrame,
    keys: Sequence[str],
    y: str = "y",
    point: str = "point",
    p90: str = "p90",
    count_name: str = "n",
    peak_q: float = 0.8,
) -> DataFrame:
    """Per group: n, MAE, peak-hour MAE (y at or above the group's ``peak_q``
    quantile, ties included), P90 pinball loss and 0.5/0.3/0.2 blend."""
    thresholds = scored.groupBy(*keys).agg(F.percentile(F.col(y), peak_q).alias("_peak"))
    err = F.abs(F.col(y) - F.col(point))
    rows = scored.join(thresholds, list(keys), "left")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(err).alias("mae_all"),
        F.avg(F.when(F.col(y) >= F.col("_peak"), err)).alias("mae_peak"),
        F.avg(pinball(y, p90)).alias("pinball_p90"),
    )
    return agg.withColumn(
        "combined", 0.5 * F.col("mae_all") + 0.3 * F.col("mae_peak") + 0.2 * F.col("pinball_p90")
    )


def regression_metrics(scored: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Per group: n, MAE, RMSE, R^2, MAPE %, relative MAE %, precision % and
    accuracy %.  R^2 of a constant actual is 1 when exact, else 0; MAPE
    divides by max(|y|, 2.2e-16)."""
    e = F.col(y) - F.col(p)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(y)), F.lit(2.2e-16))).alias("_ape"),
        F.avg(F.col(y)).alias("_ybar"),
    )
    r2 = (
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    mape = 100 * F.col("_ape")
    return agg.select(
        *keys,
        "n",
        "mae",
        "rmse",
        r2.alias("r2"),
        mape.alias("mape_pct"),
        F.when(F.col("_ybar") != 0, 100 * F.col("mae") / F.col("_ybar")).alias("relative_mae_pct"),
        (100 - mape).alias("precision_pct"),
        (100 * r2).alias("accuracy_pct"),
    )
