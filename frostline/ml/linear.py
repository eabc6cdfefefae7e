"""Ordinary least squares per series from distributed moment aggregates.

Means and population covariances of all inputs and the label are one
``groupBy().agg()`` (partial on the map side, numerically stable co-moment
updates).  The small per-series normal equations are then solved in pandas,
one tiny group per series, and residual sums come from a second pass over
the rows.  Coefficients are NULL when the solution is not unique.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stats(rows: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate([*xs, y])]
    cols = [*xs, y]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}"))
    return rows.groupBy(*keys).agg(*aggs)


def fit_ols(rows: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    """Per key: ``n``, ``intercept`` and ``coef_{x}`` (NULL when not unique)."""
    keys, xs = list(keys), list(xs)
    k = len(xs)
    stats = _stats(rows, keys, xs, y)
    schema = T.StructType(
        [f for f in stats.schema.fields if f.name in keys]
        + [T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType())]
        + [T.StructField(f"coef_{x}", T.DoubleType()) for x in xs]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n = int(r["n"])
            cov = np.array(
                [[r[f"c_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float
            )
            cxy = np.array([r[f"c_{i}_{k}"] for i in range(k)], dtype=float)
            means = np.array([r[f"m_{i}"] for i in range(k)], dtype=float)
            coefs = [None] * k
            intercept = None
            scale = np.sqrt(np.clip(np.diag(cov), 0, None))
            if n >= k + 1 and np.all(scale > 0) and np.all(np.isfinite(cov)):
                corr = cov / np.outer(scale, scale)
                if np.linalg.matrix_rank(corr, tol=1e-10) == k:
                    beta = np.linalg.solve(cov, cxy)
                    coefs = [float(b) for b in beta]
                    intercept = float(r[f"m_{k}"] - means @ beta)
            out.append([*[r[c] for c in keys], n, intercept, *coefs])
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return stats.groupBy(*keys).applyInPandas(solve, schema)


def predict(rows: DataFrame, fit: DataFrame, keys: Sequence[str], xs: Sequence[str], out: str = "pred") -> DataFrame:
    """Join the per-key fit (one row per key) and add predictions.

    AQE broadcasts the fit when its measured size is small and falls back to
    a sort-merge join when the keys are many.
    """
    expr = F.col("intercept")
    for x in xs:
        expr = expr + F.col(f"coef_{x}") * F.col(x)
    return rows.join(fit, list(keys)).withColumn(out, expr)


def fit_quality(rows: DataFrame, fit: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str) -> DataFrame:
    """Per key: r2 = 1 - SSE/SST (1 when both are 0, 0 when only SST is)."""
    scored = predict(rows, fit, keys, xs)
    e = F.col(y) - F.col("pred")
    q = scored.groupBy(*keys).agg(
        F.sum(e * e).alias("_sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.count_if(F.col("intercept").isNull()).alias("_undefined"),
    )
    r2 = (
        F.when(F.col("_undefined") > 0, F.lit(None).cast("double"))
        .when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return q.select(*keys, r2.alias("r2"))
