"""Profiles of a table: schema, missing values, numeric summaries,
frequencies and pairwise correlations.

Each profile is one scan with one aggregation (partial on the map side);
wide results are turned long with ``inline`` over an array of structs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.operators.quantiles import exact_quantiles, sketch_columns
from frostline.operators.ranking import row_number_by
from frostline.session import materialize


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(field: T.StructField):
    c = F.col(field.name)
    return c.isNull() | F.isnan(c) if _is_float(field.dataType) else c.isNull()


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type name, row count."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), "row_count")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    fields = df.schema.fields
    counted = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ]
    return counted.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_float(f.dataType)]


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the given numeric columns, missing dropped."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    long = df.select(F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def profile_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = list(cols or numeric_columns(df))
    long = _long(df, cols)
    levels = [0.25, 0.5, 0.75]
    # Moments and the quantile sketch come from one scan; the small result
    # is stored so the quantile passes and the final join share it.
    stats = materialize(
        long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            *sketch_columns("value", levels),
        )
    )
    moments = stats.drop("_n", "_a")
    qs = exact_quantiles(long, ["column_name"], "value", levels, sketch=stats.select("column_name", "_n", "_a"))
    wide = qs.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("column_name", "p25", "p50", "p75")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(wide, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies of each non-missing value, ranked most frequent first
    (ties by value text).  Values are compared exactly as stored.

    Counts are combined map-side, so a value repeated in a third of the rows
    costs one partial count per split.  The ranking is range partitioned, so
    no column's values sit in one task.
    """
    fields = {f.name: f for f in df.schema.fields}

    def as_text(c: str):
        col = F.col(c)
        if _is_float(fields[c].dataType):
            return F.when(~F.isnan(col), col.cast("string"))
        return col.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in cols])
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return row_number_by(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc()])


def correlation_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of pairwise co-moments: for every unordered pair (and each
    column with itself) the number of complete pairs and the centred sums
    of cross products and squares over those pairs.  One scan, partial
    aggregation on the map side."""
    clean = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    aggs = []
    for i, (a, b) in enumerate(_pairs(cols)):
        aggs += [
            F.regr_count(b, a).alias(f"n{i}"),
            F.regr_sxy(b, a).alias(f"xy{i}"),
            F.regr_sxx(b, a).alias(f"xx{i}"),
            F.regr_syy(b, a).alias(f"yy{i}"),
        ]
    return clean.agg(*aggs)


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, a) for a in cols] + list(combinations(cols, 2))


def correlations_from_stats(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table (col_a, col_b, n_pairs, corr) of every ordered pair."""
    entries = []
    for i, (a, b) in enumerate(_pairs(cols)):
        n, xy, xx, yy = (F.col(f"{p}{i}") for p in ("n", "xy", "xx", "yy"))
        corr = F.when((n >= 2) & (xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))
        corr = F.when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
        for x, y in {(a, b), (b, a)}:
            entries.append(
                F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), n.alias("n_pairs"), corr.alias("corr"))
            )
    return stats.select(F.inline(F.array(*entries)))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair, missing values
    dropped pairwise; NULL with fewer than two pairs or a constant side."""
    cols = list(cols or numeric_columns(df))
    return correlations_from_stats(correlation_stats(df, cols), cols)
