"""Exact and approximate quantiles that scale with the data.

Spark's ``percentile`` keeps every distinct value of a group in one task,
which is fine for hourly tables but not for a raw column where one key may
hold a third of all readings.  :func:`exact_quantiles` narrows each
quantile to a small value band with mergeable sketches, then ranks only
the values inside the band, range-partitioned on (key, value) so a hot key
is split over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import materialize, store


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: DataFrame,
    partitions: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Values at given 0-based ranks (``_r``) of each key's ascending order.

    Equal values are first counted together (combined map-side, so a value
    repeated in a third of the rows costs one partial count per split).  The
    distinct (key, value, count) rows are range-partitioned on (key, value),
    so a key with many distinct values spreads over many partitions, and
    stored once so every use sees the same layout.  Per (partition, key)
    totals give each partition's rank offset; a running count inside the
    partition gives the ranks each value covers.  ``ranks`` holds a few rows
    per key.  ``count``, when given, names a column of row counts in an
    input that is already one row per key and value.  Output: ``*keys, _r, _v``.
    """
    keys = list(keys)
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if count:
        counted = df.select(*keys, value, F.col(count).alias("_c"))
    else:
        counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = materialize(counted.repartitionByRange(p, *keys, value).withColumn("_pid", F.spark_partition_id()))
    totals = placed.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
    upto = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = placed.join(totals.select("_pid", *keys, "_offset"), ["_pid", *keys]).withColumn(
        "_end", F.col("_offset") + F.sum("_c").over(upto)
    )
    # A value with count c ending at rank e covers ranks e - c .. e - 1.
    hit = (F.col("_r") >= F.col("_end") - F.col("_c")) & (F.col("_r") < F.col("_end"))
    return located.join(ranks.select(*keys, "_r").dropDuplicates(), keys).where(hit).select(
        *keys, "_r", F.col(value).alias("_v")
    )


def _interpolate(positions: DataFrame, picked: DataFrame, keys: Sequence[str]) -> DataFrame:
    lo = picked.withColumnsRenamed({"_r": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_r": "_hi", "_v": "_vhi"})
    out = positions.join(lo, [*keys, "_lo"], "left").join(hi, [*keys, "_hi"], "left")
    interp = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))
    return out.withColumn("value", F.when(F.col("_hi") == F.col("_lo"), F.col("_vlo")).otherwise(interp))


def _positions(counts: DataFrame, keys: Sequence[str], levels: Sequence[float]) -> DataFrame:
    level_col = F.explode(F.array(*[F.lit(float(q)) for q in levels])).alias("q")
    return (
        counts.select(*keys, "_n", level_col)
        .withColumn("_pos", F.col("q") * (F.col("_n") - 1))
        .withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    )


def exact_quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], value: str, levels: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """Exact quantiles from a full distributed sort (the fallback path)."""
    keys = list(keys)
    vals = df.where(_valid(value)).select(*keys, F.col(value).cast("double").alias("_v"))
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    positions = materialize(_positions(counts, keys, levels))
    ranks = positions.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_r"))
    picked = values_at_ranks(vals, keys, "_v", ranks, partitions)
    return _interpolate(positions, picked, keys).select(*keys, "q", "value")


def _probes(levels: Sequence[float], accuracy: int) -> list[float]:
    margin = 3.0 / accuracy
    return sorted({min(1.0, max(0.0, float(q) + d)) for q in levels for d in (-margin, margin)})


def sketch_columns(value: str, levels: Sequence[float], accuracy: int = 10000) -> list:
    """Aggregates ``_n`` and ``_a`` that :func:`exact_quantiles` starts from.

    A caller aggregating the same rows per key for other statistics can add
    these to its own ``agg`` and pass the result as ``sketch``, saving a scan.
    """
    v = F.when(_valid(value), F.col(value).cast("double"))
    return [F.count(v).alias("_n"), F.percentile_approx(v, _probes(levels, accuracy), accuracy).alias("_a")]


def quantile_bands(sketch: DataFrame, keys: Sequence[str], levels: Sequence[float], accuracy: int) -> DataFrame:
    """Per key and level, the value band ``_blo`` to ``_bhi`` that should hold
    the quantile; a stored table of a few rows per key."""
    probes = _probes(levels, accuracy)
    margin = 3.0 / accuracy
    index = {q: i for i, q in enumerate(probes)}
    bands = []
    for q in levels:
        lo_i, hi_i = index[min(1.0, max(0.0, q - margin))], index[min(1.0, max(0.0, q + margin))]
        bands.append(F.struct(F.lit(q).alias("q"), F.col("_a")[lo_i].alias("_blo"), F.col("_a")[hi_i].alias("_bhi")))
    found = materialize(sketch.select(*keys, "_n", "_a"))
    per_level = found.select(*keys, F.inline(F.array(*bands)))
    return store(_positions(found, keys, levels).join(per_level, [*keys, "q"]), "quantile_bands")


def values_up_to_band(vals: DataFrame, band: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Values (``_v``) not above their band; those below it become NULL."""
    against = vals.join(band.select(*keys, "q", "_blo", "_bhi"), list(keys)).where(F.col("_v") <= F.col("_bhi"))
    return against.select(*keys, "q", F.when(F.col("_v") >= F.col("_blo"), F.col("_v")).alias("_bv"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Sequence[float],
    accuracy: int = 10000,
    partitions: int | None = None,
    sketch: DataFrame | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per key: one row per key and level.

    The q-quantile of sorted values v[0..n-1] is v at position q(n-1),
    interpolated between neighbours; NULL and NaN are skipped.  Output
    columns: ``*keys, q, value``.

    Two scans instead of a full sort: (1) mergeable Greenwald-Khanna
    sketches give, per key and level, a value band [lo, hi] whose ranks
    bracket q(n-1) (rank error about n/accuracy); (2) a scan counts the
    values below each band and keeps only the values inside it, a small
    fraction of the data, which are ranked exactly with
    :func:`values_at_ranks`.  Bands that do not bracket their ranks (rare)
    fall back to the full sort.  ``sketch``, when given, holds ``*keys`` and
    the :func:`sketch_columns` of the same value, levels and accuracy.
    """
    keys = list(keys)
    levels = [float(q) for q in levels]
    vals = df.where(_valid(value)).select(*keys, F.col(value).cast("double").alias("_v"))
    if sketch is None:
        sketch = df.groupBy(*keys).agg(*sketch_columns(value, levels, accuracy))
    band = quantile_bands(sketch, keys, levels, accuracy)
    # One scan: values below a band fall into one NULL bucket per key and
    # level, values inside it are counted per distinct value, values above
    # are dropped.  Both combine map-side, so the stored table is small.
    bucketed = materialize(values_up_to_band(vals, band, keys).groupBy(*keys, "q", "_bv").agg(F.count(F.lit(1)).alias("_c")))
    counts = bucketed.groupBy(*keys, "q").agg(
        F.sum(F.when(F.col("_bv").isNull(), F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_bv").isNotNull(), F.col("_c")).otherwise(0)).alias("_inside"),
    )
    checked = materialize(
        band.join(counts, [*keys, "q"]).withColumn(
            "_ok", (F.col("_below") <= F.col("_lo")) & (F.col("_hi") < F.col("_below") + F.col("_inside"))
        )
    )
    if checked.where(~F.col("_ok")).limit(1).count() > 0:
        return exact_quantiles_by_sorting(df, keys, value, levels, partitions)
    in_band = bucketed.where(F.col("_bv").isNotNull()).select(*keys, "q", F.col("_bv").alias("_v"), "_c")
    local = checked.select(
        *keys, "q", F.explode(F.array(F.col("_lo") - F.col("_below"), F.col("_hi") - F.col("_below"))).alias("_r")
    )
    picked = values_at_ranks(in_band, [*keys, "q"], "_v", local, partitions, count="_c")
    positions = checked.select(
        *keys, "q", "_pos",
        (F.col("_lo") - F.col("_below")).alias("_lo"),
        (F.col("_hi") - F.col("_below")).alias("_hi"),
        (F.col("_pos") - F.col("_below")).alias("_lpos"),
    )
    lo = picked.withColumnsRenamed({"_r": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_r": "_hi", "_v": "_vhi"})
    out = positions.join(lo, [*keys, "q", "_lo"], "left").join(hi, [*keys, "q", "_hi"], "left")
    interp = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_lpos") - F.col("_lo"))
    return out.select(*keys, "q", F.when(F.col("_hi") == F.col("_lo"), F.col("_vlo")).otherwise(interp).alias("value"))


def exact_quantiles_all_keys(
    df: DataFrame, key_values: DataFrame, keys: Sequence[str], value: str, levels: Sequence[float]
) -> DataFrame:
    """As :func:`exact_quantiles`, with NULL rows for keys that have no value."""
    level_col = F.explode(F.array(*[F.lit(float(q)) for q in levels])).alias("q")
    grid = key_values.select(*keys).dropDuplicates().select(*keys, level_col)
    return grid.join(exact_quantiles(df, keys, value, levels), [*keys, "q"], "left")


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna sketch quantiles per key (rank error about 1/accuracy).

    Sketches merge on the map side, so a hot key costs one small sketch per
    input split in the shuffle.  Keys without a value give NULL.
    """
    keys = list(keys)
    v = F.when(_valid(value), F.col(value))
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(v, [float(q) for q in levels], accuracy).alias("_qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("_qs").alias("value"))
    return agg.select(*keys, F.inline(pairs)).select(*keys, F.col("q"), F.col("value"))


def pooled_quantile(df: DataFrame, value: str, q: float, weight: str | None = None) -> float | None:
    """Exact, linearly interpolated ``q``-quantile of a whole column.

    ``weight`` holds small non-negative whole numbers and counts a value that
    many times.  None when there is no value.
    """
    rows = df.select(F.lit(0).alias("_all"), F.col(value).alias("_q"), *([weight] if weight else []))
    if weight:
        rows = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(weight).cast("int"))))
    found = exact_quantiles(rows, ["_all"], "_q", [q]).first()
    return None if found is None else found["value"]
