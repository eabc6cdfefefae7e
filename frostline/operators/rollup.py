"""Hourly rollups of readings, one row per series key and hour.

All rollups group by the series keys (by default the terminal) and the
reading time floored to the hour.  They are plain ``groupBy().agg()`` plans:
Spark aggregates partially on the map side, so the exchange carries at most
one row per key, hour and input split; only exact distinct counts shuffle
one narrow row per distinct (key, hour, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import floor_hour, nan_to_null, strip_ws
from frostline.schema import CUSTOMER, EVENT_TIME, HARDWARE, POWER, TERMINAL, VISIT

DEFAULT_KEYS = (TERMINAL,)


def _supply_name(df: DataFrame) -> str:
    """The supply temperature, whichever spelling the table carries."""
    return "TemperatureSupply" if "TemperatureSupply" in df.columns else "RemperatureSupply"


UUID_TEXT = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def short_id(name: str) -> Column:
    """A text as bytes, other bytes for every other text: 16 if it is a UUID, else at least 17."""
    id_ = F.col(name)
    other = F.concat(F.encode(id_, "UTF-8"), F.lit(bytearray(17)))
    return F.when(id_.rlike(UUID_TEXT), F.unhex(F.translate(id_, "-", ""))).otherwise(other)


def rollup_inputs(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Timed readings with only what :func:`hourly_rollup` uses, dealt by series and hour.

    Two rows are equal here if they were equal in every column: a hash stands for
    the columns left out and the time within the hour.  Moving these rows takes
    far fewer bytes than moving whole readings.
    """
    measures = [POWER, "TemperatureSetPoint", "TemperatureAmbient", "TemperatureReturn", _supply_name(readings)]
    ids = {name: short_id(name) for name in (VISIT, CUSTOMER) if name not in keys}
    # A hash passes over nulls, so it is also told where they are.
    rest = [part for c in readings.columns if c not in {*measures, *ids, *keys} for part in (F.col(c), F.isnull(c))]
    rows = readings.where(F.col(EVENT_TIME).isNotNull()).select(
        *keys, floor_hour(EVENT_TIME).alias(EVENT_TIME), *[c for c in measures if c not in keys],
        *[id_.alias(name) for name, id_ in ids.items()],
        F.xxhash64(*rest).alias("_rest"),
    )
    return rows.repartition(*keys, EVENT_TIME)


def valid_power(df: DataFrame) -> DataFrame:
    p = F.col(POWER)
    return df.where(F.col(EVENT_TIME).isNotNull() & p.isNotNull() & ~F.isnan(p))


def hourly_rollup(clean: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Full hourly rollup of cleaned readings.

    Power is summed (0.0 for an hour without a value); readings, distinct
    visits and distinct customers are counted; the four temperatures get a
    mean and a sample standard deviation over non-missing values; and
    ``power_per_container`` is the mean power of a reading.
    """
    temps = {
        "TemperatureSetPoint": F.col("TemperatureSetPoint"),
        "TemperatureAmbient": F.col("TemperatureAmbient"),
        "TemperatureReturn": F.col("TemperatureReturn"),
        "TemperatureSupply": F.col(_supply_name(clean)),
    }
    power = nan_to_null(POWER)
    means = [F.avg(nan_to_null(c)).alias(name) for name, c in temps.items()]
    stds = [F.stddev_samp(nan_to_null(c)).alias(f"{name}_std") for name, c in temps.items()]
    return (
        clean.groupBy(*keys, floor_hour(EVENT_TIME).alias(EVENT_TIME))
        .agg(
            F.coalesce(F.sum(power), F.lit(0.0)).alias(POWER),
            F.count(F.lit(1)).alias("container_count"),
            F.count_distinct(VISIT).alias("visit_count"),
            F.count_distinct(CUSTOMER).alias("customer_count"),
            *means,
            *stds,
            F.avg(power).alias("power_per_container"),
        )
    )


def hourly_rollup_backtest(raw: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Uncleaned rollup: power sum, yard volume (rows), ambient and set point means."""
    return (
        raw.where(F.col(EVENT_TIME).isNotNull())
        .groupBy(*keys, floor_hour(EVENT_TIME).alias(EVENT_TIME))
        .agg(
            F.coalesce(F.sum(nan_to_null(POWER)), F.lit(0.0)).alias(POWER),
            F.count(F.lit(1)).alias("YardVolume"),
            F.avg(nan_to_null("TemperatureAmbient")).alias("TempAmbient"),
            F.avg(nan_to_null("TemperatureSetPoint")).alias("TempSetPoint"),
        )
    )


def hourly_rollup_compact(raw: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Uncleaned rollup: total power, distinct visits and mean ambient temperature."""
    return (
        raw.where(F.col(EVENT_TIME).isNotNull())
        .groupBy(*keys, floor_hour(EVENT_TIME).alias("timestamp"))
        .agg(
            F.coalesce(F.sum(nan_to_null(POWER)), F.lit(0.0)).alias("total_power"),
            F.count_distinct(VISIT).alias("reefer_count"),
            F.avg(nan_to_null("TemperatureAmbient")).alias("avg_ambient"),
        )
    )


def hourly_load_kw(raw: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Load in kW per key and hour over readings with a valid power value.

    No dedup and no clipping; an hour whose readings all lack power has no
    row (unlike :func:`hourly_rollup`, which reports 0).
    """
    return (
        valid_power(raw)
        .groupBy(*keys, floor_hour(EVENT_TIME).alias("hour"))
        .agg((F.sum(POWER) / 1000.0).alias("load_kw"))
    )


def hourly_load_with_counts(raw: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """:func:`hourly_load_kw` plus the number of readings used."""
    return (
        valid_power(raw)
        .groupBy(*keys, floor_hour(EVENT_TIME).alias("hour"))
        .agg(
            (F.sum(POWER) / 1000.0).alias("load_kw"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_load_by_customer(raw: DataFrame) -> DataFrame:
    """Load in kW, readings and distinct visits per customer and hour.

    A dominant customer is no hot spot: the group is (customer, hour), and
    sums and counts are pre-aggregated on the map side.
    """
    return (
        valid_power(raw)
        .where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER, floor_hour(EVENT_TIME).alias("hour"))
        .agg(
            (F.sum(POWER) / 1000.0).alias("load_kw"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(VISIT).alias("visits"),
        )
    )


def normalize_hardware(c: Column | str = HARDWARE) -> Column:
    """Controller model code with padding removed and letters upper-cased."""
    return F.upper(strip_ws(c))


def hourly_load_by_hardware(raw: DataFrame) -> DataFrame:
    """Load in kW and readings per terminal, normalized controller model and hour."""
    return (
        valid_power(raw)
        .where(F.col(HARDWARE).isNotNull())
        .groupBy(
            TERMINAL,
            normalize_hardware().alias("hardware"),
            floor_hour(EVENT_TIME).alias("hour"),
        )
        .agg(
            (F.sum(POWER) / 1000.0).alias("load_kw"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def approx_hourly_visit_counts(
    raw: DataFrame, rsd: float = 0.01, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Exact readings and HyperLogLog++ distinct visits per key and hour.

    Sketches merge on the map side, so the shuffle carries one small sketch
    per key, hour and split instead of one row per distinct visit.
    """
    return (
        raw.where(F.col(EVENT_TIME).isNotNull())
        .groupBy(*keys, floor_hour(EVENT_TIME).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct(VISIT, rsd).alias("visits_approx"),
        )
    )


def hourly_load_summary(raw: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Observed hours and mean, max and min of hourly total power (W) per key."""
    hourly = hourly_rollup_backtest(raw, keys)
    return hourly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.avg(POWER).alias("mean_load_w"),
        F.max(POWER).alias("max_load_w"),
        F.min(POWER).alias("min_load_w"),
    )


def time_range(raw: DataFrame) -> DataFrame:
    """First and last reading time and reading count per terminal, plus a
    total row whose terminal is NULL."""
    return (
        raw.where(F.col(EVENT_TIME).isNotNull())
        .rollup(TERMINAL)
        .agg(
            F.min(EVENT_TIME).alias("first_time"),
            F.max(EVENT_TIME).alias("last_time"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_load_by_size_and_tier(raw: DataFrame) -> DataFrame:
    """Load in kW and readings per terminal, container size, rack tier and
    hour; a missing size or tier forms its own group."""
    return (
        valid_power(raw)
        .groupBy(
            TERMINAL,
            F.when(~F.isnan("ContainerSize"), F.col("ContainerSize")).alias("container_size"),
            F.when(~F.isnan("stack_tier"), F.col("stack_tier")).alias("stack_tier"),
            floor_hour(EVENT_TIME).alias("hour"),
        )
        .agg((F.sum(POWER) / 1000.0).alias("load_kw"), F.count(F.lit(1)).alias("readings"))
    )


def peak_hours(load: DataFrame, n: int = 10, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each series' ``n`` highest-load hours, rank 1 = highest (earlier hour
    first on ties).  The top-n is the report; the window runs per series
    over its hourly rows."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("load_kw").desc(), F.col("hour").asc())
    return load.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
