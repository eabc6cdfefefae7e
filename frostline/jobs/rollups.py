"""Cleaning and hourly rollup jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import clean, rollup
from frostline.schema import VISIT
from frostline.session import work_dir
from frostline.sources.tables import readings
from frostline.sqltext import floor_hour, nan_null

# Cleaned readings in DuckDB: no NULL time, exact repeats collapsed, then
# negative power clipped to 0 and NaN power made NULL.
CLEAN_READINGS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(AvPowerCons) THEN NULL
                       WHEN AvPowerCons < 0 THEN 0.0 ELSE AvPowerCons END AS AvPowerCons)
FROM (SELECT DISTINCT * FROM reefer_readings WHERE EventTime IS NOT NULL)
"""


def clean_telemetry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the readings and store them as Parquet; return the stored table.

    Readings are dealt by visit: the texts that they share then lie close together
    and take little room in the shuffle and in the stored files."""
    out = out_dir or work_dir(spark, "clean_readings")
    clean.clean_readings(readings(spark, data_dir).repartition(VISIT)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CLEAN_TELEMETRY_SQL = CLEAN_READINGS_SQL


def _temp_aggs() -> str:
    names = {
        "TemperatureSetPoint": "TemperatureSetPoint",
        "TemperatureAmbient": "TemperatureAmbient",
        "TemperatureReturn": "TemperatureReturn",
        "TemperatureSupply": "RemperatureSupply",
    }
    means = ", ".join(f"avg({nan_null(src)}) AS {out}" for out, src in names.items())
    stds = ", ".join(f"stddev_samp({nan_null(src)}) AS {out}_std" for out, src in names.items())
    return f"{means}, {stds}"


# Full hourly rollup of cleaned readings per terminal and hour.
HOURLY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT terminal_code, {floor_hour('EventTime')} AS EventTime,
       coalesce(sum(AvPowerCons), 0.0) AS AvPowerCons,
       count(*)::BIGINT AS container_count,
       count(DISTINCT container_visit_uuid)::BIGINT AS visit_count,
       count(DISTINCT customer_uuid)::BIGINT AS customer_count,
       {_temp_aggs()},
       avg(AvPowerCons) AS power_per_container
FROM clean GROUP BY ALL
"""


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings rolled up per terminal and hour."""
    return rollup.hourly_rollup(clean.clean_readings(rollup.rollup_inputs(readings(spark, data_dir))))


# Uncleaned backtest rollup per terminal and hour.
HOURLY_ROLLUP_BACKTEST_SQL = f"""
SELECT terminal_code, {floor_hour('EventTime')} AS EventTime,
       coalesce(sum({nan_null('AvPowerCons')}), 0.0) AS AvPowerCons,
       count(*)::BIGINT AS YardVolume,
       avg({nan_null('TemperatureAmbient')}) AS TempAmbient,
       avg({nan_null('TemperatureSetPoint')}) AS TempSetPoint
FROM reefer_readings WHERE EventTime IS NOT NULL GROUP BY ALL
"""


def hourly_rollup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned readings: power sum, yard volume and two temperature means."""
    return rollup.hourly_rollup_backtest(readings(spark, data_dir))


# Uncleaned compact rollup per terminal and hour.
HOURLY_ROLLUP_COMPACT_SQL = f"""
SELECT terminal_code, {floor_hour('EventTime')} AS timestamp,
       coalesce(sum({nan_null('AvPowerCons')}), 0.0) AS total_power,
       count(DISTINCT container_visit_uuid)::BIGINT AS reefer_count,
       avg({nan_null('TemperatureAmbient')}) AS avg_ambient
FROM reefer_readings WHERE EventTime IS NOT NULL GROUP BY ALL
"""


def hourly_rollup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned readings: total power, distinct visits and mean ambient."""
    return rollup.hourly_rollup_compact(readings(spark, data_dir))


VALID_POWER_WHERE = "EventTime IS NOT NULL AND AvPowerCons IS NOT NULL AND NOT isnan(AvPowerCons)"

# Hourly load in kW per terminal over valid power values.
HOURLY_LOAD_KW_SQL = f"""
SELECT terminal_code, {floor_hour('EventTime')} AS hour, sum(AvPowerCons) / 1000.0 AS load_kw
FROM reefer_readings WHERE {VALID_POWER_WHERE} GROUP BY ALL
"""


def hourly_load_kw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid power summed per terminal and hour, in kW."""
    return rollup.hourly_load_kw(readings(spark, data_dir))


# Hourly load per customer across terminals.
HOURLY_LOAD_BY_CUSTOMER_SQL = f"""
SELECT customer_uuid, {floor_hour('EventTime')} AS hour, sum(AvPowerCons) / 1000.0 AS load_kw,
       count(*)::BIGINT AS readings, count(DISTINCT container_visit_uuid)::BIGINT AS visits
FROM reefer_readings WHERE {VALID_POWER_WHERE} AND customer_uuid IS NOT NULL GROUP BY ALL
"""


def hourly_load_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per customer and hour, for billing and peak attribution."""
    return rollup.hourly_load_by_customer(readings(spark, data_dir))


# Hourly load per terminal and normalized controller model.
HOURLY_LOAD_BY_HARDWARE_SQL = rf"""
SELECT terminal_code, upper(regexp_replace(HardwareType, '^\s+|\s+$', '', 'g')) AS hardware,
       {floor_hour('EventTime')} AS hour, sum(AvPowerCons) / 1000.0 AS load_kw,
       count(*)::BIGINT AS readings
FROM reefer_readings WHERE {VALID_POWER_WHERE} AND HardwareType IS NOT NULL GROUP BY ALL
"""


def hourly_load_by_hardware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per terminal, controller model (case and padding ignored) and hour."""
    return rollup.hourly_load_by_hardware(readings(spark, data_dir))


# Observed hours and hourly load statistics per terminal.
HOURLY_LOAD_SUMMARY_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_BACKTEST_SQL})
SELECT terminal_code, count(*)::BIGINT AS observed_hours, avg(AvPowerCons) AS mean_load_w,
       max(AvPowerCons) AS max_load_w, min(AvPowerCons) AS min_load_w
FROM h GROUP BY ALL
"""


def hourly_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal: observed hours and mean, max and min hourly load (W)."""
    return rollup.hourly_load_summary(readings(spark, data_dir))


# Earliest and latest reading time per terminal plus an all-terminal row.
TIME_RANGE_SQL = """
SELECT terminal_code, min(EventTime) AS first_time, max(EventTime) AS last_time,
       count(*)::BIGINT AS readings
FROM reefer_readings WHERE EventTime IS NOT NULL
GROUP BY ROLLUP (terminal_code)
"""


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time per terminal and overall."""
    return rollup.time_range(readings(spark, data_dir))


def approx_hourly_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and sketch-estimated distinct visits per terminal and hour."""
    return rollup.approx_hourly_visit_counts(readings(spark, data_dir))


# Load per terminal, container size, rack tier and hour.
HOURLY_LOAD_BY_SIZE_AND_TIER_SQL = f"""
SELECT terminal_code, {nan_null('ContainerSize')} AS container_size, {nan_null('stack_tier')} AS stack_tier,
       {floor_hour('EventTime')} AS hour, sum(AvPowerCons) / 1000.0 AS load_kw, count(*)::BIGINT AS readings
FROM reefer_readings WHERE {VALID_POWER_WHERE} GROUP BY ALL
"""


def hourly_load_by_size_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per terminal, container size, rack tier and hour, for planning
    plug capacity by rack."""
    return rollup.hourly_load_by_size_and_tier(readings(spark, data_dir))


# The ten highest-load hours of each terminal.
PEAK_HOURS_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL})
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY terminal_code ORDER BY load_kw DESC, hour ASC)::INT AS rank FROM l)
WHERE rank <= 10
"""


def peak_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each terminal's ``n`` highest-load hours (kW), ranked."""
    return rollup.peak_hours(rollup.hourly_load_kw(readings(spark, data_dir)), n)
