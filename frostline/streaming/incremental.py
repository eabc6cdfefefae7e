"""Incremental maintenance of the cleaned hourly rollup.

A run processes the readings delivered since the last one (up to an optional
bound), finds the terminal-hours they touch and recomputes exactly those hours
from every reading delivered so far, because dedup, distinct counts and spreads
need the whole hour.  The hours go into one partition, numbered by the newest
delivery time that it covers, so the greatest number tells the next run where to
begin.  Untouched hours are not rewritten.  A run that dies leaves no partition
and simply reruns; a range processed twice gives the same values.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import floor_hour, wall_clock
from frostline.operators.clean import clean_readings
from frostline.operators.rollup import hourly_rollup, rollup_inputs
from frostline.schema import EVENT_TIME, INGESTED, TERMINAL
from frostline.session import store
from frostline.streaming.batches import BATCH, newest_rows, read_batches, replace_batch

KEYS = [TERMINAL, EVENT_TIME]
ROLLUP_SCHEMA = """
    terminal_code string, EventTime timestamp_ntz, AvPowerCons double,
    container_count long, visit_count long, customer_count long,
    TemperatureSetPoint double, TemperatureAmbient double, TemperatureReturn double, TemperatureSupply double,
    TemperatureSetPoint_std double, TemperatureAmbient_std double, TemperatureReturn_std double,
    TemperatureSupply_std double, power_per_container double
"""
ROLLUP_COLUMNS = [column.split()[0] for column in ROLLUP_SCHEMA.split(",")]
EPOCH = datetime(1970, 1, 1)


def processed_until(spark: SparkSession, table: str) -> datetime | None:
    """The newest delivery time that the table covers."""
    last = read_batches(spark, table, ROLLUP_SCHEMA).agg(F.max(BATCH)).first()[0]
    return None if last is None else EPOCH + timedelta(microseconds=last)


def run_once(spark: SparkSession, table: str, readings: DataFrame, upto: datetime | None = None) -> datetime | None:
    """Process readings delivered since the last run and up to ``upto``
    (inclusive; all when None).  Returns the newest delivery time now covered,
    or None when nothing new was delivered."""
    since = processed_until(spark, table)
    delivered = readings if upto is None else readings.where(F.col(INGESTED) <= wall_clock(upto))
    new = delivered if since is None else delivered.where(F.col(INGESTED) > wall_clock(since))
    new = new.where(F.col(EVENT_TIME).isNotNull())
    stats = new.agg(
        F.max(INGESTED).alias("newest"),
        F.min(floor_hour(EVENT_TIME)).alias("first_hour"),
        F.max(floor_hour(EVENT_TIME)).alias("last_hour"),
    ).first()
    if stats["newest"] is None:
        return None
    # Terminal-hours that received rows: at most terminals x hours of the
    # batch's time span.  Stored, so that the planner sees its size and
    # broadcasts a small set instead of shuffling the readings.
    touched = store(new.select(TERMINAL, floor_hour(EVENT_TIME).alias("_hour")).dropDuplicates(), "touched_hours")
    # Every reading delivered so far in the touched hours (a repeat of an
    # earlier delivery is collapsed by the cleaning dedup).  The time-range
    # filter reaches the scan, so stored row groups or date partitions
    # outside the touched span are skipped.
    end = stats["last_hour"] + timedelta(hours=1)
    span = (F.col(EVENT_TIME) >= wall_clock(stats["first_hour"])) & (F.col(EVENT_TIME) < wall_clock(end))
    known = delivered.where((F.col(INGESTED) <= wall_clock(stats["newest"])) & span)
    affected = known.withColumn("_hour", floor_hour(EVENT_TIME)).join(touched, [TERMINAL, "_hour"], "left_semi")
    rolled = hourly_rollup(clean_readings(rollup_inputs(affected.drop("_hour")))).select(*ROLLUP_COLUMNS)
    replace_batch(rolled, table, (stats["newest"] - EPOCH) // timedelta(microseconds=1))
    return stats["newest"]


def current_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The maintained hourly rollup: the newest values of every hour."""
    return newest_rows(read_batches(spark, table, ROLLUP_SCHEMA), KEYS).select(*ROLLUP_COLUMNS)
