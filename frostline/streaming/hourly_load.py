"""Hourly terminal load maintained by Structured Streaming.

The stream reads delivery files of readings, aggregates valid power per
terminal and hour in Spark's state store, and writes each micro-batch's
updated hours as one partition of a Parquet table.  Progress (offsets and
state) lives in the checkpoint folder, so a stopped query restarts where it
left off: no delivery is lost or counted twice, and a micro-batch replayed
after a failure replaces its own partition.

With ``late_hours`` set, a reading counts only if it was delivered before
its hour's end plus that lateness; later readings are counted separately
as ``dropped_late``.  The rule depends only on each row, so the result does
not depend on how deliveries are grouped into micro-batches.  An hour closes
when the newest delivery time reaches that limit; it is then published once,
and later readings change only its ``dropped_late``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions import floor_hour, wall_clock
from frostline.schema import EVENT_TIME, INGESTED, POWER, READINGS_SCHEMA, TERMINAL
from frostline.streaming.batches import BATCH, newest_rows, read_batches, replace_batch

KEYS = [TERMINAL, "hour"]
LOAD_SCHEMA = "terminal_code string, hour timestamp_ntz, load_kw double, readings long"
CLOSED_SCHEMA = f"{LOAD_SCHEMA}, dropped_late long"
CUTOFF_SCHEMA = f"{CLOSED_SCHEMA}, newest_delivery timestamp_ntz"


def _closes(late_hours: int) -> Column:
    return F.col("hour") + F.make_dt_interval(hours=F.lit(late_hours + 1))


def hourly_load_stream(readings: DataFrame, late_hours: int | None = None) -> DataFrame:
    """Streaming (or batch) aggregation of valid power per terminal and hour.

    With ``late_hours``, ``newest_delivery`` is the hour's latest delivery time."""
    p = F.col(POWER)
    valid = readings.where(F.col(EVENT_TIME).isNotNull() & p.isNotNull() & ~F.isnan(p))
    rows = valid.withColumn("hour", floor_hour(EVENT_TIME))
    if late_hours is None:
        return rows.groupBy(*KEYS).agg(
            (F.sum(POWER) / 1000.0).alias("load_kw"), F.count(F.lit(1)).alias("readings")
        )
    counted = F.col(INGESTED) < _closes(late_hours)
    return rows.groupBy(*KEYS).agg(
        (F.coalesce(F.sum(F.when(counted, p)), F.lit(0.0)) / 1000.0).alias("load_kw"),
        F.count_if(counted).alias("readings"),
        F.count_if(~counted).alias("dropped_late"),
        F.max(INGESTED).alias("newest_delivery"),
    )


def _hours(table: str) -> str:
    return os.path.join(table, "hours")


def _closed(table: str) -> str:
    return os.path.join(table, "closed")


def publish_closed_hours(spark: SparkSession, table: str, late_hours: int, batch: int) -> None:
    """Publish the hours that ``batch`` closed, and closed hours that it changed."""
    hours = read_batches(spark, _hours(table), CUTOFF_SCHEMA)
    delivered = F.col("newest_delivery")
    clock = hours.agg(F.max(delivered).alias("now"), F.max(F.when(F.col(BATCH) < batch, delivered)).alias("before")).first()
    closes = _closes(late_hours)
    was_open = F.coalesce(closes > wall_clock(clock.before), F.lit(True))
    closed = hours.where((closes <= wall_clock(clock.now)) & (was_open | (F.col(BATCH) == batch)))
    replace_batch(newest_rows(closed, KEYS).drop("newest_delivery"), _closed(table), batch)


def follow_deliveries(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    late_hours: int | None = None,
    files_per_trigger: int = 16,
) -> StreamingQuery:
    """Aggregate the delivery files that are now in ``source_dir`` and hand the
    hours that each micro-batch changed, with their new values, to ``write_batch``."""
    stream = (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    return (
        hourly_load_stream(stream, late_hours)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    late_hours: int | None = None,
    files_per_trigger: int = 16,
) -> StreamingQuery:
    """Process every delivery file now in ``source_dir`` and stop
    (``availableNow``); call again later to resume from ``checkpoint``.

    A new checkpoint numbers its batches from zero and needs a new ``table``."""

    def write_batch(hours: DataFrame, batch: int) -> None:
        replace_batch(hours, _hours(table), batch)
        if late_hours is not None:
            publish_closed_hours(hours.sparkSession, table, late_hours, batch)

    return follow_deliveries(spark, source_dir, checkpoint, write_batch, late_hours, files_per_trigger)


def read_closed_hours(spark: SparkSession, table: str) -> DataFrame:
    """The published hours of a stream with a lateness limit."""
    return newest_rows(read_batches(spark, _closed(table), CLOSED_SCHEMA), KEYS).drop(BATCH)


def read_hourly_load(spark: SparkSession, table: str, late_hours: int | None = None) -> DataFrame:
    """The newest value of every terminal-hour, closed or still open.

    ``late_hours`` is the limit that the stream was started with."""
    schema = LOAD_SCHEMA if late_hours is None else CLOSED_SCHEMA
    return newest_rows(read_batches(spark, _hours(table), schema), KEYS).drop(BATCH)
