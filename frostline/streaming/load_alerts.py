"""Alerts for terminal hours whose load leaves the band around what yesterday
and last week let expect, raised while readings arrive.

Every micro-batch first stores the new load of the hours that it changed.  It
then judges those hours again, and the hours one day and one week later, whose
expected load rests on them.  A late reading can so raise, change or withdraw an
alert.  An hour that gives no alert is stored with a null ``direction``, which
takes the place of an earlier alert.

Both tables hold one partition per micro-batch, so a replayed one replaces what
it wrote, and the alerts do not depend on where the stream was stopped.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions import wall_clock
from frostline.operators.forecasts import blend
from frostline.schema import TERMINAL
from frostline.streaming.batches import BATCH, newest_rows, read_batches, replace_batch
from frostline.streaming.hourly_load import KEYS, LOAD_SCHEMA, follow_deliveries

DAY, WEEK = 24, 168
BAND = 0.15
ALERT_SCHEMA = "terminal_code string, hour timestamp_ntz, load_kw double, expected_kw double, direction string"


def judge_hours(hours: DataFrame, band: float = BAND) -> DataFrame:
    """Judge each hour with ``changed`` set, or with a changed hour one day or one
    week before it.

    ``hours`` holds ``terminal_code, hour, load_kw, changed``.  Each load is sent to
    the three hours that use it, so one grouping replaces two joins."""
    uses = [F.struct((F.col("hour") + F.make_dt_interval(hours=F.lit(n))).alias("hour"), F.lit(n).alias("age")) for n in (0, DAY, WEEK)]
    sent = hours.select(TERMINAL, "load_kw", "changed", F.explode(F.array(*uses)).alias("use"))

    def load(age: int) -> Column:
        return F.max(F.when(F.col("use.age") == age, F.col("load_kw")))

    judged = sent.groupBy(TERMINAL, F.col("use.hour").alias("hour")).agg(
        load(0).alias("load_kw"), blend(load(DAY), load(WEEK)).alias("expected_kw"), F.bool_or("changed").alias("changed")
    )
    gap = F.col("load_kw") - F.col("expected_kw")
    outside = F.abs(gap) > band * F.abs("expected_kw")
    direction = F.when(outside, F.when(gap > 0, "high").otherwise("low"))
    return judged.where("changed AND load_kw IS NOT NULL").drop("changed").withColumn("direction", direction)


def _loads(table: str) -> str:
    return os.path.join(table, "loads")


def _alerts(table: str) -> str:
    return os.path.join(table, "alerts")


def judge_batch(spark: SparkSession, table: str, batch: int, band: float = BAND) -> None:
    """Store the alerts that ``batch`` raised, changed or withdrew."""
    loads = read_batches(spark, _loads(table), LOAD_SCHEMA)
    span = loads.where(F.col(BATCH) == batch).agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    if span.first is None:
        return
    # Only hours up to a week from the changed ones matter; the scan skips the rest.
    week = timedelta(hours=WEEK)
    near = loads.where(F.col("hour").between(wall_clock(span.first - week), wall_clock(span.last + week)))
    hours = newest_rows(near, KEYS).withColumn("changed", F.col(BATCH) == batch)
    replace_batch(judge_hours(hours, band), _alerts(table), batch)


def start(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, band: float = BAND, files_per_trigger: int = 16
) -> StreamingQuery:
    """Process every delivery file now in ``source_dir`` and stop; call again
    later to resume from ``checkpoint``."""

    def write_batch(hours: DataFrame, batch: int) -> None:
        replace_batch(hours, _loads(table), batch)
        judge_batch(hours.sparkSession, table, batch, band)

    return follow_deliveries(spark, source_dir, checkpoint, write_batch, files_per_trigger=files_per_trigger)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that stand now, one row per terminal and hour."""
    judged = newest_rows(read_batches(spark, _alerts(table), ALERT_SCHEMA), KEYS)
    return judged.where(F.col("direction").isNotNull()).drop(BATCH)
