"""Requested forecast hours ("targets")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import floor_hour, parse_utc_text


def parse_targets(targets: DataFrame, text_col: str = "timestamp_utc") -> DataFrame:
    """Keep every row and its original text; add ``target_time`` (parsed UTC,
    NULL when unparsable) and ``target_hour`` (floored)."""
    t = parse_utc_text(text_col)
    return targets.withColumn("target_time", t).withColumn("target_hour", floor_hour("target_time"))


def valid_targets(targets: DataFrame, text_col: str = "timestamp_utc") -> DataFrame:
    """Rows whose text parses; repeats kept."""
    return parse_targets(targets, text_col).where(F.col("target_time").isNotNull())
