"""Trainable hours, chronological splits and the training-split job."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.feature_frame import MAIN_PRESET_WITH_DIFF, feature_frame
from frostline.schema import EVENT_TIME, POWER, TERMINAL
from frostline.session import materialize

DEFAULT_KEYS = (TERMINAL,)


def trainable_rows(frame: DataFrame) -> DataFrame:
    """Observed hours whose hour - 168 is observed, in series that have
    ambient and set-point temperatures (so their day-old values exist)."""
    return frame.where(
        F.col(POWER).isNotNull()
        & F.col(f"{POWER}_lag_168").isNotNull()
        & F.col("TemperatureAmbient").isNotNull()
        & F.col("TemperatureSetPoint").isNotNull()
    )


def chronological_split(
    rows: DataFrame, val_days: int = 30, time_col: str = EVENT_TIME, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Add ``split_date`` (latest time - ``val_days`` days, per key) and
    ``side`` ('train' before it, 'validation' from it on)."""
    cut = rows.groupBy(*keys).agg(
        (F.max(time_col) - F.make_dt_interval(days=F.lit(val_days))).alias("split_date")
    )
    return rows.join(cut, list(keys)).withColumn(
        "side", F.when(F.col(time_col) < F.col("split_date"), "train").otherwise("validation")
    )


def split_manifest(split: DataFrame, val_days: int, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return split.groupBy(*keys).agg(
        F.first("split_date").alias("split_date"),
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "validation").alias("validation_rows"),
        F.lit(val_days).cast("int").alias("validation_days"),
    )


def training_split(readings: DataFrame, val_days: int = 30) -> DataFrame:
    """Trainable rows of the feature frame labelled by side."""
    return chronological_split(trainable_rows(feature_frame(readings)), val_days)


def run_training_split(spark: SparkSession, readings_path: str, out_dir: str, val_days: int = 30) -> DataFrame:
    """Entry point: build the feature frame, split it and write ``train``,
    ``validation`` and ``manifest`` tables under ``out_dir``."""
    split = materialize(training_split(spark.read.parquet(readings_path), val_days))
    split.where(F.col("side") == "train").drop("side").write.parquet(os.path.join(out_dir, "train"))
    split.where(F.col("side") == "validation").drop("side").write.parquet(os.path.join(out_dir, "validation"))
    split_manifest(split, val_days).write.parquet(os.path.join(out_dir, "manifest"))
    return spark.read.parquet(os.path.join(out_dir, "manifest"))


def run_feature_export(
    spark: SparkSession, readings_path: str, targets_path: str | None, out_dir: str
) -> dict[str, str]:
    """Entry point: write the training export (time, target, the 24 preset
    inputs, trainable hours only) and the full feature frame."""
    targets = spark.read.parquet(targets_path) if targets_path else None
    frame = materialize(feature_frame(spark.read.parquet(readings_path), targets))
    paths = {"training": os.path.join(out_dir, "training"), "features": os.path.join(out_dir, "features")}
    trainable_rows(frame).select(TERMINAL, EVENT_TIME, POWER, *MAIN_PRESET_WITH_DIFF).write.parquet(paths["training"])
    frame.write.parquet(paths["features"])
    return paths
