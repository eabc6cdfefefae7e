"""Cleaning of raw readings.

Cleaning order matters: rows without a time are dropped, exact repeats are
collapsed (all columns, NULL equals NULL, NaN equals NaN), and only then is
negative power clipped, so two rows differing only in negative power stay
two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.schema import EVENT_TIME, POWER


def drop_invalid_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any of ``cols`` (default: the reading time)."""
    return df.dropna(subset=cols or [EVENT_TIME])


def deduplicate(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column.

    One shuffle hashed on all columns; map-side partial aggregation removes
    repeats that land in the same input split before the exchange.
    """
    return df.dropDuplicates()


def clip_negative(df: DataFrame, col: str = POWER) -> DataFrame:
    """Negative values become 0.0, NaN becomes NULL, NULL stays NULL."""
    x = F.col(col)
    return df.withColumn(
        col, F.when(F.isnan(x), F.lit(None)).when(x < 0, F.lit(0.0)).otherwise(x)
    )


def clean_readings(df: DataFrame) -> DataFrame:
    """Drop rows without a time, collapse exact repeats, clip negative power."""
    return df.transform(drop_invalid_rows).transform(deduplicate).transform(clip_negative)
