"""Seeded, partitioning-independent sampling and splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed
    whatever the partitioning.

    Rows are ranked by a seeded hash of all their values (a full-row digest
    breaks hash ties), and the top ``n`` are kept: each task keeps its own
    top ``n`` before one small merge, so no full sort is needed.
    """
    cols = [F.col(c) for c in df.columns]
    h = F.xxhash64(F.lit(seed), *cols)
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    return df.withColumns({"_h": h, "_d": digest}).orderBy("_h", "_d").limit(n).drop("_h", "_d")


def hash_split(
    df: DataFrame, cols: Sequence[str], test_share: float = 0.2, seed: int = 42, side: str = "side"
) -> DataFrame:
    """Label rows 'test' with probability ``test_share`` from a seeded hash of
    ``cols`` alone, so reruns and repartitioning give the same sides."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn(side, F.when(u < test_share, "test").otherwise("train"))
