"""Row numbers within a group that do not hold the group in one task.

``row_number()`` over a window sends every row of a partition key to one
task.  :func:`row_number_by` gives the same numbers from a range-partitioned
sort: each partition counts its rows per key, and a key's rank offset in a
partition is the sum of its counts in the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import materialize


def row_number_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``row_number()`` over ``PARTITION BY keys ORDER BY order``, 1-based.

    ``order`` must make rows within a key distinct for the numbers to be
    deterministic, as with the window function.
    """
    keys = list(keys)
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(p, *[F.col(k) for k in keys], *order)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # At most one row per partition and key.
    stats = placed.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_mid0"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    s = stats.select("_pid", *[F.col(k).alias(f"_s_{k}") for k in keys], "_mid0", "_offset")
    cond = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys], F.col("_pid") == F.col("_spid")
    )
    joined = placed.join(s.withColumnRenamed("_pid", "_spid"), cond)
    rank = (F.col("_mid") - F.col("_mid0") + F.col("_offset") + 1).cast("int")
    return joined.withColumn(out, rank).drop("_pid", "_spid", "_mid", "_mid0", "_offset", *[f"_s_{k}" for k in keys])
