"""Tables that hold one partition per delivered batch.

Each batch is written as its own partition of a Parquet table with dynamic
partition overwrite.  A batch that runs again, whole or after a failure,
replaces its own rows and no others.  Readers take the newest row of each key.

The partitions of old batches stay, so choose batches by the hour or day for
a table that is kept for years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def replace_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Write ``rows`` as the table's partition for ``batch``."""
    (
        rows.withColumn(BATCH, F.lit(batch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(table)
    )


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of all batches and their ``batch``; none if the table is new."""
    none = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long"))
    try:
        return spark.read.schema(none.schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def newest_rows(rows: DataFrame, keys: Sequence[str], order: str | Column = BATCH) -> DataFrame:
    """Per key, the row with the greatest ``order``."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row")).select(*keys, "_row.*")
