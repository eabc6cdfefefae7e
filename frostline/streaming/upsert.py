"""Current state of readings: the most recently delivered version of each
(visit, reading time), kept under batches of deliveries.

Each batch is reduced to its latest row per key and stored as one partition.
The current state takes, per key, the row with the greatest delivery time over
all partitions, whichever batch brought it.  The result after many batches
therefore equals one batch holding everything, and applying a batch again, under
its own number or a new one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.schema import EVENT_TIME, INGESTED, READING_COLUMNS, READINGS_SCHEMA, VISIT
from frostline.streaming.batches import newest_rows, read_batches, replace_batch

KEYS = [VISIT, EVENT_TIME]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (visit, reading time), the row with the greatest delivery time;
    a hash of the row decides between equal times.

    Rows are dealt by visit: texts that a visit's readings share then lie close
    together and take little room in the shuffle and in the stored files."""
    others = [c for c in rows.columns if c not in KEYS]
    return newest_rows(rows.repartition(VISIT), KEYS, F.struct(F.col(INGESTED), F.xxhash64(*others)))


def apply_batch(table: str, batch: int, rows: DataFrame) -> None:
    """Merge one delivered batch into the table at ``table``.

    ``batch`` numbers the delivery: other rows under the same number replace it."""
    timed = rows.where(F.col(EVENT_TIME).isNotNull()).select(*READING_COLUMNS)
    replace_batch(latest_per_key(timed), table, batch)


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per key: its most recently delivered version, 16 columns.

    To shorten a long history, apply this as the first batch of a new table."""
    stored = read_batches(spark, table, READINGS_SCHEMA)
    return latest_per_key(stored.select(*READING_COLUMNS)).select(*READING_COLUMNS)
