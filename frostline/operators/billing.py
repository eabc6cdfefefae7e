"""Energy statements from readings that may be repeated, corrected or incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import floor_hour
from frostline.operators.rollup import valid_power
from frostline.schema import CUSTOMER, EVENT_TIME, POWER, VISIT

EURO_PER_KWH = 0.20


def settled_hours(readings: DataFrame) -> DataFrame:
    """One row per visit and hour: the version delivered last.

    Of versions delivered together the one with the highest power counts, then that
    of the first customer.
    """
    latest = Window.partitionBy(VISIT, "hour").orderBy(F.desc("ingested_at"), F.desc(POWER), F.asc_nulls_last(CUSTOMER))
    rows = valid_power(readings).select(VISIT, CUSTOMER, floor_hour(EVENT_TIME).alias("hour"), POWER, "ingested_at")
    return rows.withColumn("_n", F.row_number().over(latest)).where("_n = 1").select(VISIT, CUSTOMER, "hour", POWER)


def visit_statements(readings: DataFrame, euro_per_kwh: float = EURO_PER_KWH) -> DataFrame:
    """Hours, energy and cost per visit and customer.

    Hours without a customer go to that of the nearest earlier hour of the visit, else
    of the nearest later one.  Windows hold the hours of one visit.
    """
    visit = Window.partitionBy(VISIT)
    earlier = F.last(CUSTOMER, ignorenulls=True).over(visit.orderBy("hour"))
    later = F.last(CUSTOMER, ignorenulls=True).over(visit.orderBy(F.desc("hour")))
    hours = settled_hours(readings).withColumn(CUSTOMER, F.coalesce(earlier, later))
    energy = F.sum(F.greatest(F.col(POWER), F.lit(0.0)) / 1000.0)
    return hours.groupBy(VISIT, CUSTOMER).agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count("*").alias("hours"),
        energy.alias("energy_kwh"), (euro_per_kwh * energy).alias("cost_eur"),
    )
