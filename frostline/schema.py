"""Column names and schemas of the telemetry feed and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

TERMINAL = "terminal_code"
EVENT_TIME = "EventTime"
POWER = "AvPowerCons"
VISIT = "container_visit_uuid"
CUSTOMER = "customer_uuid"
CONTAINER = "container_uuid"
HARDWARE = "HardwareType"
INGESTED = "ingested_at"

# The feed's 14 columns in delivery order; the supply temperature keeps the
# feed's own misspelling.
FEED_COLUMNS = [
    "container_visit_uuid",
    "customer_uuid",
    "container_uuid",
    "HardwareType",
    "EventTime",
    "AvPowerCons",
    "TtlEnergyConsHour",
    "TtlEnergyCons",
    "TemperatureSetPoint",
    "TemperatureAmbient",
    "TemperatureReturn",
    "RemperatureSupply",
    "ContainerSize",
    "stack_tier",
]

# Stored readings: the feed columns plus receiving terminal and delivery time.
READING_COLUMNS = FEED_COLUMNS + ["terminal_code", "ingested_at"]

TEXT_FEED_COLUMNS = ["container_visit_uuid", "customer_uuid", "container_uuid", "HardwareType"]

# Floating-point measures of a reading, in stored order.
NUMERIC_COLUMNS = [
    "AvPowerCons",
    "TtlEnergyConsHour",
    "TtlEnergyCons",
    "TemperatureSetPoint",
    "TemperatureAmbient",
    "TemperatureReturn",
    "RemperatureSupply",
    "ContainerSize",
    "stack_tier",
]

# The four temperatures as named in hourly tables (supply spelled correctly).
TEMPERATURES = [
    "TemperatureSetPoint",
    "TemperatureAmbient",
    "TemperatureReturn",
    "TemperatureSupply",
]
COUNTS = ["container_count", "visit_count", "customer_count"]

READINGS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[:4]]
    + [T.StructField("EventTime", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS]
    + [
        T.StructField("terminal_code", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
