"""Scalar column expressions shared by operators (all JVM-side, no UDFs)."""

from frostline.functions.numbers import (
    decimal_comma_number,
    nan_to_null,
    plain_number,
)
from frostline.functions.time import (
    floor_hour,
    format_utc,
    hour_index,
    parse_utc_text,
    strip_ws,
    wall_clock,
)

__all__ = [
    "decimal_comma_number",
    "floor_hour",
    "format_utc",
    "hour_index",
    "nan_to_null",
    "parse_utc_text",
    "plain_number",
    "strip_ws",
    "wall_clock",
]
