"""DuckDB expression text used by the reference SQL of the jobs.

Each job that can state its result in SQL keeps that SQL beside its code;
the tests run it in DuckDB over the same Parquet tables and compare.  These
helpers spell the shared parsing rules once.
"""

from __future__ import annotations

from frostline.functions.numbers import PLAIN_NUMBER_PATTERN
from frostline.functions.time import UTC_TEXT_PATTERN


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def floor_hour(expr: str) -> str:
    return f"date_trunc('hour', {expr})::TIMESTAMP"


def parse_utc(expr: str) -> str:
    """Trimmed timestamp text to UTC, NULL when it does not parse."""
    s = strip(expr)
    pat = UTC_TEXT_PATTERN
    suffix = f"regexp_extract({s}, '{pat}', 7)"
    offset = (
        f"(CASE WHEN {suffix} IN ('', 'Z') THEN 0 "
        f"ELSE (CASE WHEN substr({suffix}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(substr({suffix}, 2, 2)::INT * 60 + substr({suffix}, 5, 2)::INT) END)"
    )
    local = f"try_strptime(substr(replace({s}, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S')"
    return (
        f"(CASE WHEN regexp_full_match(coalesce({s}, ''), '{pat}') "
        f"THEN {local} - to_minutes({offset}) END)"
    )


def plain_number(expr: str) -> str:
    """Trimmed plain decimal text as DOUBLE, else NULL."""
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_full_match(coalesce({s}, ''), '{PLAIN_NUMBER_PATTERN}') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def rounded(expr: str, digits: int = 4) -> str:
    """Round half up with a tiny offset, used on both sides of a comparison."""
    scale = 10**digits
    return f"floor(({expr}) * {scale} + 0.500001) / {scale}"
