"""Number expressions: strict text parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.time import strip_ws

# A plain decimal number: optional sign, digits, optional '.' fraction and
# optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The same with a decimal comma (or point), as in the feed's CSV exports.
COMMA_NUMBER_PATTERN = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value is kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def plain_number(c: Column | str) -> Column:
    """Trimmed plain decimal text as DOUBLE; anything else is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN), s.try_cast("double"))


def decimal_comma_number(c: Column | str) -> Column:
    """Trimmed text with a decimal comma as DOUBLE.

    Empty text, 'NA', 'NaN' and anything that is not one number (such as
    '12,3,4' or 'n/a') give NULL.
    """
    s = strip_ws(c)
    return F.when(
        s.rlike(COMMA_NUMBER_PATTERN),
        F.regexp_replace(s, ",", ".").try_cast("double"),
    )
