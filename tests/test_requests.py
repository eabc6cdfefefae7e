"""Scoring requests: bodies that are no single object, and odd field values."""

from __future__ import annotations

import pytest

from frostline.operators.requests import validate_requests

GOOD = '"TempAmbient": 1, "TempSetPoint": 2.5, "YardVolume": 3, "DayOfWeek": 1, "Month": 2'


@pytest.mark.parametrize(
    "body, error",
    [
        ("{%s, \"Hour\": 4}" % GOOD, None),
        ("{%s, \"Hour\": 4, \"Hour\": 5}" % GOOD, None),
        ("{%s, \"Hour\": 3000000000}" % GOOD, "Hour"),
        ("{%s, \"Hour\": 4.5}" % GOOD, "Hour"),
        ("{%s, \"Hour\": 4} xyz" % GOOD, "body"),
        ("{%s, \"Hour\": 4}, {}" % GOOD, "body"),
        ("[1]", "body"),
        ("", "body"),
        (None, "body"),
    ],
)
def test_first_error(spark, body, error):
    rows = spark.createDataFrame([(1, body)], "request_id long, body string")
    row = validate_requests(rows).first()
    assert (row.error, row.is_valid) == (error, error is None)


def test_session_settings_stay_as_they_were(spark):
    rows = spark.createDataFrame([(1, "{}")], "request_id long, body string")
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    assert validate_requests(rows).first().error == "TempAmbient"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before == "false"
