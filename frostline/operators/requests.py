"""Validation of JSON scoring requests.

Bodies are parsed with Spark's VARIANT type, which keeps each JSON value's
kind (number, string, boolean, null, object), so type rules are checked
without Python and without guessing from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.numbers import PLAIN_NUMBER_PATTERN
from frostline.functions.time import strip_ws
from frostline.session import sql_conf

# Request fields in checking order, and whether each must be whole.
REQUEST_FIELDS = [
    ("TempAmbient", False),
    ("TempSetPoint", False),
    ("YardVolume", False),
    ("Hour", True),
    ("DayOfWeek", True),
    ("Month", True),
]
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field_value(body: Column, name: str) -> Column:
    """The field as DOUBLE when it is a JSON number or a string holding a
    plain number with a '.' decimal point; NULL when missing or of any other
    kind (null, boolean, object, array, other text)."""
    fv = F.try_variant_get(body, f"$.{name}", "variant")
    kind = F.schema_of_variant(fv)
    is_number = kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")
    text = strip_ws(F.try_variant_get(fv, "$", "string"))
    from_text = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return (
        F.when(is_number, F.try_variant_get(fv, "$", "double"))
        .when(kind == "STRING", from_text)
    )


def validate_requests(requests: DataFrame, body_col: str = "body", id_col: str = "request_id") -> DataFrame:
    """One row per request: ``is_valid``, the first failing field as
    ``error`` ('body' when the body is not a JSON object) and typed inputs
    for valid requests."""
    # Inside a list, text after the object is an error or a second element.
    body = F.try_parse_json(F.concat(F.lit("["), body_col, F.lit("]")))
    # A repeated field keeps its last value instead of spoiling the body.  The
    # setting is read when the expression is analysed.
    with sql_conf(requests.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        listed = requests.select(id_col, body.alias("_list"))
    second = F.try_variant_get("_list", "$[1]", "variant")
    parsed = listed.select(id_col, F.try_variant_get("_list", "$[0]", "variant").alias("_v"), second.isNull().alias("_one"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT") & F.col("_one"), F.lit(False))
    values = {name: _field_value(F.col("_v"), name) for name, _ in REQUEST_FIELDS}
    parsed = parsed.select(id_col, is_object.alias("_obj"), *[v.alias(k) for k, v in values.items()])
    ok = {
        name: F.col(name).isNotNull() & F.coalesce(F.col(name) == F.col(name).try_cast("int") if whole else F.lit(True), F.lit(False))
        for name, whole in REQUEST_FIELDS
    }
    error = F.when(~F.col("_obj"), F.lit("body"))
    for name, _ in REQUEST_FIELDS:
        error = error.when(~ok[name], F.lit(name))
    checked = parsed.withColumn("error", error)
    valid = F.col("error").isNull()
    typed = [
        F.when(valid, F.col(name).try_cast("int" if whole else "double")).alias(name)
        for name, whole in REQUEST_FIELDS
    ]
    return checked.select(id_col, valid.alias("is_valid"), "error", *typed)
