"""Profiling jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import profile, quantiles, sampling
from frostline.operators.rollup import hourly_rollup_compact
from frostline.schema import NUMERIC_COLUMNS, POWER, TERMINAL
from frostline.session import materialize, sql_conf
from frostline.sources.tables import readings
from frostline.sqltext import nan_null


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's position, name and type."""
    return profile.profile_schema(readings(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the readings."""
    return profile.profile_nulls(readings(spark, data_dir))


_NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {nan_null(c)} AS value FROM reefer_readings" for c in NUMERIC_COLUMNS
)
_NAMES = " UNION ALL ".join(f"SELECT '{c}' AS column_name" for c in NUMERIC_COLUMNS)

# Count, mean, std, min, quartiles and max of each DOUBLE column.
PROFILE_NUMERIC_SQL = f"""
WITH l AS ({_NUMERIC_LONG}),
s AS (SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        max(value) AS max FROM l WHERE value IS NOT NULL GROUP BY 1)
SELECT column_name, coalesce(n, 0)::BIGINT AS n, mean, std, min, p25, p50, p75, max FROM ({_NAMES}) LEFT JOIN s USING (column_name)
"""


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each DOUBLE column."""
    return profile.profile_numeric(readings(spark, data_dir), NUMERIC_COLUMNS)


_VC_COLS = ["HardwareType", "ContainerSize", "stack_tier"]
_VC_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({nan_null(c) if c != 'HardwareType' else c} AS VARCHAR) AS value FROM reefer_readings"
    for c in _VC_COLS
)

# Frequencies per value, most frequent first, for three columns.
VALUE_COUNTS_SQL = f"""
WITH l AS ({_VC_LONG}),
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC)::INT AS rank FROM c
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of controller model, container size and stack tier."""
    out = profile.value_counts(readings(spark, data_dir), _VC_COLS)
    return out.withColumn("rank", F.col("rank").cast("int"))


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            x, y = nan_null(a), nan_null(b)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({y}, {x})::BIGINT AS n_pairs, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM reefer_readings"
            )
    return " UNION ALL ".join(parts)


# Pearson correlation of every ordered pair of DOUBLE columns.
CORRELATION_MATRIX_SQL = _corr_sql()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric reading columns.

    The single scan computes 220 co-moment aggregates; the field limit of
    whole-stage code generation is raised while that one-row result is
    stored, so the scan runs as generated code rather than interpreted.
    """
    with sql_conf(spark, "spark.sql.codegen.maxFields", "4096"):
        stats = materialize(profile.correlation_stats(readings(spark, data_dir), NUMERIC_COLUMNS))
    return profile.correlations_from_stats(stats, NUMERIC_COLUMNS)


POWER_LEVELS = [0.001, 0.25, 0.5, 0.75, 0.8, 0.9, 0.999]

# Exact quantiles of per-reading power per terminal.
EXACT_QUANTILES_SQL = f"""
WITH t AS (SELECT DISTINCT terminal_code FROM reefer_readings),
lv AS (SELECT unnest({POWER_LEVELS}::DOUBLE[]) AS q),
v AS (SELECT terminal_code, {nan_null(POWER)} AS v FROM reefer_readings),
a AS (SELECT terminal_code, quantile_cont(v, {POWER_LEVELS}::DOUBLE[]) AS vals FROM v WHERE v IS NOT NULL GROUP BY 1),
s AS (SELECT terminal_code, unnest({POWER_LEVELS}::DOUBLE[]) AS q, unnest(vals) AS value FROM a)
SELECT t.terminal_code, lv.q, s.value FROM t CROSS JOIN lv LEFT JOIN s ON s.terminal_code = t.terminal_code AND s.q = lv.q
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles of per-reading power per terminal."""
    raw = readings(spark, data_dir)
    return quantiles.exact_quantiles_all_keys(raw, raw, [TERMINAL], POWER, POWER_LEVELS)


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles (median, P90, P99) of per-reading power per terminal."""
    return quantiles.approx_quantiles(readings(spark, data_dir), [TERMINAL], POWER, [0.5, 0.9, 0.99])


def sample_readings(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Ten readings drawn without replacement, reproducibly for the seed."""
    return sampling.sample_rows(readings(spark, data_dir), n, seed)


def random_split_hours(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of terminal-hours, stable under repartitioning."""
    hours = hourly_rollup_compact(readings(spark, data_dir)).select(TERMINAL, F.col("timestamp").alias("hour"))
    return sampling.hash_split(hours, [TERMINAL, "hour"], test_share, seed)

