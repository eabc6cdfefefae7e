"""Records kept for others: energy statements and how good the forecasts were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.rollups import HOURLY_LOAD_KW_SQL, VALID_POWER_WHERE
from frostline.operators import billing, forecasts, rollup
from frostline.sources.tables import readings
from frostline.sqltext import floor_hour

# Each visit's hours at their last delivered value, summed by customer.
SETTLE_VISIT_ENERGY_SQL = f"""
WITH versions AS (
  SELECT container_visit_uuid AS visit, customer_uuid, {floor_hour('EventTime')} AS hour, AvPowerCons AS power,
         row_number() OVER (PARTITION BY container_visit_uuid, {floor_hour('EventTime')}
                            ORDER BY ingested_at DESC, AvPowerCons DESC, customer_uuid ASC NULLS LAST) AS n
  FROM reefer_readings WHERE {VALID_POWER_WHERE}),
hours AS (
  SELECT visit, hour, greatest(power, 0) / 1000.0 AS kwh,
         coalesce(last_value(customer_uuid IGNORE NULLS) OVER (PARTITION BY visit ORDER BY hour),
                  last_value(customer_uuid IGNORE NULLS) OVER (PARTITION BY visit ORDER BY hour DESC)) AS customer
  FROM versions WHERE n = 1)
SELECT visit AS container_visit_uuid, customer AS customer_uuid, min(hour) AS first_hour, max(hour) AS last_hour,
       count(*) AS hours, sum(kwh) AS energy_kwh, 0.20 * sum(kwh) AS cost_eur
FROM hours GROUP BY visit, customer
"""


def settle_visit_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and cost per container visit and customer, each hour billed once."""
    return billing.visit_statements(readings(spark, data_dir))


# Day-old and week-old loads as delivered by the midnight that begins the forecast day.
REPLAY_DAILY_FORECASTS_SQL = f"""
WITH valid AS (SELECT terminal_code, {floor_hour('EventTime')} AS hour, AvPowerCons / 1000.0 AS kw, ingested_at
               FROM reefer_readings WHERE {VALID_POWER_WHERE}),
d AS (SELECT terminal_code, hour + INTERVAL 24 HOUR AS hour, sum(kw) AS d FROM valid
      WHERE ingested_at < date_trunc('day', hour + INTERVAL 24 HOUR) GROUP BY ALL),
w AS (SELECT terminal_code, hour + INTERVAL 168 HOUR AS hour, sum(kw) AS w FROM valid
      WHERE ingested_at < date_trunc('day', hour + INTERVAL 168 HOUR) GROUP BY ALL),
p AS (SELECT terminal_code, hour, actual_kw, coalesce(0.7 * d + 0.3 * w, d, w, 0) AS point
      FROM (SELECT terminal_code, hour, sum(kw) AS actual_kw FROM valid GROUP BY ALL)
      LEFT JOIN d USING (terminal_code, hour) LEFT JOIN w USING (terminal_code, hour))
SELECT terminal_code, hour, point AS pred_power_kw, 1.10 * point AS pred_p90_kw, actual_kw FROM p
"""


def replay_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's forecast from what was delivered by its midnight, and the actual load."""
    return forecasts.replay_daily(readings(spark, data_dir))


# The 0.9 quantile of load over forecast, from 30 held-out days, tested on the last 7.
CALIBRATE_P90_UPLIFT_SQL = f"""
WITH l AS ({HOURLY_LOAD_KW_SQL}),
p AS (SELECT l.terminal_code, l.hour, l.load_kw AS y, coalesce(0.7 * d.load_kw + 0.3 * w.load_kw, d.load_kw, w.load_kw) AS point,
             max(l.hour) OVER (PARTITION BY l.terminal_code) AS latest FROM l
      LEFT JOIN l d ON d.terminal_code = l.terminal_code AND d.hour = l.hour - INTERVAL 24 HOUR
      LEFT JOIN l w ON w.terminal_code = l.terminal_code AND w.hour = l.hour - INTERVAL 168 HOUR),
u AS (SELECT *, point > 0 AND hour >= latest - INTERVAL 7 DAY AS test,
             point > 0 AND hour >= latest - INTERVAL 37 DAY AND hour < latest - INTERVAL 7 DAY AS held FROM p),
c AS (SELECT terminal_code, count(*) FILTER (held) AS calibration_hours, count(*) FILTER (test) AS test_hours,
             quantile_cont(y / point, 0.9) FILTER (held) AS q FROM u GROUP BY 1),
t AS (SELECT terminal_code, y, 1.10 * point AS f, CASE WHEN q IS NOT NULL THEN greatest(q, 1) * point END AS k
      FROM u JOIN c USING (terminal_code) WHERE test)
SELECT c.terminal_code, any_value(calibration_hours) AS calibration_hours, any_value(test_hours) AS test_hours,
       any_value(CASE WHEN q IS NOT NULL THEN greatest(q, 1) END) AS uplift,
       avg((y <= f)::DOUBLE) AS coverage_fixed, avg((y <= k)::DOUBLE) AS coverage_calibrated,
       avg(CASE WHEN y > f THEN 0.9 * (y - f) ELSE 0.1 * (f - y) END) AS pinball_fixed,
       avg(CASE WHEN k IS NULL THEN NULL WHEN y > k THEN 0.9 * (y - k) ELSE 0.1 * (k - y) END) AS pinball_calibrated
FROM c LEFT JOIN t USING (terminal_code) GROUP BY c.terminal_code
"""


def calibrate_p90_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """A P90 uplift per terminal from held-out hours, tested on later ones."""
    return forecasts.calibrate_uplift(rollup.hourly_load_kw(readings(spark, data_dir)))
