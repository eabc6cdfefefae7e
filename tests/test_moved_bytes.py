"""What the jobs over the readings send through their shuffles."""

from __future__ import annotations

from datetime import datetime

import pytest

from frostline.jobs import models, rollups, timeline
from frostline.operators import rollup
from frostline.operators.clean import clean_readings
from frostline.schema import READINGS_SCHEMA
from frostline.session import sql_conf
from frostline.sources.tables import readings
from frostline.streaming import incremental, upsert

HOURLY_JOBS = [
    rollups.hourly_rollup,
    timeline.calendar_features,
    timeline.densify_hourly,
    timeline.seasonal_diff_24,
    timeline.lagged_rolling_stats,
    timeline.winsorize_temperatures,
    timeline.fill_counts,
    timeline.temperature_delta,
    timeline.interpolate_temperatures,
    timeline.hourly_lag_features,
    timeline.build_feature_frame,
    models.export_feature_tables,
    models.feature_importance,
    models.fit_p90_model,
    models.fit_point_model,
    models.prepare_training_split,
]


class Reached(Exception):
    """Ends a job where it begins to roll up."""


@pytest.mark.parametrize("job", HOURLY_JOBS, ids=lambda job: job.__name__)
def test_hourly_jobs_move_only_what_the_rollup_uses(spark, small_dir, monkeypatch, job):
    def stop(clean, *_):
        raise Reached(clean.columns)

    monkeypatch.setattr(rollup, "hourly_rollup", stop)
    with pytest.raises(Reached) as reached:
        job(spark, small_dir)
    assert not {"container_uuid", "HardwareType", "TtlEnergyCons", "ingested_at"} & set(reached.value.args[0])


def test_narrow_readings_repeat_only_where_whole_ones_do(spark):
    at = datetime(2025, 9, 1, 5, 10)
    one = ("v", "c", "k", "ARC", at, -1.0, 5.0, None, 1.0, 2.0, 3.0, 4.0, 20.0, 1.0, "T", at)
    swapped = (*one[:6], None, 5.0, *one[8:])
    later = (*one[:4], datetime(2025, 9, 1, 5, 20), *one[5:])
    colder = (*one[:5], -2.0, *one[6:])
    other_visit = ("0a0b0c0d-0000-0000-0000-00000000000f", None, *one[2:])
    upper_case = ("0A0B0C0D-0000-0000-0000-00000000000F", "C", *one[2:])
    untimed = (*one[:4], None, *one[5:])
    readings = spark.createDataFrame([one, one, swapped, later, colder, other_visit, upper_case, untimed], READINGS_SCHEMA)
    want = rollup.hourly_rollup(clean_readings(readings)).collect()
    assert rollup.hourly_rollup(clean_readings(rollup.rollup_inputs(readings))).collect() == want
    assert (want[0].container_count, want[0].visit_count, want[0].customer_count) == (6, 3, 2)


def test_cleaned_readings_of_a_visit_are_stored_together(spark, small_dir):
    with sql_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stored = rollups.clean_telemetry(spark, small_dir)
    files = stored.select("container_visit_uuid", "_metadata.file_path").distinct()
    assert files.select("file_path").distinct().count() > 1
    assert files.groupBy("container_visit_uuid").count().where("count > 1").isEmpty()


def test_current_readings_of_a_visit_are_stored_together(spark, small_dir, tmp_path):
    table = str(tmp_path / "current")
    with sql_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        upsert.apply_batch(table, 0, readings(spark, small_dir))
    files = spark.read.parquet(table).select("container_visit_uuid", "_metadata.file_path").distinct()
    assert files.select("file_path").distinct().count() > 1
    assert files.groupBy("container_visit_uuid").count().where("count > 1").isEmpty()


def test_incremental_rollup_moves_only_what_it_uses(spark, small_dir, tmp_path, monkeypatch):
    def stop(clean, *_):
        raise Reached(clean.columns)

    monkeypatch.setattr(incremental, "hourly_rollup", stop)
    with pytest.raises(Reached) as reached:
        incremental.run_once(spark, str(tmp_path / "rollup"), readings(spark, small_dir))
    assert not {"container_uuid", "HardwareType", "TtlEnergyCons", "ingested_at"} & set(reached.value.args[0])
