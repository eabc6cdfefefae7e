"""Export ingest, batch tables, upsert, incremental rollup, the streaming hourly
load and its alerts, on small made-up files and rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from frostline.operators.clean import clean_readings
from frostline.operators.rollup import hourly_rollup
from frostline.schema import READINGS_SCHEMA
from frostline.sources import exports
from frostline.streaming import batches, hourly_load, incremental, load_alerts, upsert

HEADER = (
    "container_visit_uuid;customer_uuid;container_uuid;HardwareType;EventTime;AvPowerCons;"
    "TtlEnergyConsHour;TtlEnergyCons;TemperatureSetPoint;TemperatureAmbient;TemperatureReturn;"
    "RemperatureSupply;ContainerSize;stack_tier"
)
# Made-up export lines covering the feed's dirt.
LINES = [
    "﻿ " + HEADER.replace(";", " ; ").replace("RemperatureSupply", "TemperatureSupply"),
    "v1;u1;c1;ML3;2025-01-01 00:00:00;1000,5;1;2;-20,0;4,0;-19,0;-21,0;40;1\r",
    "",
    "v1;u1;c1;ML3;2025-01-01T03:00:00Z;NA;NaN;12,3,4;n/a;;-19,0;-21,0;40;1",
    "v2;;c2;SCC6;2025-01-01T02:00:00+02:00;-5,0;0;0;4;8;5;3;20,0;",
    "v3;u2;c3;ML3;2025-01-01 05:30:00;1;1;1;1;1;1;1;45;2;extra",
    "v4;u2;c4",
    "v5;u2;c5;ML3;not a time;7,5;1;1;1;1;1;1;;3",
]


def _write_csv(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_export_ingest(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_csv(folder, "a.csv", LINES)
    _write_csv(folder, "b.csv", [HEADER] + [f"v{i};u;c;ML3;2025-01-02 0{i % 10}:00:00;{i},5;1;1;1;1;1;1;40;1" for i in range(30)])
    out = exports.ingest_csv_exports(spark, folder, str(tmp_path / "out"))
    rows = {(r.file_name, r.line_no): r for r in out.collect()}
    assert len(rows) == 5 + 30
    assert rows[("a.csv", 2)].AvPowerCons == 1000.5 and rows[("a.csv", 2)].ContainerSize == "40"
    r4 = rows[("a.csv", 4)]
    assert r4.EventTime == dt.datetime(2025, 1, 1, 3) and r4.AvPowerCons is None and r4.TtlEnergyCons is None
    assert r4.TemperatureSetPoint is None and r4.TemperatureAmbient is None and r4.TemperatureReturn == -19.0
    r5 = rows[("a.csv", 5)]
    assert r5.customer_uuid is None and r5.EventTime == dt.datetime(2025, 1, 1, 0) and r5.stack_tier is None
    assert rows[("a.csv", 7)].HardwareType is None and rows[("a.csv", 8)].EventTime is None
    assert rows[("b.csv", 31)].AvPowerCons == 29.5
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.file_name, r.line_no) for r in q] == [("a.csv", 6)]
    lenient = exports.ingest_csv_exports_lenient(spark, folder, str(tmp_path / "lenient"))
    assert lenient.where("file_name = 'a.csv' AND line_no = 5").first().ContainerSize == 20.0


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = str(tmp_path / "big")
    lines = [HEADER] + [f"v{i};u;c;ML3;2025-01-02 00:00:00;{i};1;1;1;1;1;1;40;1" for i in range(20000)]
    _write_csv(folder, "big.csv", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = exports.read_export_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 1
        pairs = {(r.line_no, r.line) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert pairs == {(i + 1, line) for i, line in enumerate(lines)}


def test_missing_header_name_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    _write_csv(folder, "x.csv", [HEADER.replace("EventTime", "When"), "v;u;c;M;2025-01-01 00:00:00;1;1;1;1;1;1;1;40;1"])
    with pytest.raises(exports.MissingHeaderError):
        exports.ingest_csv_exports(spark, folder, str(tmp_path / "out"))


def test_archive_ingest_matches_csv(spark, tmp_path):
    folder = str(tmp_path / "zips")
    os.makedirs(folder)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.csv", "\n".join(LINES).encode("utf-8") + b"\n" + b"v9;u;c;ML3;2025-01-01 00:00:00;1\xff;1;1;1;1;1;1;40;1")
    with open(os.path.join(folder, "a.zip"), "wb") as f:
        f.write(buf.getvalue())
    out = exports.ingest_archives(spark, folder, str(tmp_path / "out"))
    rows = {r.line_no: r for r in out.collect()}
    assert rows[2].AvPowerCons == 1000.5 and rows[2].container_visit_uuid == "v1"
    assert 6 not in rows and rows[9].AvPowerCons is None


def _norm(rows):
    fix = lambda v: None if isinstance(v, float) and v != v else v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=str)


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _row(visit, hour, power, ingested, terminal="T1", customer="u1"):
    t = dt.datetime(2025, 1, 1, hour)
    return (visit, customer, "c-" + visit, "ML3", t, power, power, power, -18.0, 10.0 + hour, -17.0, -19.0, 40.0, 1.0,
            terminal, t + dt.timedelta(minutes=ingested))


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [
        _row("v1", 0, 100.0, 50), _row("v2", 0, 200.0, 55), _row("v1", 1, 110.0, 60),
        _row("v1", 0, 150.0, 300),
        _row("v2", 0, 200.0, 55),
        _row("v3", 2, -5.0, 900, terminal="T2", customer=None),
        _row("v3", 0, 400.0, 60 * 12, terminal="T2"),
        _row("v4", 3, float("nan"), 70),
    ]
    rows.append(("v5", "u1", "c5", "ML3", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 40.0, 1.0, "T1", dt.datetime(2025, 1, 1, 4)))
    return _readings(spark, rows)


def _slices(df, n=3):
    times = sorted({r.ingested_at for r in df.select("ingested_at").collect()})
    bounds = [times[int(len(times) * (i + 1) / n) - 1] for i in range(n)]
    lo = None
    for hi in bounds:
        cond = F.col("ingested_at") <= F.lit(hi)
        if lo is not None:
            cond &= F.col("ingested_at") > F.lit(lo)
        yield hi, df.where(cond)
        lo = hi


def test_a_batch_replaces_only_itself(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k string, v int"

    def current():
        return sorted(map(tuple, batches.newest_rows(batches.read_batches(spark, table, schema), ["k"]).collect()))

    assert current() == []
    batches.replace_batch(spark.createDataFrame([], schema), table, 0)
    assert current() == []
    batches.replace_batch(spark.createDataFrame([("a", 1), ("c", 1)], schema), table, 1)
    for value in (2, 3):
        batches.replace_batch(spark.createDataFrame([("a", value), ("b", value)], schema), table, 2)
    assert current() == [("a", 3, 2), ("b", 3, 2), ("c", 1, 1)]


def test_upsert_batches_equal_one_batch(spark, tmp_path, deliveries):
    one = str(tmp_path / "one")
    upsert.apply_batch(one, 0, deliveries)
    many = str(tmp_path / "many")
    for i, (_, batch) in enumerate(_slices(deliveries)):
        upsert.apply_batch(many, i, batch)
        upsert.apply_batch(many, i, batch)
    a = _norm(upsert.current_state(spark, one).collect())
    b = _norm(upsert.current_state(spark, many).collect())
    assert a == b and len(a) == 6
    latest = {(r.container_visit_uuid, r.EventTime.hour): r.AvPowerCons for r in upsert.current_state(spark, many).collect()}
    assert latest[("v1", 0)] == 150.0


def test_old_batch_applied_again_changes_nothing(spark, tmp_path, deliveries):
    table = str(tmp_path / "again")
    parts = [batch for _, batch in _slices(deliveries)]
    for i, batch in enumerate(parts):
        upsert.apply_batch(table, i, batch)
    before = _norm(upsert.current_state(spark, table).collect())
    upsert.apply_batch(table, 0, parts[0])
    assert _norm(upsert.current_state(spark, table).collect()) == before
    upsert.apply_batch(table, len(parts), parts[0])
    assert _norm(upsert.current_state(spark, table).collect()) == before
    shortened = str(tmp_path / "shortened")
    upsert.apply_batch(shortened, 0, upsert.current_state(spark, table))
    upsert.apply_batch(shortened, 1, parts[0])
    assert _norm(upsert.current_state(spark, shortened).collect()) == before


def test_incremental_rollup_equals_full(spark, tmp_path, deliveries):
    table = str(tmp_path / "roll")
    for hi, _ in _slices(deliveries):
        incremental.run_once(spark, table, deliveries, hi)
        incremental.run_once(spark, table, deliveries, hi)
    assert incremental.run_once(spark, table, deliveries) is None
    got = sorted(map(tuple, incremental.current_rollup(spark, table).collect()), key=str)
    want = sorted(map(tuple, hourly_rollup(clean_readings(deliveries)).select(*incremental.ROLLUP_COLUMNS).collect()), key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        for x, y in zip(g[2:], w[2:]):
            assert (x is None and y is None) or x == pytest.approx(y)


def test_late_row_joins_later_readings_of_its_hour(spark, tmp_path):
    table = str(tmp_path / "late")
    early, late = _row("v1", 0, 100.0, 55), _row("v2", 0, 50.0, 600)
    at_half_past = (*early[:4], dt.datetime(2025, 1, 1, 0, 30), *early[5:])
    readings = _readings(spark, [at_half_past, late])
    first = incremental.run_once(spark, table, readings, dt.datetime(2025, 1, 1, 1))
    assert first == dt.datetime(2025, 1, 1, 0, 55)
    assert incremental.run_once(spark, table, readings) == dt.datetime(2025, 1, 1, 10)
    assert [r.AvPowerCons for r in incremental.current_rollup(spark, table).collect()] == [150.0]


@pytest.mark.parametrize("late", [None, 6])
def test_stream_restart_equals_batch(spark, tmp_path, deliveries, late):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    parts = list(_slices(deliveries))
    for i, (_, batch) in enumerate(parts[:2]):
        batch.write.parquet(os.path.join(src, f"d{i}"))
    hourly_load.start(spark, src, table, ckpt, late).awaitTermination()
    parts[2][1].write.parquet(os.path.join(src, "d2"))
    hourly_load.start(spark, src, table, ckpt, late).awaitTermination()
    hourly_load.start(spark, src, table, ckpt, late).awaitTermination()
    got = _norm(hourly_load.read_hourly_load(spark, table, late).collect())
    want = _norm(hourly_load.hourly_load_stream(deliveries, late).drop("newest_delivery").collect())
    assert got == want
    if late is not None:
        t2 = {r.hour.hour: r for r in hourly_load.read_hourly_load(spark, table, late).where("terminal_code = 'T2'").collect()}
        assert t2[0].readings == 0 and t2[0].load_kw == 0.0 and t2[0].dropped_late == 1


def test_hours_are_published_once_when_they_close(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))

    def deliver(name, *rows):
        _readings(spark, list(rows)).write.parquet(os.path.join(src, name))
        hourly_load.start(spark, src, table, ckpt, 6).awaitTermination()
        closed = hourly_load.read_closed_hours(spark, table)
        return {r.hour.hour: (r.load_kw, r.readings, r.dropped_late) for r in closed.collect()}

    assert deliver("d0", _row("v1", 0, 100.0, 50)) == {}
    assert deliver("d1", _row("v2", 0, 50.0, 300)) == {}
    # A delivery at 08:30 closes hour 0, whose limit is 07:00; hour 8 stays open.
    assert deliver("d2", _row("v1", 8, 300.0, 30)) == {0: (0.15, 2, 0)}
    assert deliver("d3", _row("v3", 0, 70.0, 9 * 60)) == {0: (0.15, 2, 1)}
    rows = {r.hour.hour: (r.load_kw, r.readings) for r in hourly_load.read_hourly_load(spark, table).collect()}
    assert rows == {0: (0.15, 2), 8: (0.3, 1)}


def test_late_readings_raise_change_and_withdraw_alerts(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))

    def at(day, power, delivered):
        time = dt.datetime(2025, 1, day, 5)
        return ("v", "u", "c", "ML3", time, power, *[0.0] * 8, "T1", dt.datetime(2025, 1, delivered))

    def deliver(name, *rows):
        _readings(spark, list(rows)).write.parquet(os.path.join(src, name))
        load_alerts.start(spark, src, table, ckpt).awaitTermination()
        alerts = load_alerts.read_alerts(spark, table).collect()
        return {r.hour.day: (r.load_kw, pytest.approx(r.expected_kw), r.direction) for r in alerts}

    assert deliver("d0", at(1, 1000.0, 2)) == {}
    assert deliver("d1", at(2, 2000.0, 3)) == {2: (2.0, 1.0, "high")}
    # A late reading doubles the first day: the second day is as expected.
    assert deliver("d2", at(1, 1000.0, 4)) == {}
    # The eighth day rests on the first alone, then on the late seventh as well.
    assert deliver("d3", at(8, 1000.0, 9)) == {8: (1.0, 2.0, "low")}
    assert deliver("d4", at(7, 3000.0, 10)) == {8: (1.0, 2.7, "low")}
    assert deliver("d5", at(7, -2500.0, 11)) == {}


def test_archive_members_keep_lone_carriage_returns_and_empty_members():
    # Lines made up for the test: a byte-order mark, a lone carriage return and an invalid byte.
    content = b"\xef\xbb\xbfa;b\n1\r2;3\r\nx\xff"
    assert list(exports._member_batches(io.BytesIO(content))) == [(1, ["a;b", "1\r2;3\r", "x\ufffd"])]
    assert list(exports._member_batches(io.BytesIO(b""))) == [(1, [""])]
