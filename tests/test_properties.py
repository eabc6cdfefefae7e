"""Property and brute-force checks of operators whose result SQL cannot
state exactly: distributed quantiles, sketches, sampling, splits, request
validation, least squares, k-means and the boosted models.  Inputs are
small made-up rows built here, with odd rows (NULL, NaN, ties, a hot key)."""

from __future__ import annotations

import json
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.ml import  linear
from frostline.operators import profile, quantiles, requests, rollup, sampling


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        v = rng.choice([None, float("nan")]) if i % 97 == 0 else round(rng.gauss(50, 20), 1)
        rows.append((key, v))
    rows += [("single", 5.0), ("empty", None)]
    return spark.createDataFrame(rows, "k string, v double").repartition(7)


def _np_quantile(vals, q):
    return float(np.quantile(np.array(sorted(vals)), q, method="linear"))


def test_exact_quantiles_match_numpy(spark, skewed):
    levels = [0.0, 0.001, 0.25, 0.5, 0.8, 0.999, 1.0]
    got = {(r.k, r.q): r.value for r in quantiles.exact_quantiles_all_keys(skewed, skewed, ["k"], "v", levels).collect()}
    data = {}
    for r in skewed.collect():
        if r.v is not None and not math.isnan(r.v):
            data.setdefault(r.k, []).append(r.v)
    for k in ["hot", "a", "b", "c", "single"]:
        for q in levels:
            assert got[(k, q)] == pytest.approx(_np_quantile(data[k], q)), (k, q)
    assert all(got[("empty", q)] is None for q in levels)


def test_exact_quantiles_independent_of_partitions(spark, skewed):
    a = quantiles.exact_quantiles(skewed, ["k"], "v", [0.5], partitions=3).collect()
    b = quantiles.exact_quantiles(skewed.repartition(11), ["k"], "v", [0.5], partitions=17).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_approx_quantiles_rank_error(spark, skewed):
    levels = [0.5, 0.9, 0.99]
    got = quantiles.approx_quantiles(skewed, ["k"], "v", levels).collect()
    data = {}
    for r in skewed.collect():
        if r.v is not None and not math.isnan(r.v):
            data.setdefault(r.k, []).append(r.v)
    for r in got:
        vals = data.get(r.k, [])
        if not vals:
            assert r.value is None
            continue
        n = len(vals)
        below = sum(v < r.value for v in vals)
        at_or_below = sum(v <= r.value for v in vals)
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


def test_approx_visit_counts_error(spark):
    rows = []
    for h in range(6):
        for v in range(h * 40 + 1):
            rows.append((f"visit-{v}", f"2025-01-01 0{h}:15:00", "T1"))
            rows.append((f"visit-{v}", f"2025-01-01 0{h}:15:00", "T1"))
    df = spark.createDataFrame(rows, "container_visit_uuid string, t string, terminal_code string").withColumn(
        "EventTime", F.col("t").cast("timestamp_ntz")
    )
    for r in rollup.approx_hourly_visit_counts(df).collect():
        exact = r.readings // 2
        assert r.visits_approx >= 1 and abs(r.visits_approx - exact) <= max(2, 0.15 * exact)


def test_sample_rows_reproducible(spark, skewed):
    a = sampling.sample_rows(skewed, 10, 42).collect()
    b = sampling.sample_rows(skewed.repartition(3), 10, 42).collect()
    assert len(a) == 10
    norm = lambda rows: sorted((r.k, str(r.v)) for r in rows)
    assert norm(a) == norm(b)
    assert len(sampling.sample_rows(skewed.limit(4), 10, 42).collect()) == 4


def test_hash_split_stable_and_near_share(spark):
    df = spark.range(20000).withColumn("k", F.col("id") % 5)
    a = sampling.hash_split(df, ["id", "k"], 0.2, 42)
    b = sampling.hash_split(df.repartition(13), ["id", "k"], 0.2, 42)
    assert a.join(b, ["id", "k", "side"]).count() == 20000
    share = a.where(F.col("side") == "test").count() / 20000
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / 20000)


def test_profile_schema_and_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), (None, float("nan")), ("", None)], "s string, x double")
    sch = profile.profile_schema(df).orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type, r.row_count) for r in sch] == [
        (1, "s", "string", 3), (2, "x", "double", 3)
    ]
    nulls = {r.column_name: (r.missing, r.rows) for r in profile.profile_nulls(df).collect()}
    assert nulls == {"s": (1, 3), "x": (2, 3)}


PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
FIELDS = [("TempAmbient", 0), ("TempSetPoint", 0), ("YardVolume", 0), ("Hour", 1), ("DayOfWeek", 1), ("Month", 1)]


def _brute(body):
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "body", None
    vals = {}
    for name, whole in FIELDS:
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            return name, None
        if isinstance(v, (int, float)):
            x = float(v)
        elif isinstance(v, str) and PLAIN.match(v.strip()):
            x = float(v.strip())
        else:
            return name, None
        if whole and x != math.floor(x):
            return name, None
        vals[name] = x
    return None, vals


def test_request_validation_matches_brute_force(spark):
    good = {"TempAmbient": 13.8, "TempSetPoint": -18.0, "YardVolume": 376, "Hour": 2, "DayOfWeek": 0, "Month": 9}
    bodies = [json.dumps(good), json.dumps({**good, "extra": "x" * 5000}), json.dumps({**good, "Hour": 2.5}),
              json.dumps({**good, "Hour": 2.0}), json.dumps({**good, "TempAmbient": "15,1"}),
              json.dumps({**good, "TempAmbient": " 15.1 "}), json.dumps({**good, "Month": None}),
              json.dumps({**good, "YardVolume": True}), json.dumps({k: v for k, v in good.items() if k != "YardVolume"}),
              json.dumps({**good, "hour": 3}), json.dumps({**good, "Hour": 25}), json.dumps([1, 2]),
              '{"TempAmbient": 1.0, "TempSe', "", None, "  " + json.dumps(good) + "\n"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r.request_id: r for r in requests.validate_requests(df).collect()}
    for i, body in enumerate(bodies):
        err, vals = _brute(body)
        assert got[i].error == err, (body, got[i].error, err)
        assert got[i].is_valid == (err is None)
        if vals:
            for k, v in vals.items():
                assert getattr(got[i], k) == pytest.approx(v)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("A", 400), ("B", 60)):
        x = rng.normal(size=(n, 3)) * [5, 20, 1000]
        y = 3 + x @ np.array([50.0, 15.0, 0.5]) + rng.normal(scale=100, size=n)
        rows += [(key, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    rows += [("C", 1.0, 2.0, 3.0, 4.0), ("C", 2.0, 4.0, 6.0, 8.0), ("C", 3.0, 6.0, 9.0, 12.0), ("C", 4.0, 8.0, 12.0, 16.0)]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, y double")
    fit = {r.k: r for r in linear.fit_ols(df, ["k"], ["a", "b", "c"], "y").collect()}
    for key in ("A", "B"):
        sub = [r for r in rows if r[0] == key]
        X = np.array([[1, r[1], r[2], r[3]] for r in sub])
        beta = np.linalg.lstsq(X, np.array([r[4] for r in sub]), rcond=None)[0]
        got = fit[key]
        assert [got.intercept, got.coef_a, got.coef_b, got.coef_c] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
    assert fit["C"].intercept is None and fit["C"].coef_a is None
    q = {r.k: r.r2 for r in linear.fit_quality(df, linear.fit_ols(df, ["k"], ["a", "b", "c"], "y"), ["k"], ["a", "b", "c"], "y").collect()}
    assert 0.9 < q["A"] <= 1 and q["C"] is None


def _all_pairs_silhouette(points, labels):
    distance = np.linalg.norm(points[:, None] - points[None], axis=2)
    scores = []
    for i, own in enumerate(labels):
        if (labels == own).sum() == 1:
            scores.append(0.0)
            continue
        a = distance[i][labels == own].sum() / ((labels == own).sum() - 1)
        b = min(distance[i][labels == other].mean() for other in set(labels) - {own})
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 1500
    x1, x2 = rng.uniform(0, 10, n), rng.uniform(-5, 5, n)
    y = 20 + 3 * x1 + np.where(x2 > 0, 8, 0) + rng.gamma(2.0, 2.0, n)
    rows = [(float(a), float(b) if i % 50 else None, float(c), int(1 + (c > np.quantile(y, 0.8)))) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "x1 double, x2 double, y double, w int")


def _pinball(y, q, a):
    d = y - q
    return np.maximum(a * d, (a - 1) * d).mean()


def test_checkpoint_dir_is_the_sessions(spark):
    from frostline.session import checkpoint_root, work_dir

    root = checkpoint_root(spark)
    assert root and os.path.basename(work_dir(spark, "x")).startswith("x-")


@pytest.mark.parametrize("accuracy", [5, 50])
def test_exact_quantiles_with_coarse_sketches(spark, skewed, accuracy):
    levels = [0.1, 0.5, 0.9]
    data = {}
    for r in skewed.collect():
        if r.v is not None and not math.isnan(r.v):
            data.setdefault(r.k, []).append(r.v)
    for out in (
        quantiles.exact_quantiles(skewed, ["k"], "v", levels, accuracy=accuracy),
        quantiles.exact_quantiles_by_sorting(skewed, ["k"], "v", levels),
    ):
        got = {(r.k, r.q): r.value for r in out.collect()}
        for k, vals in data.items():
            for q in levels:
                assert got[(k, q)] == pytest.approx(_np_quantile(vals, q)), (k, q, accuracy)


def test_pooled_quantile_matches_brute_force(spark, skewed):
    # Weights 0-3 count each value that many times.
    rows = skewed.withColumn("w", (F.abs(F.hash("v")) % 4).cast("int"))
    values = [(r.v, r.w) for r in rows.collect() if r.v is not None and not math.isnan(r.v)]
    for q in (0.0, 0.5, 0.9, 1.0):
        assert quantiles.pooled_quantile(rows, "v", q) == pytest.approx(_np_quantile([v for v, _ in values], q))
        repeated = [v for v, w in values for _ in range(w)]
        assert quantiles.pooled_quantile(rows, "v", q, "w") == pytest.approx(_np_quantile(repeated, q))
    assert quantiles.pooled_quantile(rows.where("v > 1e9"), "v", 0.5) is None


def test_quantile_bands_are_broadcast_without_shuffling_readings(spark, small_dir):
    from frostline.session import sql_conf

    readings = spark.read.parquet(os.path.join(small_dir, "reefer_readings.parquet"))
    keys, levels = ["terminal_code"], [0.5, 0.9]
    sketch = readings.groupBy(*keys).agg(*quantiles.sketch_columns("AvPowerCons", levels))
    band = quantiles.quantile_bands(sketch, keys, levels, 10000)
    values = readings.select(*keys, F.col("AvPowerCons").alias("_v"))
    # A limit below the size of the readings and above that of the bands.
    with sql_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "20000"):
        with sql_conf(spark, "spark.sql.adaptive.enabled", "false"):
            joined = quantiles.values_up_to_band(values, band, keys)
            plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_value_counts_rank_by_count_then_value(spark):
    rng = random.Random(3)
    # One value holds a third of the rows; the rest spread over many values.
    rows = [("x" if i % 3 == 0 else f"v{rng.randint(0, 400)}", rng.choice([None, 1.5, 2.5, float("nan")])) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b double").repartition(5)
    ranked = sorted(map(tuple, profile.value_counts(df, ["a", "b"]).collect()), key=lambda r: (r[0], r[3]))
    assert ranked == sorted(ranked, key=lambda r: (r[0], -r[2], r[1]))
    ranks = {}
    for col, value, count, rank in ranked:
        ranks.setdefault(col, []).append(rank)
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values())


def test_row_number_by_with_null_keys(spark):
    from frostline.operators.ranking import row_number_by

    rows = [(None if i % 5 == 0 else i % 2, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = sorted(map(tuple, row_number_by(df, ["k"], [F.col("v").desc()], partitions=6).collect()), key=str)
    expect = {}
    for k, v in rows:
        expect.setdefault(k, []).append(v)
    want = sorted(((k, v, i + 1) for k, vs in expect.items() for i, v in enumerate(sorted(vs, reverse=True))), key=str)
    assert got == want


def test_exact_quantiles_with_heavy_ties(spark):
    rng = random.Random(11)
    rows = [("tied", 40.0 if i % 2 else rng.choice([20.0, 45.0, 12.5])) for i in range(2000)]
    rows += [("flat", 7.0)] * 900 + [("mixed", float(rng.randint(0, 5))) for _ in range(700)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    levels = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    data = {}
    for k, v in rows:
        data.setdefault(k, []).append(v)
    for fn in (quantiles.exact_quantiles, quantiles.exact_quantiles_by_sorting):
        got = {(r.k, r.q): r.value for r in fn(df, ["k"], "v", levels).collect()}
        for k, vals in data.items():
            for q in levels:
                assert got[(k, q)] == pytest.approx(_np_quantile(vals, q)), (fn.__name__, k, q)
