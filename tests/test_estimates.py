"""Forecasts, fare estimates and penalty search against direct fits of the same rows."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from fleetzones.operators import elastic_net, forecast
from fleetzones.plans import fleet_queries as fq
from fleetzones.plans import model_queries as mq
from tests.conftest import data_root


def objective(x, y, model, reg, alpha):
    sx, sy = x.std(axis=0), y.std()
    w = np.asarray(model[1:])
    return (((y - model[0] - x @ w) ** 2).mean() / 2 + reg * alpha * (sx * abs(w)).sum()
            + reg * (1 - alpha) / (2 * sy) * (sx ** 2 * w ** 2).sum())


def sums_of(x, y):
    z = np.column_stack([np.ones(len(y)), x, y])
    return z.T @ z


@pytest.mark.parametrize("alpha", [0.0, 0.5, 1.0])
def test_no_near_model_is_better(alpha):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4)) * [1, 50, 0.1, 3] + [0, 900, 5, 1]
    x[:, 3] = 7  # constant
    y = x @ [2, 0.01, 0, 5] + rng.normal(size=60)
    model = elastic_net.fit(sums_of(x, y), 0.3, alpha)
    assert model[4] == 0
    least = objective(x, y, model, 0.3, alpha)
    for _ in range(300):
        step = rng.normal(size=5) * [1, 1, 0.02, 10, 0] * 10.0 ** rng.integers(-4, 0)
        step[0] -= step[1:] @ x.mean(axis=0)
        assert objective(x, y, model + step, 0.3, alpha) >= least - 1e-12


def test_constant_label_is_its_own_prediction():
    model = elastic_net.fit(sums_of(np.arange(6.0).reshape(3, 2), np.full(3, 4.0)), 0.3, 0.8)
    assert model.tolist() == [4.0, 0.0, 0.0]


def test_tuning_judges_each_fold_by_the_others(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    path = str(tmp_path / "model")
    got = mq.elastic_net_tuning(spark, d, path).collect()
    rows = [(r.line_id % 3, r.features, r.label) for r in mq.feature_assembly(spark, d).where("file = 'train'").collect()]
    fold, x, y = (np.array(c, float) for c in zip(*rows))
    assert len(got) == 9 and sum(r.best for r in got) == 1
    for r in got:
        errors = []
        for k in set(fold):
            b, *w = elastic_net.fit(sums_of(x[fold != k], y[fold != k]), r.reg_param, r.elastic_net_param)
            errors.append(np.sqrt(((y - b - x @ w)[fold == k] ** 2).mean()))
        assert r.mean_rmse == pytest.approx(np.mean(errors), rel=1e-6)
    best = min(got, key=lambda r: r.mean_rmse)
    assert best.best
    saved = LinearRegressionModel.load(path)
    assert (saved.getRegParam(), saved.getElasticNetParam()) == (best.reg_param, best.elastic_net_param)


def test_forecast_learns_from_windows_before(spark):
    start = datetime(2024, 1, 1)
    rng = np.random.default_rng(5)
    counts = {z: rng.integers(0, 30, 60).tolist() for z in ("1", "2")}
    rows = [(start + timedelta(minutes=30 * i), z, n) for z, c in counts.items() for i, n in enumerate(c)]
    summary = spark.createDataFrame(rows, "window_start timestamp, bh string, aggregated_quantity int")
    as_of = start + timedelta(minutes=30 * 60)
    got = {r.bh: r for r in forecast.occupancy_forecast(summary, as_of).collect()}
    x = np.array([[c[i - 1], c[i - 2], c[i - 48]] for c in counts.values() for i in range(48, 60)], float)
    y = np.array([c[i] for c in counts.values() for i in range(48, 60)], float)
    b, *w = elastic_net.fit(sums_of(x, y), 0.00003, 0.0001)
    for z, c in counts.items():
        assert got[z].last_quantity == c[-1]
        assert got[z].forecast == pytest.approx(b + np.dot(w, [c[59], c[58], c[12]]), abs=1e-6)
        assert got[z].window_end - got[z].window_start == timedelta(minutes=30)
    assert forecast.occupancy_forecast(summary.limit(0), as_of).count() == 0


def test_fare_estimates_come_from_the_best_model(spark):
    d = f"{data_root()}/sf0.01"
    trips = fq.trip_records(spark, d).collect()
    got = {r[:7]: r.estimate for r in fq.fare_estimates(spark, d).collect()}
    assert len(got) == len(trips)

    def kinds(t):
        cells = [(p, np.floor(lon / 0.01), np.floor(lat / 0.01)) for p, lon, lat in (
            ("from", t.pickup_lon, t.pickup_lat), ("to", t.dropoff_lon, t.dropoff_lat))]
        return [("hour", t.pickup_time.hour), *cells]

    known = [t for t in trips if t.fare is not None]
    place = defaultdict(lambda: len(place) + 1)
    for t in known:
        for k in kinds(t):
            place[k]

    def features(t):
        x = np.zeros(len(place) + 1)
        x[0] = t.distance_m / 1000
        x[[place[k] for k in kinds(t) if k in place]] = 1
        return x

    b, *w = elastic_net.fit(sums_of(np.array([features(t) for t in known]), np.array([t.fare for t in known])), 0.3, 0.8, 1e-7)
    for t in trips:
        assert got[t[:7]] == pytest.approx(b + features(t) @ w, rel=0.01)


def test_fares_that_say_nothing(spark):
    schema = ("carno string, pickup_time timestamp, dropoff_time timestamp, pickup_lat double, pickup_lon double, "
              "dropoff_lat double, dropoff_lon double, distance_m double, fare double")
    at = datetime(2024, 1, 1)
    rows = [("a", at, at, 30.0, 120.0, 30.1, 120.1, float(m), fare) for m, fare in ((900, 8.0), (4000, 8.0), (70, None))]
    same = forecast.fare_estimates(spark.createDataFrame(rows, schema)).collect()
    assert [r.estimate for r in same] == pytest.approx([8.0] * 3)
    none = forecast.fare_estimates(spark.createDataFrame(rows[2:], schema)).collect()
    assert [r.estimate for r in none] == [None]
