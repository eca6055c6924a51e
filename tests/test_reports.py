"""Dwell times and the regression reports, on small made-up inputs and the small tables."""

import os

import pytest

from fleetzones.operators.occupancy import dwell_minutes
from fleetzones.operators.regression import error_metrics
from fleetzones.plans import model_queries as mq
from fleetzones.sources.feeds import pings_union
from tests.builders import feed, ping, zones
from tests.conftest import data_root


def test_dwell_minutes(spark):
    corners = [("1", "001", "made up", 120.1, 30.1, "区域"), ("2", "001", "made up", 120.2, 30.2, "区域")]
    rows = [ping(f"a{i}", "A", i, 120.15, 30.15) for i in range(11)]
    rows += [ping(f"b{i}", "B", i, 120.15, 30.15) for i in range(10)]
    rows += [ping(f"n{i}", None, i, 120.15, 30.15) for i in range(20)]
    got = dwell_minutes(pings_union(feed(spark, rows), feed(spark, [])), zones(spark, corners)).collect()
    assert [(r.bh, r.carno, r.dwell_minutes, r.stayed) for r in got] == [("001", "A", 10.0, True)]


def test_report_states_parameters_and_weights(spark):
    d = os.path.join(data_root(), "sf0.001")
    (r,) = mq.elastic_net_report(spark, d).collect()
    values = [x.value for x in mq.elastic_net_coefficients(spark, d).orderBy("position").collect()]
    assert (r.reg_param, r.elastic_net_param, r.label) == (0.3, 0.8, "Murder")
    assert [r.intercept, *r.coefficients] == pytest.approx(values)


def test_error_metrics(spark):
    (r,) = error_metrics(spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "prediction double, label double")).collect()
    assert (r.n, r.mse, r.mae, r.r2, r.explained_variance) == (2, 1.0, 1.0, None, 1.0)
