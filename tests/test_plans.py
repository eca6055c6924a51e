"""Physical plan properties of the occupancy query."""

import os
import re

from fleetzones.plans import occupancy_queries as oq
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_occupancy_plan_pushes_window_and_prunes_columns(spark):
    p = _plan(oq.zone_occupancy(spark, os.path.join(data_root(), "sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*taxigps\.parquet[^\n]*PushedFilters: \[([^\]]*)\]", p)
    assert len(scans) == 2
    for cols, pushed in scans:
        assert sorted(c.split("#")[0] for c in cols.split(",")) == ["carno", "pos_lat", "pos_lon", "pos_time"]
        assert "GreaterThanOrEqual(pos_time" in pushed and "LessThanOrEqual(pos_tim" in pushed


def test_occupancy_plan_has_no_nested_loop_or_python(spark):
    p = _plan(oq.occupancy_by_window(spark, os.path.join(data_root(), "sf0.001")))
    # the only nested loop allowed is the unconditioned windows x zones grid of the output
    for line in re.findall(r"BroadcastNestedLoopJoin[^\n]*", p):
        assert re.fullmatch(r"BroadcastNestedLoopJoin Build\w+, Cross\s*", line), line
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
