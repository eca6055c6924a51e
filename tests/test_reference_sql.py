"""Every query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from fleetzones.plans import fleet_queries as fq
from fleetzones.plans import model_queries as mq
from fleetzones.plans import occupancy_queries as oq
from fleetzones.plans.reference_sql import ALL
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import data_root

QUERIES = {}
for module in (oq, fq, mq,):
    for name in ALL:
        f = getattr(module, name, None)
        if f is not None and getattr(f, "__module__", "") == module.__name__:
            QUERIES.setdefault(name, f)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    assert name in QUERIES, f"no query function for {name}"
    got = rows_of_spark(QUERIES[name](spark, path))
    want = rows_of_duck(con, ALL[name])
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
