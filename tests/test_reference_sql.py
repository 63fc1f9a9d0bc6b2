"""Each packaged job equals its reference SQL over the smallest landing-table folder."""

import os

import pytest

from compare import duckdb_views, diff, rows_of_spark, rows_of_sql, same_rows
from envcube.plans import jobs
from envcube.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(base):
    return duckdb_views(base)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, base, con, name):
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_sql(con, REFERENCE_SQL[name])
    assert same_rows(got, want), diff(got, want)
