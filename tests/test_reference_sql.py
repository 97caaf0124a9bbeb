"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

import os

import pytest

from compare import duck, rows_match
from starlens.plans import jobs, reference_sql

NAMES = reference_sql.names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, tables).collect()
    want = duck(tables).execute(reference_sql.load(name)).fetchall()
    ok, msg = rows_match(got, want)
    assert ok, msg
