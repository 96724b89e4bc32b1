"""Every job that has reference SQL returns the same bag of rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from vintagestar import jobs
from vintagestar.oracles import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    columns = [c for c in result.columns if c != "run_date"]
    con = duck(folder)
    assert_same_bag(spark_rows(result, columns), duck_rows(con, SQL[name], columns), name)
