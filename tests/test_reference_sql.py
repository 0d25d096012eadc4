"""Every job with a reference DuckDB statement returns the same rows, on the
regular data and on the folder of odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from meterline import jobs
from meterline.reference import reference_sql
from tests.reference_compare import duck, rows_of, sql_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, root)
    got = rows_of(df)
    want = sql_rows(duck(root), STATEMENTS[name], df.columns)
    assert len(got) == len(want)
    assert got == want
