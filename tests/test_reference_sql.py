from __future__ import annotations

import os

import pytest

from cohortlens.plans import jobs
from cohortlens.plans.reference_sql import REFERENCE_SQL
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, table_dir)
    assert_same_rows(df, REFERENCE_SQL[name], table_dir)
