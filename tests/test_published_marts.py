"""Validation reads the marts as published, and a failed run can be told."""

from __future__ import annotations

from cohortlens.__main__ import report_status
from cohortlens.plans import build, jobs
from cohortlens.sources.publish import publish_table, read_published


def test_a_damaged_mart_fails(spark, data_root):
    raw = f"{data_root}/sf0.001/"
    jobs.build_marts(spark, raw).collect()
    root = jobs.warehouse_root(spark, raw)
    assert report_status(jobs.validate_single_row(spark, raw)) == 0
    summary = read_published(spark, root, "mart_kpi_summary", build.MART_LAYER)
    publish_table(summary.unionAll(summary), root, "mart_kpi_summary", build.MART_LAYER)
    assert report_status(jobs.validate_single_row(spark, raw)) == 1
    jobs.build_marts(spark, raw).collect()  # a new build replaces it
    assert report_status(jobs.validate_single_row(spark, raw)) == 0
