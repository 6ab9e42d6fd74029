"""Keys without a parent, as a small stored list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.operators.checks import check_relationship


def stored_orphans(child: DataFrame, column: str, parents: DataFrame, field: str, path: str) -> DataFrame:
    """Distinct values of ``column`` (as ``key_value``) that ``parents.field`` lacks, written to ``path``.

    Wide child rows are then joined to these few keys instead of all parents.
    As the list is stored, the planner knows its size: it broadcasts a short
    one, which leaves the child rows in place, and shuffles for a long one."""
    check_relationship(child, column, parents, field).select("key_value").write.parquet(path)
    return child.sparkSession.read.parquet(path)
