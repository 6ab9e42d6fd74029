"""Write clean core tables and the quarantine of rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import CLEAN_KEYS, CORE_TABLES, REASONS, judge, latest_per_key, parents_of
from cohortlens.plans.orphans import stored_orphans
from cohortlens.sources.publish import layer_root, new_build_id, publish_tables, read_published

CLEAN_LAYER, QUARANTINE_LAYER = "clean", "quarantine"
REPORT_SCHEMA = "table_name string, row_count bigint, clean_rows bigint, superseded_rows bigint, rejected_rows bigint"


def clean_core_tables(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish each core table under ``root`` as ``clean/<table>`` (raw columns,
    one row per natural key) and ``quarantine/<table>`` (whole rejected rows and
    every rule they break).  Returns the row counts per table.

    Each parent is written before its children are judged, so they are held
    against its stored clean keys."""
    build_id = new_build_id()
    counts = []
    for table in CORE_TABLES:
        orphans = {}
        for column, parent, field in parents_of(table):
            parents = read_published(spark, root, parent, CLEAN_LAYER)
            path = f"{layer_root(root, QUARANTINE_LAYER)}/_keys/{table}-{column}-{build_id}"
            orphans[column] = stored_orphans(raw[table], column, parents, field, path)
        judged = judge(raw[table], table, orphans)
        accepted = judged.where(F.size(REASONS) == 0).drop(REASONS)
        rejected = judged.where(F.size(REASONS) > 0)
        clean = publish_tables({table: latest_per_key(accepted, CLEAN_KEYS[table])}, root, CLEAN_LAYER, build_id)
        quarantine = publish_tables({table: rejected}, root, QUARANTINE_LAYER, build_id)
        n, kept, out = raw[table].count(), clean[table][1], quarantine[table][1]
        counts.append((table, n, kept, n - kept - out, out))
    return spark.createDataFrame(counts, REPORT_SCHEMA)
