from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.history import address_entries, address_periods, latest_versions
from cohortlens.operators.staging import stage_customers, stage_orders
from cohortlens.plans import incremental
from cohortlens.sources.raw import scan_source
from tests.oracle import assert_same_rows, normalise

LATEST_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM raw_orders) t
WHERE rn = 1
"""

PERIODS_SQL = """
WITH entries AS (
    SELECT DISTINCT c.customer_unique_id, o.order_purchase_timestamp AS entry_at, c.customer_zip_code_prefix AS zip
    FROM raw_orders o JOIN raw_customers c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
ordered AS (
    SELECT *, lag(zip) OVER w AS prev_zip, row_number() OVER w AS rn
    FROM entries WINDOW w AS (PARTITION BY customer_unique_id ORDER BY entry_at, zip ASC NULLS LAST)
),
starts AS (
    SELECT customer_unique_id, zip, entry_at FROM ordered WHERE rn = 1 OR prev_zip IS DISTINCT FROM zip
)
SELECT customer_unique_id, zip AS zip_code_prefix, entry_at AS valid_from,
       lead(entry_at) OVER (PARTITION BY customer_unique_id ORDER BY entry_at, zip ASC NULLS LAST) AS valid_to
FROM starts
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_latest_landing(spark, data_root, scratch_dir, folder):
    raw_dir = os.path.join(data_root, folder)
    got = incremental.upsert_order_snapshots(spark, raw_dir, scratch_dir, period="quarter", buckets=8)
    assert_same_rows(got, LATEST_SQL, raw_dir)
    # A rerun finds nothing new; merging a batch again changes nothing.
    before = normalise(tuple(r) for r in got.collect())
    again = incremental.upsert_order_snapshots(spark, raw_dir, scratch_dir, period="quarter", buckets=8)
    assert normalise(tuple(r) for r in again.collect()) == before
    tables = incremental.MergedTables(spark, scratch_dir, 8)
    assert len(glob.glob(f"{scratch_dir}/current_orders/*")) == tables._batches().select("batch_id").distinct().count()
    some = scan_source(spark, raw_dir, "raw_orders").limit(500)
    tables.record("z", None, tables.merge("current_orders", "z", some, "order_id", latest_versions))
    assert normalise(tuple(r) for r in tables.read("current_orders").collect()) == before


@pytest.mark.parametrize("job,sql", [("upsert_order_snapshots", LATEST_SQL), ("customer_address_history", PERIODS_SQL)])
def test_stopped_merge_resumes(spark, data_root, scratch_dir, monkeypatch, job, sql):
    """A run ends after writing its second batch, before recording it."""
    raw_dir, merge, record = f"{data_root}/odd", getattr(incremental, job), incremental.MergedTables.record
    recorded = []

    def stop_at_second(self, batch_id, *rest):
        if len(recorded) == 1:
            raise RuntimeError("stopped")
        recorded.append(batch_id)
        record(self, batch_id, *rest)

    with monkeypatch.context() as m:
        m.setattr(incremental.MergedTables, "record", stop_at_second)
        with pytest.raises(RuntimeError):
            merge(spark, raw_dir, scratch_dir, "year", 4)
    tables, name = incremental.MergedTables(spark, scratch_dir, 4), {"upsert_order_snapshots": "current_orders"}.get(
        job, "address_periods")
    assert 0 < tables.read(name).count()  # the first batch stands
    assert_same_rows(merge(spark, raw_dir, scratch_dir, "year", 4), sql, raw_dir)
    assert tables._batches().where(F.col("batch_id") == recorded[0]).count() > 0  # and wasn't merged again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_address_history_matches_brute_force(spark, data_root, scratch_dir, folder):
    raw_dir = os.path.join(data_root, folder)
    got = incremental.customer_address_history(spark, raw_dir, scratch_dir, period="quarter", buckets=8)
    assert_same_rows(got, PERIODS_SQL, raw_dir)
    one_shot = address_periods(address_entries(stage_orders(scan_source(spark, raw_dir, "raw_orders")),
                                               stage_customers(scan_source(spark, raw_dir, "raw_customers"))))
    assert normalise(tuple(r) for r in one_shot.collect()) == normalise(tuple(r) for r in got.collect())


def test_late_entry_splits_a_period(spark):
    t = datetime.fromisoformat
    # Made-up entries of one person: A in January and March, then a late B in February.
    rows = [("p", t("2021-01-05 10:00:00"), "A"), ("p", t("2021-03-05 10:00:00"), "A")]
    schema = "customer_unique_id string, entry_at timestamp_ntz, zip_code_prefix string"
    before = address_periods(spark.createDataFrame(rows, schema)).collect()
    assert [(r.zip_code_prefix, r.valid_from, r.valid_to) for r in before] == [("A", t("2021-01-05 10:00:00"), None)]
    late = rows + [("p", t("2021-02-05 10:00:00"), "B"), ("p", t("2021-02-05 10:00:00"), None)]
    after = sorted((r.valid_from, r.zip_code_prefix is None, r.zip_code_prefix, r.valid_to)
                   for r in address_periods(spark.createDataFrame(late, schema)).collect())
    assert after == [
        (t("2021-01-05 10:00:00"), False, "A", t("2021-02-05 10:00:00")),
        (t("2021-02-05 10:00:00"), False, "B", t("2021-02-05 10:00:00")),
        (t("2021-02-05 10:00:00"), True, None, t("2021-03-05 10:00:00")),
        (t("2021-03-05 10:00:00"), False, "A", None),
    ]
