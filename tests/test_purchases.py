from __future__ import annotations

import os
from datetime import datetime

import pytest
from cohortlens.plans import jobs


def _purchases(spark):
    # Made-up orders: one buyer with three, one with two at the same instant, one with a single order.
    rows = [("1", "a", "2021-01-31 23:00:00"), ("2", "a", "2021-06-01 00:00:00"), ("3", "a", "2021-02-01 01:00:00"),
            ("4", "b", "2021-01-05 10:00:00"), ("5", "b", "2021-01-05 10:00:00"), ("6", "c", "2021-02-05 10:00:00")]
    return spark.createDataFrame([(o, p, datetime.fromisoformat(t)) for o, p, t in rows],
                                 "order_id string, customer_unique_id string, order_purchased_at timestamp_ntz")


@pytest.mark.parametrize("job", [jobs.repeat_purchase_rate, jobs.time_to_second_order])
def test_reads_orders_and_customers_alone(spark, data_root, job):
    files = job(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert {os.path.basename(f) for f in files} == {"raw_orders.parquet", "raw_customers.parquet"}
