from __future__ import annotations

import os

import pytest

from cohortlens.sources.raw import RawTables, scan_source
from cohortlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def test_scan_applies_declared_schema(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    for t in RAW_TABLES:
        assert scan_source(spark, location, t).schema == RAW_SCHEMAS[t]
    raw = RawTables.from_location(spark, location)
    assert raw["raw_orders"].count() > 0


def test_unknown_table_is_refused(spark, data_root):
    with pytest.raises(KeyError):
        scan_source(spark, os.path.join(data_root, "sf0.001"), "raw_refunds")


def test_drifted_column_type_fails_at_read(spark, scratch_dir):
    # Made-up rows whose price column arrives as text instead of money.
    df = spark.createDataFrame([("o1", 1, "p", "s", None, "10.00", "1.00", None)],
                               "order_id string, order_item_id long, product_id string, seller_id string, "
                               "shipping_limit_date timestamp_ntz, price string, freight_value string, "
                               "loaded_at timestamp_ntz")
    df.write.parquet(os.path.join(scratch_dir, "raw_order_items.parquet"))
    with pytest.raises(Exception):
        scan_source(spark, scratch_dir, "raw_order_items").collect()
