from __future__ import annotations

import os
from datetime import datetime

import pytest

from cohortlens.sources.csv_ingest import load_raw_files
from cohortlens.sources.raw import scan_source
from cohortlens.sources.schemas import RAW_SCHEMAS, REQUIRED_TABLES

# Made-up export rows for the tests.
FILES = {
    "raw_customers": 'customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
                     'c1,A,01001," São Paulo ",sp\nc2,B,02002,"",\nc2,B,02002,"",\n',
    "raw_orders": 'order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,'
                  'order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date,loaded_at\n'
                  'o1,c1," Delivered ",2018-01-31 23:59:00,,,,2018-02-10 00:00:00,2018-02-01 00:00:00\n',
    "raw_order_items": 'order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value,loaded_at\n'
                       'o1,1,p1,s1,2018-02-03 00:00:00,100.00,,2018-02-01 00:00:00\n',
    "raw_order_payments": 'order_id,payment_sequential,payment_type,payment_installments,payment_value,loaded_at\n'
                          'o1,1," ",3,100.10,2018-02-01 00:00:00\n',
    "raw_order_reviews": 'review_id,order_id,review_score,review_comment_title,review_comment_message,'
                         'review_creation_date,review_answer_timestamp,loaded_at\n'
                         'r1,o1,5,"Ótimo","Chegou ""cedo""\nrecomendo",2018-02-06 00:00:00,,2018-02-07 00:00:00\n',
    "raw_products": 'product_id,product_category_name,product_name_lenght,product_description_lenght,'
                    'product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm\n'
                    'p1,brinquedos,40,300,2,500,20,10,15\n',
    "raw_sellers": 'seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,campinas,SP\n',
    "raw_category_translation": 'C1,C2\nproduct_category_name,product_category_name_english\nbrinquedos,toys\n',
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for t, text in files.items():
        with open(os.path.join(folder, f"{t}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_load_keeps_text_and_skips_absent_optional(spark, scratch_dir):
    csv_dir = write_files(os.path.join(scratch_dir, "csv"), FILES)
    out = os.path.join(scratch_dir, "raw")
    got = {r.table_name: (r.row_count, r.column_count) for r in load_raw_files(spark, csv_dir, out).collect()}
    assert "raw_geolocation" not in got
    assert got["raw_customers"] == (3, 5)
    assert got["raw_category_translation"] == (2, 2)
    assert set(REQUIRED_TABLES) <= set(got)
    cust = scan_source(spark, out, "raw_customers").collect()
    assert cust[0].customer_zip_code_prefix == "01001" and cust[0].customer_city == " São Paulo "
    assert cust[1].customer_city == "" and cust[1].customer_state is None
    order = scan_source(spark, out, "raw_orders").first()
    assert order.order_status == " Delivered " and order.order_approved_at is None
    assert order.order_purchase_timestamp == datetime(2018, 1, 31, 23, 59)
    review = scan_source(spark, out, "raw_order_reviews").first()
    assert review.review_comment_message == 'Chegou "cedo"\nrecomendo'
    assert scan_source(spark, out, "raw_order_payments").first().payment_type == " "
    assert scan_source(spark, out, "raw_order_items").first().freight_value is None
    # A rerun replaces the earlier load instead of appending to it.
    load_raw_files(spark, csv_dir, out)
    assert scan_source(spark, out, "raw_customers").count() == 3


def test_bad_header_fails_before_anything_is_written(spark, scratch_dir):
    files = dict(FILES)
    files["raw_sellers"] = "seller_id,zip,seller_city,seller_state\ns1,01001,campinas,SP\n"
    csv_dir = write_files(os.path.join(scratch_dir, "csv"), files)
    out = os.path.join(scratch_dir, "raw")
    with pytest.raises(ValueError):
        load_raw_files(spark, csv_dir, out)
    assert not os.path.exists(out)


def test_malformed_value_fails(spark, scratch_dir):
    files = dict(FILES)
    files["raw_order_items"] = FILES["raw_order_items"].replace("100.00", "1OO.00")
    csv_dir = write_files(os.path.join(scratch_dir, "csv"), files)
    with pytest.raises(Exception):
        load_raw_files(spark, csv_dir, os.path.join(scratch_dir, "raw"))


def test_missing_required_file_fails(spark, scratch_dir):
    files = {t: v for t, v in FILES.items() if t != "raw_products"}
    csv_dir = write_files(os.path.join(scratch_dir, "csv"), files)
    with pytest.raises(FileNotFoundError):
        load_raw_files(spark, csv_dir, os.path.join(scratch_dir, "raw"))
    assert len(RAW_SCHEMAS) == 9


def test_a_bad_file_leaves_the_previous_load_unchanged(spark, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    load_raw_files(spark, write_files(os.path.join(scratch_dir, "good"), FILES), out).collect()
    before = {t: sorted(map(str, scan_source(spark, out, t).collect())) for t in FILES}
    # A deliberately malformed price, after changed customers.
    bad = FILES | {"raw_customers": FILES["raw_customers"] + "c3,C,03003,x,SP\n",
                   "raw_order_items": FILES["raw_order_items"].replace("100.00", "1oo")}
    with pytest.raises(Exception):
        load_raw_files(spark, write_files(os.path.join(scratch_dir, "bad"), bad), out).collect()
    assert {t: sorted(map(str, scan_source(spark, out, t).collect())) for t in FILES} == before
