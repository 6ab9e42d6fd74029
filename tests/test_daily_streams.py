"""The daily streams give one result however landed files fall into batches."""

from __future__ import annotations

from datetime import date, datetime

from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.daily import daily_orders_stream, stream_daily_orders, stream_review_scores
from cohortlens.streaming.common import run_to_end


def land(spark, table, folder, rows):
    """Write each row as a landed file of its own, other columns null."""
    names = RAW_SCHEMAS[table].fieldNames()
    for i, row in enumerate(rows):
        spark.createDataFrame([tuple(row.get(n) for n in names)], RAW_SCHEMAS[table]).coalesce(1).write.parquet(
            f"{folder}/{i:03d}")


def order(order_id, bought, landed):
    return {"order_id": order_id, "customer_id": "c", "order_purchase_timestamp": bought, "loaded_at": landed}


def test_an_order_dated_ahead_closes_no_other_day(spark, scratch_dir):
    # Invented orders; "ahead" is dated five months after it landed.
    land(spark, "raw_orders", f"{scratch_dir}/in", [
        order("a", datetime(2023, 1, 10, 9), datetime(2023, 1, 10, 23)),
        order("ahead", datetime(2023, 6, 10, 9), datetime(2023, 1, 11, 23)),
        order("b", datetime(2023, 1, 12, 9), datetime(2023, 1, 12, 23)),
        order("b", datetime(2023, 1, 12, 9), datetime(2023, 1, 13, 23)),
        order("ahead", datetime(2023, 6, 10, 9), datetime(2023, 2, 20, 23)),
        order("c", datetime(2023, 1, 12, 9), datetime(2023, 2, 21, 23)),
    ])
    want = [(date(2023, 1, 10), 1, 0), (date(2023, 1, 12), 1, 1), (date(2023, 6, 10), 1, 0)]
    for files in (1, 10, None):
        out = f"{scratch_dir}/out-{files}"
        got = stream_daily_orders(spark, f"{scratch_dir}/in", out, files)
        assert sorted(tuple(r) for r in got.collect()) == want
        run_to_end(daily_orders_stream(spark, f"{scratch_dir}/in", out, files))  # a restart adds nothing
        assert sorted(tuple(r) for r in got.collect()) == want
        final = spark.read.parquet(f"{out}/final_days").select("purchase_date", "orders").collect()
        assert sorted(tuple(r) for r in final) == [w[:2] for w in want[:2]]


def test_a_review_dated_ahead_hides_no_other(spark, scratch_dir):
    def review(key, created, landed, score):
        return {"review_id": key, "order_id": "o", "review_creation_date": created, "loaded_at": landed, "review_score": score}

    land(spark, "raw_order_reviews", f"{scratch_dir}/in", [
        review("a", datetime(2023, 5, 1), datetime(2023, 1, 2), 5),
        review("b", datetime(2023, 1, 3), datetime(2023, 1, 4), 1),
        review("b", datetime(2023, 1, 3), datetime(2023, 1, 5), 1),
        review("c", datetime(2023, 1, 3), datetime(2023, 1, 6), 9),
        review("d", datetime(2023, 1, 3), datetime(2023, 1, 10), 3),
    ])
    for files in (1, 10):
        got = stream_review_scores(spark, f"{scratch_dir}/in", f"{scratch_dir}/out-{files}", files).collect()
        assert sorted(tuple(r) for r in got) == [(date(2023, 1, 3), 2, 1, 1.0, 1.0), (date(2023, 5, 1), 1, 1, 5.0, 0.0)]
