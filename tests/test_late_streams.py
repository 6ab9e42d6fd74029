"""Streams that take in their files one at a time, partners and late rows apart."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.alerts import stream_churn_alerts
from cohortlens.streaming.revenue import stream_monthly_revenue

START = datetime(2021, 1, 10, 12)


def land(spark, path, table, rows):
    fields = RAW_SCHEMAS[table].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[table]).coalesce(1).write.mode(
        "append").parquet(path)


def order(order_id, days, customer="c1"):
    return {"order_id": order_id, "customer_id": customer, "order_purchase_timestamp": START + timedelta(days=days),
            "loaded_at": START + timedelta(days=days), "order_estimated_delivery_date": START}


def payment(order_id, sequential, value):
    return {"order_id": order_id, "payment_sequential": sequential, "payment_value": Decimal(value), "loaded_at": START}


def test_payments_and_orders_wait_for_each_other(spark, scratch_dir):
    orders, payments, out = (f"{scratch_dir}/{x}" for x in ("orders", "payments", "out"))
    land(spark, orders, "raw_orders", [order("a", 0), order("b", 0)])
    land(spark, payments, "raw_order_payments", [payment("a", 1, "5.00"), payment("z", 1, "7.00")])
    assert [tuple(r)[1:] for r in stream_monthly_revenue(spark, orders, payments, out).collect()] == [(1, Decimal("5.00"))]
    # The order of z, the payment of b, and rows that landed before.
    land(spark, orders, "raw_orders", [order("z", 30), order("a", 0)])
    land(spark, payments, "raw_order_payments", [payment("b", 1, "1.50"), payment("a", 1, "5.00")])
    for _ in range(2):
        got = stream_monthly_revenue(spark, orders, payments, out).orderBy("order_month").collect()
        assert [tuple(r) for r in got] == [(datetime(2021, 1, 1), 2, Decimal("6.50")), (datetime(2021, 2, 1), 1, Decimal("7.00"))]
    assert not spark.sparkContext._jvm.java.io.File(f"{out}/_checkpoint/state").exists()  # no stored state per order


def test_late_purchase_retracts_an_alert(spark, scratch_dir):
    orders, out = f"{scratch_dir}/orders", f"{scratch_dir}/out"
    people = spark.createDataFrame([("c1", "p"), ("c2", "q")], "customer_id string, customer_unique_id string")
    for name in RAW_SCHEMAS["raw_customers"].fieldNames()[2:]:
        people = people.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")

    def alerts():
        return {(r.customer_unique_id, (r.last_order_at - START).days, r.returned_at and (r.returned_at - START).days)
                for r in stream_churn_alerts(spark, orders, people, out).collect()}

    land(spark, orders, "raw_orders", [order("1", 0), order("2", 100), order("3", 0, "c2"), order("4", 120, "nobody")])
    assert alerts() == {("p", 0, 100), ("q", 0, None)}
    land(spark, orders, "raw_orders", [order("5", 50), order("6", 189, "nobody")])
    assert alerts() == {("q", 0, None)}
    land(spark, orders, "raw_orders", [order("7", 190, "nobody")])
    assert alerts() == alerts() == {("q", 0, None), ("p", 100, None)}
    assert not spark.sparkContext._jvm.java.io.File(f"{out}/_checkpoint/state").exists()  # no stored state per person
