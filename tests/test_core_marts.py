from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cohortlens.plans.warehouse import Warehouse
from tests.edge_rows import raw_tables


def dt(s):
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_tables(spark))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_stage_customers_keeps_blank(wh):
    rows = by_key(wh.stg_customers, "customer_id")
    assert rows["c1"]["customer_city"] == "são paulo"
    assert rows["c1"]["customer_state"] == "SP"
    assert rows["c3"]["customer_city"] == ""
    assert rows["c1"]["customer_zip_code_prefix"] == "01001"


def test_stage_sellers_blank_to_null(wh):
    rows = by_key(wh.stg_sellers, "seller_id")
    assert rows["s2"]["seller_city"] is None
    assert rows["s1"]["seller_city"] == "campinas" and rows["s1"]["seller_state"] == "SP"


def test_stage_geolocation(wh):
    rows = by_key(wh.stg_geolocation, "zip_code_prefix")
    assert set(rows) == {"01001", "02002", "03003"}
    assert (rows["01001"]["geolocation_city"], rows["01001"]["geolocation_state"]) == ("são paulo", "SP")
    assert rows["01001"]["geolocation_latitude"] == pytest.approx(-23.5)
    assert rows["01001"]["geolocation_longitude"] == pytest.approx(-47.0)
    assert rows["01001"]["geolocation_raw_row_count"] == 3
    assert (rows["02002"]["geolocation_city"], rows["02002"]["geolocation_state"]) == ("rio", "RJ")
    assert (rows["03003"]["geolocation_city"], rows["03003"]["geolocation_state"]) == ("olinda", "PE")


def test_order_facts(wh):
    lc = by_key(wh.order_lifecycle, "order_id")
    rev = by_key(wh.order_revenue, "order_id")
    expected = {
        "o1": ("A", True, 5, 1, -5, 2, "165.00", "165.00", "0.00"),
        "o2": ("A", False, None, 2, None, 1, "22.00", "23.00", "1.00"),
        "o3": ("B", True, 19, 3, 5, 1, "220.00", "225.00", "5.00"),
        "o4": ("C", False, None, 1, None, 1, "33.00", "33.00", "0.00"),
        "o5": ("D", False, None, None, None, 0, "0.00", "15.00", "15.00"),
        "o6": ("D", False, None, None, None, 1, "44.00", "0.00", "-44.00"),
        "o7": (None, False, None, None, None, 1, "10.00", "10.00", "0.00"),
    }
    for oid, (person, delivered, d_del, d_car, d_est, n, gmv, paid, diff) in expected.items():
        assert lc[oid]["customer_unique_id"] == person
        assert lc[oid]["is_delivered"] is delivered
        assert (lc[oid]["days_purchase_to_delivery"], lc[oid]["days_purchase_to_carrier"],
                lc[oid]["days_from_estimated_delivery"]) == (d_del, d_car, d_est)
        assert rev[oid]["item_count"] == n
        assert rev[oid]["order_gmv"] == Decimal(gmv)
        assert rev[oid]["payment_total"] == Decimal(paid)
        assert rev[oid]["payment_minus_gmv"] == Decimal(diff)


def test_churn(wh):
    rows = by_key(wh.customer_churn, "customer_unique_id")
    assert set(rows) == {"A", "B", "C", "D"}
    exp = {
        "A": ("2018-01-01", 2, 1, "187.00", "188.00", 136, 15, "2018-09-13 12:00:00", False),
        "B": ("2018-04-01", 1, 1, "220.00", "225.00", 1, 90, "2018-06-30 23:59:00", True),
        "C": ("2018-04-01", 1, 0, "33.00", "33.00", 1, 89, "2018-07-01 00:00:00", False),
        "D": ("2018-01-01", 2, 0, "44.00", "15.00", 11, 161, "2018-04-20 07:00:00", True),
    }
    for p, (cm, oc, dc, gmv, pay, days_active, since, churned_at, flag) in exp.items():
        r = rows[p]
        assert r["cohort_month"] == dt(cm)
        assert (r["order_count"], r["delivered_order_count"]) == (oc, dc)
        assert (r["lifetime_gmv"], r["lifetime_payments"]) == (Decimal(gmv), Decimal(pay))
        assert r["customer_active_days"] == days_active
        assert r["days_since_last_order"] == since
        assert r["churned_at"] == dt(churned_at)
        assert r["is_churned_90d"] is flag
        assert r["as_of_date"] == dt("2018-06-30 00:01:00")


def test_retention(wh):
    got = sorted((r.cohort_month, r.activity_month, r.months_since_cohort, r.cohort_customers,
                  r.active_customers, r.retention_rate) for r in wh.cohort_retention.collect())
    assert got == [
        (dt("2018-01-01"), dt("2018-01-01"), 0, 2, 2, 1.0),
        (dt("2018-01-01"), dt("2018-06-01"), 5, 2, 1, 0.5),
        (dt("2018-04-01"), dt("2018-04-01"), 0, 2, 2, 1.0),
    ]


def test_monthly_revenue_and_split(wh):
    m = [tuple(r) for r in wh.monthly_revenue.collect()]
    assert m == [
        (dt("2018-01-01"), 3, 2, Decimal("209.00"), Decimal("180.00"), Decimal("-29.00")),
        (dt("2018-04-01"), 2, 2, Decimal("253.00"), Decimal("258.00"), Decimal("5.00")),
        (dt("2018-06-01"), 1, 1, Decimal("22.00"), Decimal("23.00"), Decimal("1.00")),
    ]
    s = [tuple(r) for r in wh.monthly_revenue_by_churn.collect()]
    assert s == [
        (dt("2018-01-01"), Decimal("180.00"), Decimal("15.00"), Decimal("165.00")),
        (dt("2018-04-01"), Decimal("258.00"), Decimal("225.00"), Decimal("33.00")),
        (dt("2018-06-01"), Decimal("23.00"), Decimal("0.00"), Decimal("23.00")),
    ]


def test_kpi_summary(wh):
    rows = wh.kpi_summary.collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r == {
        "as_of_date": dt("2018-06-30 00:01:00"),
        "first_order_month": dt("2018-01-01"),
        "last_order_month": dt("2018-06-01"),
        "total_customers": 4,
        "active_customers": 2,
        "churned_customers": 2,
        "churn_rate_90d": 0.5,
        "latest_order_month": dt("2018-06-01"),
        "latest_month_order_count": 1,
        "active_customers_in_month": 1,
        "latest_month_gmv": Decimal("22.00"),
        "latest_month_payments": Decimal("23.00"),
        "latest_month_payment_minus_gmv": Decimal("1.00"),
        "latest_month_churned_customer_payments": Decimal("0.00"),
        "latest_month_active_customer_payments": Decimal("23.00"),
    }


def test_kpi_summary_empty_input_has_no_row(spark):
    empty = {t: [] for t in ("raw_orders", "raw_customers", "raw_order_items", "raw_order_payments")}
    wh = Warehouse(raw_tables(spark, empty))
    assert wh.kpi_summary.count() == 0
    assert wh.monthly_revenue.count() == 0


def test_null_purchase_time_and_repeated_order(spark):
    from tests.edge_rows import ORDERS, LOADED, ts
    orders = [(*r[:3], *map(ts, r[3:]), LOADED) for r in ORDERS]
    # o1 lands twice, and one more order of person C has no purchase time.
    orders.append(orders[0])
    orders.append(("o8", "c4", "created", None, None, None, None, ts("2018-07-01 00:00:00"), LOADED))
    wh = Warehouse(raw_tables(spark, {"raw_orders": orders}))
    churn = {r.customer_unique_id: r for r in wh.customer_churn.collect()}
    # o1 has 2 lifecycle rows, so it pairs with 2 revenue rows each: 4 pairs.
    assert churn["A"].order_count == 5
    assert churn["A"].lifetime_gmv == Decimal("22.00") + 4 * Decimal("165.00")
    monthly = {r.order_month: r for r in wh.monthly_revenue.collect()}
    assert monthly[dt("2018-01-01")].order_count == 3
    assert None in monthly and monthly[None].order_count == 1
    assert list(monthly)[-1] is None


def test_marts_stored_together_equal_those_built_alone(wh):
    # They share one row per person and month instead of the rows of all orders.
    months = wh.month_facts.groupBy("customer_unique_id", "order_month").count()
    assert months.where("count > 1").isEmpty()
    for table, mart in wh.marts().items():
        alone = wh.mart(table)
        assert mart.dtypes == alone.dtypes
        assert sorted(map(repr, mart.collect())) == sorted(map(repr, alone.collect()))
