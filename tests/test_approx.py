from __future__ import annotations

import math
import os

import pytest

from cohortlens.plans import jobs
from cohortlens.plans.reference_sql import ANALYTICS
from tests.oracle import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(sorted_vals, value, q, n):
    """value sits at an ascending rank within max(1, 1% of n) of ceil(q n)."""
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_monthly_buyers_within_five_percent(spark, table_dir):
    _, exact = duckdb_rows(ANALYTICS + """
        SELECT CAST(date_trunc('month', order_purchased_at) AS TIMESTAMP), count(DISTINCT customer_unique_id)
        FROM int_orders WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL GROUP BY 1""",
                           table_dir)
    exact = dict(exact)
    got = {r.order_month: r.buyers_estimate for r in jobs.approx_monthly_buyers(spark, table_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_order_value_quantile_ranks(spark, table_dir):
    _, rows = duckdb_rows(ANALYTICS + "SELECT order_month, order_gmv FROM orders_money", table_dir)
    by_month: dict = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = jobs.approx_order_value_quantiles(spark, table_dir).collect()
    assert {r.order_month for r in got} == set(by_month)
    for r in got:
        vals = sorted(by_month[r.order_month])
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, len(vals)), (r.order_month, q, v)


def test_delivery_days_quantile_ranks(spark, table_dir):
    _, rows = duckdb_rows(ANALYTICS + """
        SELECT s.customer_state, CAST(d.order_delivered_customer_ts AS DATE) - CAST(d.order_purchase_ts AS DATE)
        FROM (SELECT DISTINCT order_id, customer_id, order_purchase_ts, order_delivered_customer_ts, order_estimated_delivery_ts
              FROM stg_orders WHERE order_purchase_ts IS NOT NULL AND order_delivered_customer_ts IS NOT NULL) d
        LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM stg_customers) s ON s.customer_id = d.customer_id""",
                          table_dir)
    by_state: dict = {}
    for st, v in rows:
        by_state.setdefault(st, []).append(v)
    got = jobs.approx_delivery_days_quantiles(spark, table_dir).collect()
    assert {r.customer_state for r in got} == set(by_state)
    for r in got:
        vals = sorted(by_state[r.customer_state])
        assert r.delivered_orders == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5, len(vals)) and _rank_ok(vals, r.p90_days, 0.9, len(vals))


def test_top_products_bounds(spark, table_dir):
    _, rows = duckdb_rows("SELECT product_id, count(*) FROM raw_order_items GROUP BY 1", table_dir)
    true = dict(rows)
    n = sum(true.values())
    got = {r.product_id: r.estimated_lines for r in jobs.approx_top_products(spark, table_dir).collect()}
    assert len(got) <= 100
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    for p, c in true.items():
        if c > 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.001 * n
        assert true[p] >= hundredth - 0.002 * n
