"""Hand-worked results of the reports on people and on how payments change (made-up rows)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cohortlens.plans import jobs
from tests.edge_rows import LOADED, d, raw_rows, ts, write_raw


def rows(df):
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()}


def month(m: int) -> datetime:
    return datetime(2018, m, 1)


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")))


def test_bridge(spark, scratch_dir):
    changed = raw_rows()
    changed["raw_orders"].append(("o8", "c3", "created", ts("2018-05-10 10:00:00"), None, None, None, None, LOADED))
    changed["raw_order_payments"].append(("o8", 1, "boleto", 1, d("200.00"), LOADED))
    got = rows(jobs.revenue_bridge_monthly(spark, write_raw(spark, scratch_dir, changed)))
    assert got == {  # month; new, retained, returned, lost people; opening to closing payments; retention
        (month(1), 2, 0, 0, 0, 0, 180, 0, 0, 0, 0, 180, None), (month(2), 0, 0, 0, 2, 180, 0, 0, 0, 0, 180, 0, 0),
        (month(4), 2, 0, 0, 0, 0, 258, 0, 0, 0, 0, 258, None),
        (month(5), 0, 1, 0, 1, 258, 0, 0, 0, 25, 33, 200, 200 / 258),
        (month(6), 0, 0, 1, 1, 200, 0, 23, 0, 0, 200, 23, 0)}


def test_completeness(spark, scratch_dir):
    changed = raw_rows()
    o1_second = changed["raw_order_payments"][1]
    changed["raw_order_payments"][1] = (*o1_second[:-1], ts("2018-08-02 00:00:00"))
    changed["raw_order_payments"].append((*o1_second[:-1], ts("2018-09-02 00:00:00")))  # landed again
    got = {r for r in rows(jobs.revenue_completeness(spark, write_raw(spark, scratch_dir, changed))) if r[0] == month(1)}
    assert got == {(month(1), month(7), 115, 115, 115 / 180), (month(1), month(8), 65, 180, 1)}


def test_profiles(spark, edge_dir):
    assert rows(jobs.customer_profiles(spark, edge_dir)) == {
        ("A", month(1), False, "SP", "toys", "credit_card", 1, 5, 0),
        ("B", month(4), True, "RJ", "toys", "credit_card", 0, None, 1),
        ("C", month(4), False, "RJ", "unknown", "debit_card", 0, None, 0),
        ("D", month(1), True, "PE", "unknown", "voucher", 0, None, 0)}


def test_states(spark, edge_dir):
    assert rows(jobs.customer_lifetime_by_state(spark, edge_dir)) == {
        ("SP", 1, 2, 187, 187, 0, 0), ("RJ", 2, 2, 253, 126.5, 1, 0.5), ("PE", 1, 2, 44, 44, 1, 1)}


def test_installments(spark, edge_dir):
    assert rows(jobs.payment_installment_mix(spark, edge_dir)) == {
        (month(1), 3, 1, 1, 100, 1), (month(4), 10, 1, 1, 225, 225 / 258), (month(4), 1, 1, 1, 33, 33 / 258)}
