"""Marts kept current as rows land."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import refresh
from cohortlens.plans.build import MART_LAYER
from cohortlens.plans.warehouse import MART_TABLES, Warehouse
from cohortlens.sources.publish import read_published
from cohortlens.sources.raw import RawTables
from tests.edge_rows import raw_rows, raw_tables, ts
from tests.oracle import normalise


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def landed(raw: RawTables, before) -> RawTables:
    """The raw tables as they stood before a time."""
    return RawTables.from_frames(raw.spark, {"raw_customers": raw["raw_customers"]} | {
        t: raw[t].where(F.col("loaded_at") < F.lit(before)) for t in refresh.LANDED_TABLES})


def assert_marts_current(raw: RawTables, root: str) -> None:
    wh = Warehouse(raw).checkpoint_shared_facts()
    for mart in MART_TABLES:
        got, want = read_published(raw.spark, root, mart, MART_LAYER), wh.mart(mart)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
        assert rows(got) == rows(want), mart


def test_marts_equal_a_full_build_across_a_stop(spark, data_root, scratch_dir, monkeypatch):
    stored = RawTables.from_location(spark, f"{data_root}/odd")
    yearly = F.date_trunc("year", "loaded_at").cast("timestamp_ntz")  # fewer, larger batches
    raw = RawTables.from_frames(spark, {"raw_customers": stored["raw_customers"]} | {
        t: stored[t].withColumn("loaded_at", yearly) for t in refresh.LANDED_TABLES})
    published, record = [], refresh.record_published

    def stop_at_third(*args):
        if len(published) == 2:
            raise RuntimeError("stopped")
        published.append(record(*args))

    with monkeypatch.context() as m:
        m.setattr(refresh, "record_published", stop_at_third)
        with pytest.raises(RuntimeError):
            refresh.refresh_marts(raw, scratch_dir)
    assert_marts_current(landed(raw, ts("2023-01-01 00:00:00")), scratch_dir)  # the last finished batch

    log = refresh.refresh_marts(raw, scratch_dir)
    assert_marts_current(raw, scratch_dir)
    quarters = [r[0] for r in log.select("loaded_quarter").orderBy("loaded_quarter").collect()]
    assert quarters[:3] == [ts(f"{year}-01-01 00:00:00") for year in (2021, 2022, 2023)]
    last = log.where(F.col("loaded_quarter") == F.lit(quarters[-1])).drop("loaded_quarter")
    assert rows(last) == rows(read_published(spark, scratch_dir, "mart_kpi_summary", MART_LAYER))
    assert rows(refresh.refresh_marts(raw, scratch_dir)) == rows(log)  # nothing new


def test_lines_before_their_order_and_late_landings(spark, scratch_dir):
    """Made-up landings: money first, then its orders, then a repeated order and a
    late payment in the same quarter."""
    made = raw_rows()
    first, second, third = ts("2018-02-01 00:00:00"), ts("2018-07-01 00:00:00"), ts("2018-08-01 00:00:00")
    orders = [(*r[:-1], second) for r in made["raw_orders"]] + [(*made["raw_orders"][0][:-1], third)]
    items = [(*r[:-1], first) for r in made["raw_order_items"]]
    payments = [(*r[:-1], first) for r in made["raw_order_payments"][1:]] + [(*made["raw_order_payments"][0][:-1], third)]
    raw = raw_tables(spark, {"raw_orders": orders, "raw_order_items": items, "raw_order_payments": payments})
    for tables in (landed(raw, third), raw):
        log = refresh.refresh_marts(tables, scratch_dir).orderBy("loaded_quarter").collect()
        assert [(r.loaded_quarter, r.total_customers) for r in log] == [
            (ts("2018-01-01 00:00:00"), None), (ts("2018-07-01 00:00:00"), 4)]
    assert_marts_current(raw, scratch_dir)


def test_nothing_landed(spark, scratch_dir):
    raw = raw_tables(spark, {t: [] for t in refresh.LANDED_TABLES})
    assert refresh.refresh_marts(raw, scratch_dir).count() == 0


def test_changes_of_waiting_quarters_are_found_together(spark):
    """Made-up landings: orders in one quarter, their payments in the next."""
    made = raw_rows()
    first, second = ts("2018-02-01 00:00:00"), ts("2018-07-01 00:00:00")
    raw = raw_tables(spark, {"raw_orders": [(*r[:-1], first) for r in made["raw_orders"]],
                             "raw_order_items": [(*r[:-1], first) for r in made["raw_order_items"]],
                             "raw_order_payments": [(*r[:-1], second) for r in made["raw_order_payments"]]})
    changes = refresh._changes(raw, None, second).groupBy("batch").agg(
        F.sum("order_count"), F.sum("distinct_orders"), F.sum("weighted_gmv"), F.sum("weighted_payments"))
    (_, *orders, gmv, paid), (_, *more_orders, more_gmv, more_paid) = changes.orderBy("batch").collect()
    assert min(orders) > 0 and gmv > 0 and paid == 0
    assert more_orders == [0, 0] and more_gmv == 0 and more_paid > 0
