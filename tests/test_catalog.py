"""Models published by schema and name."""

from __future__ import annotations

import pytest

from cohortlens.plans import build, catalog, jobs
from cohortlens.plans.warehouse import MART_TABLES, Warehouse
from tests.edge_rows import raw_frames, write_raw
from tests.oracle import normalise


def rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_model_has_the_rows_of_its_operator(spark, data_root, folder):
    raw = f"{data_root}/{folder}"
    listed = {(r.schema_name, r.model): (r.kind, r.row_count) for r in
              jobs.publish_warehouse_schemas(spark, raw).collect()}
    frames = build.model_frames(Warehouse.from_location(spark, raw))
    assert len(listed) == 18 and {m for _, m in listed} == set(frames)
    for (schema, model), (kind, n) in listed.items():
        found = spark.sql(f"SELECT * FROM {schema.upper()}.{model}")
        assert found.columns == frames[model].columns
        assert [f.dataType for f in found.schema] == [f.dataType for f in frames[model].schema], model
        assert rows(found) == rows(frames[model]), model
        assert n == found.count() and kind == ("table" if model in MART_TABLES else "view")


def test_views_follow_the_raw_tables_and_marts_wait_for_a_build(spark, scratch_dir, monkeypatch):
    write_raw(spark, scratch_dir)
    jobs.publish_warehouse_schemas(spark, scratch_dir).collect()
    assert spark.table("staging.stg_customers").count() == 7
    before = rows(spark.table("mart.mart_kpi_summary"))

    more = raw_frames(spark)
    more["raw_customers"].limit(1).write.mode("append").parquet(f"{scratch_dir}/raw_customers.parquet")
    more["raw_orders"].where("order_id = 'o1'").selectExpr(
        "'new' AS order_id", "* EXCEPT (order_id)").write.mode("append").parquet(f"{scratch_dir}/raw_orders.parquet")
    assert spark.table("staging.stg_customers").count() == 8
    assert spark.table("intermediate.int_orders").where("order_id = 'new'").count() == 2

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the run ends before the new marts are in place
        m.setattr(catalog, "link_marts", stop)
        with pytest.raises(RuntimeError):
            jobs.publish_warehouse_schemas(spark, scratch_dir)
    assert rows(spark.table("mart.mart_kpi_summary")) == before
    jobs.publish_warehouse_schemas(spark, scratch_dir)
    assert rows(spark.table("mart.mart_monthly_revenue")) == rows(jobs.monthly_revenue(spark, scratch_dir))
