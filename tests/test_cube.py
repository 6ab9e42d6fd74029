from __future__ import annotations

from cohortlens.operators.churn import churn_labels
from cohortlens.operators.cube import dashboard_cube
from cohortlens.plans.warehouse import Warehouse
from tests.edge_rows import raw_tables


def test_cells_are_shuffled_once_for_all_choices(spark, capsys):
    wh = Warehouse(raw_tables(spark))
    cube = dashboard_cube(wh.stg_order_items, wh.stg_orders.dropDuplicates(["order_id"]), wh.stg_customers, wh.stg_products,
                          wh.stg_category_translation, churn_labels(wh.order_lifecycle, wh.as_of))
    cube.explain()
    # Grouping sets would copy each cell for every choice before the shuffle by person.
    assert "Expand" not in capsys.readouterr().out
    whole = cube.where("order_month IS NULL AND customer_state IS NULL AND category IS NULL AND is_churned_90d IS NULL")
    assert whole.count() == 1
