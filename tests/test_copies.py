"""Development extracts, anonymous copies and build comparisons."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.compare import changes_by_column, paired_rows
from cohortlens.plans import comparison, copies
from cohortlens.plans.build import MART_LAYER, build_marts
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import published_path, read_published
from cohortlens.sources.raw import RawTables
from tests.edge_rows import raw_tables
from tests.oracle import normalise


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_extract_keeps_the_facts_of_chosen_people(spark, data_root, scratch_dir):
    raw = RawTables.from_location(spark, f"{data_root}/odd")
    sizes = {r.table_name: r.extract_rows for r in copies.extract_development_data(raw, scratch_dir).collect()}
    part = copies.published_raw_tables(spark, scratch_dir, copies.EXTRACT_LAYER)
    assert all(part[t].schema == raw[t].schema and part[t].count() == n for t, n in sizes.items())
    chosen = F.col("customer_unique_id").endswith("0")
    facts = rows(Warehouse(part).customer_rollup.where(chosen))
    assert facts and facts == rows(Warehouse(raw).customer_rollup.where(chosen))
    again = copies.extract_development_data(part, f"{scratch_dir}/again").collect()
    assert len(again) == 9 and all(r.row_count == r.extract_rows for r in again)


def test_former_customers_cannot_be_found_again(spark, data_root, scratch_dir):
    raw = RawTables.from_location(spark, f"{data_root}/odd")
    wh = Warehouse(raw)
    report = {r.table_name: r for r in copies.anonymize_former_customers(wh, scratch_dir).collect()}
    new = copies.published_raw_tables(spark, scratch_dir, copies.ANONYMOUS_LAYER, raw)
    old_people, people = raw["raw_customers"], new["raw_customers"]
    for key in ("customer_id", "customer_unique_id"):
        assert people.select(key).distinct().count() == old_people.select(key).distinct().count()
    replaced = people.join(old_people, "customer_id", "left_anti")
    assert replaced.count() == report["raw_customers"].changed_rows > 0
    assert replaced.join(old_people, "customer_unique_id", "left_semi").count() == 0
    assert replaced.where("customer_zip_code_prefix IS NOT NULL OR customer_city IS NOT NULL").count() == 0
    assert all(new[t].schema == raw[t].schema and new[t].count() == r.row_count for t, r in report.items())
    after = Warehouse(new).checkpoint_shared_facts()
    wh.checkpoint_shared_facts()
    for mart in ("monthly_revenue", "monthly_revenue_by_churn", "cohort_retention", "kpi_summary"):
        assert rows(getattr(after, mart)) == rows(getattr(wh, mart)), mart


def test_changes_are_counted_by_column(spark):
    """Made-up builds: a NULL key stays, one value changes to NULL, a row goes and one comes."""
    schema = "k string, a int, b int"
    old = spark.createDataFrame([(None, 1, None), ("x", 1, 1), ("gone", 1, 1)], schema)
    new = spark.createDataFrame([(None, 1, None), ("x", None, 1), ("new", 1, 1)], schema)
    pairs = paired_rows(old, new, ("k",))
    assert {(r.k, r.change) for r in pairs.collect()} == {
        (None, "same"), ("x", "changed"), ("gone", "removed"), ("new", "added")}
    assert [tuple(r) for r in changes_by_column(pairs).collect()] == [("a", 2, 1, 1, 1), ("b", 2, 0, 1, 1)]
    assert [tuple(r) for r in changes_by_column(paired_rows(old.limit(0), new.limit(1), ())).collect()] == [
        ("k", 0, 0, 1, 0), ("a", 0, 0, 1, 0), ("b", 0, 0, 1, 0)]


def test_new_build_is_compared_beside_the_marts_in_use(spark, scratch_dir):
    raw = raw_tables(spark)  # all rows landed in July, after the month of the latest purchase began
    build_marts(Warehouse(raw), scratch_dir)
    in_use = published_path(spark, scratch_dir, "mart_kpi_summary", MART_LAYER)
    found = comparison.compare_mart_builds(raw, scratch_dir).collect()
    assert published_path(spark, scratch_dir, "mart_kpi_summary", MART_LAYER) == in_use
    assert len(found) == 47 and all(r.matched_rows == r.removed_rows == 0 for r in found)
    assert {r.added_rows for r in found if r.mart == "mart_customer_churn"} == {4}
    changes = read_published(spark, scratch_dir, "mart_customer_churn", comparison.CHANGES_LAYER)
    assert changes.where("change = 'added' AND old IS NULL AND new.as_of_date IS NOT NULL").count() == 4
