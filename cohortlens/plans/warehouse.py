"""The lifecycle warehouse as one composed set of DataFrames.

``Warehouse`` builds every layer lazily from the raw tables: nine staged
tables, the order and customer facts, and the six marts.  Attributes are
computed on first use and then reused, so every mart that reads the order
facts shares one logical definition of them; ``persist_shared_facts`` keeps
those facts in executor memory (spilling to disk) for a full build that runs
several actions over them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import facts, marts, person_months, staging
from cohortlens.sources.publish import shared_root
from cohortlens.sources.raw import RawTables

MART_TABLES: dict[str, str] = {
    "mart_customer_cohorts": "customer_cohorts",
    "mart_customer_retention": "cohort_retention",
    "mart_customer_churn": "customer_churn",
    "mart_monthly_revenue": "monthly_revenue",
    "mart_monthly_revenue_churn": "monthly_revenue_by_churn",
    "mart_kpi_summary": "kpi_summary",
}


class Warehouse:
    def __init__(self, raw: RawTables, inactive_days: int = marts.INACTIVE_DAYS):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.inactive_days = inactive_days
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_location(cls, spark: SparkSession, raw_dir: str, **kw) -> "Warehouse":
        return cls(RawTables.from_location(spark, raw_dir), **kw)

    @classmethod
    def from_month_facts(cls, raw: RawTables, months: DataFrame, as_of: DataFrame, inactive_days: int) -> "Warehouse":
        """A warehouse whose :meth:`marts` come from given facts per person and month."""
        wh = cls(raw, inactive_days)
        wh.month_facts, wh.as_of = months, as_of
        return wh

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["raw_customers"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["raw_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["raw_order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stage_order_payments(self.raw["raw_order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stage_order_reviews(self.raw["raw_order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw["raw_products"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw["raw_sellers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stage_geolocation(self.raw["raw_geolocation"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stage_category_translation(self.raw["raw_category_translation"])

    def staged(self, model: str) -> DataFrame:
        return getattr(self, model)

    # order and customer facts
    @cached_property
    def order_lifecycle(self) -> DataFrame:
        return facts.order_lifecycle(self.stg_orders, self.stg_customers)

    @cached_property
    def order_money(self) -> DataFrame:
        return facts.order_money(self.order_lifecycle, self.money_by_order)

    @cached_property
    def order_revenue(self) -> DataFrame:
        return facts.order_revenue(self.order_lifecycle, self.money_by_order)

    @cached_property
    def money_by_order(self) -> DataFrame:
        return facts.money_by_order(self.stg_order_items, self.stg_order_payments)

    @cached_property
    def person_orders(self) -> DataFrame:
        return facts.person_orders(self.order_lifecycle, self.money_by_order)

    @cached_property
    def customer_rollup(self) -> DataFrame:
        return facts.customer_rollup(self.person_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """Distinct orders with a person and a purchase time, money once each."""
        return facts.distinct_orders(self.person_orders)

    @cached_property
    def purchases(self) -> DataFrame:
        """The same orders without their money: reads orders and customers alone."""
        return (self.order_lifecycle.select("order_id", "customer_unique_id", "order_purchased_at")
                .dropna(subset=["customer_unique_id", "order_purchased_at"]).distinct())

    @cached_property
    def as_of(self) -> DataFrame:
        # The left join to customers keeps every staged order row, so the
        # latest purchase over the lifecycle equals that over staged orders;
        # reading it from the orders alone skips the join.
        return marts.as_of_time(self.stg_orders, "order_purchase_ts")

    # marts
    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return marts.customer_cohorts(self.customer_rollup)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        # The person rows of the lifecycle, already shared with the other marts.
        return marts.cohort_retention(self.customer_cohorts, self.person_orders)

    @cached_property
    def customer_churn(self) -> DataFrame:
        return marts.customer_churn(self.customer_cohorts, self.as_of, self.inactive_days)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.person_orders)

    @cached_property
    def monthly_revenue_by_churn(self) -> DataFrame:
        return marts.monthly_revenue_by_churn(self.customer_churn, self.person_orders)

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.customer_churn, self.monthly_revenue, self.monthly_revenue_by_churn)

    def mart(self, table: str) -> DataFrame:
        return getattr(self, MART_TABLES[table])

    @cached_property
    def month_facts(self) -> DataFrame:
        """One row per person and purchase month, dealt by person: all marts read
        it, and what they sum or join per person needs no further shuffle."""
        shares = person_months.order_shares(self.person_orders)
        return person_months.person_month_facts(shares).repartition("customer_unique_id")

    @cached_property
    def _churn_from_months(self) -> DataFrame:
        cohorts = marts.customer_cohorts(person_months.rollup_from_months(self.month_facts))
        return marts.customer_churn(cohorts, self.as_of, self.inactive_days)

    def marts(self) -> dict[str, DataFrame]:
        """All six marts for a build that stores them together."""
        months, churn = self.month_facts, self._churn_from_months
        cohorts = churn.select(*marts.COHORT_COLUMNS)
        monthly = person_months.monthly_revenue_from_months(months)
        split = marts.monthly_revenue_by_churn(churn, months)
        return {
            "mart_customer_cohorts": cohorts,
            "mart_customer_retention": marts.cohort_retention(
                cohorts, months.withColumnRenamed("first_order_at", "order_purchased_at")),
            "mart_customer_churn": churn,
            "mart_monthly_revenue": monthly,
            "mart_monthly_revenue_churn": split,
            "mart_kpi_summary": marts.kpi_summary(churn, monthly, split),
        }

    # caching for multi-action builds
    def _persist(self, *frames: DataFrame) -> "Warehouse":
        for df in frames:
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return self

    def persist_mart_facts(self) -> "Warehouse":
        """Keep what all marts read, one row per person and month and one per
        person, so storing the marts scans and joins the raw tables once.
        Executors that are lost recompute their blocks from lineage."""
        return self._persist(self.month_facts, self._churn_from_months)

    def persist_shared_facts(self) -> "Warehouse":
        """Keep the facts per order too, for builds that also read the models
        between staging and marts."""
        return self._persist(self.money_by_order, self.person_orders).persist_mart_facts()

    def checkpoint_shared_facts(self, names: tuple[str, ...] = ("person_orders",)) -> "Warehouse":
        """Compute the named facts once and cut their lineage with a reliable
        checkpoint (written to the shared checkpoint folder).

        For a single job whose result reads a fact through several branches
        (the summary reads the person rows through churn, monthly revenue and
        the churn split), this replaces one recomputation per branch with one
        pass.  Call it before reading anything built on those facts."""
        shared_root(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
