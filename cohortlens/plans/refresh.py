"""Keep the marts current as rows land.

Each refresh takes in the rows that landed in one calendar quarter.  It corrects
the facts per person and month for the orders that these rows belong to, derives
the six marts from the facts, and publishes facts, marts and log in one step.  A
refresh that stops midway leaves the marts of the last finished one, and the next
run goes on after it.

What each quarter changes in the facts is worked out once for all quarters that
wait: an order's rows are brought together once, however many quarters they landed
in.  Of the rows taken in earlier only those of orders with new rows are used again.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import marts, person_months
from cohortlens.plans.build import MART_LAYER
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import new_build_id, read_published, record_published, shared_root, write_table
from cohortlens.sources.raw import RawTables

FACTS, CHANGES, LOG = "person_month_facts", "person_month_changes", "refresh_log"
LANDED_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments")
PROGRESS = ("loaded_through", "latest_purchase")


def _last(raw: RawTables, root: str, table: str) -> DataFrame | None:
    try:
        return read_published(raw.spark, root, table, MART_LAYER)
    except FileNotFoundError:
        return None
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _batches(raw: RawTables, after: datetime | None) -> list[tuple[datetime, datetime, datetime | None]]:
    """Quarters in which rows landed after a time, each with its last ``loaded_at``
    and the latest purchase among its orders: one row per quarter, a bounded list."""
    bought = {t: F.col("order_purchase_timestamp") if t == "raw_orders" else F.lit(None).cast("timestamp_ntz")
              for t in LANDED_TABLES}
    landed = reduce(DataFrame.union, [raw[t].select("loaded_at", bought[t].alias("bought")) for t in LANDED_TABLES])
    landed = landed.where(F.col("loaded_at").isNotNull() if after is None else F.col("loaded_at") > F.lit(after))
    quarter = F.date_trunc("quarter", "loaded_at").cast("timestamp_ntz")
    ends = landed.groupBy(quarter.alias("quarter")).agg(
        F.max("loaded_at").alias("end"), F.max("bought").alias("bought")).orderBy("quarter")
    return [tuple(r) for r in ends.collect()]


def _number(quarter: datetime) -> int:
    return quarter.year * 4 + (quarter.month + 2) // 3


def _changes(raw: RawTables, after: datetime | None, through: datetime) -> DataFrame:
    """What the rows landed after one time and up to another change in the facts, by
    the number of the quarter (``batch``) in which they landed.

    Each order stands once as it was after every quarter in which rows of it landed
    (0: all that was taken in before).  It counts from that quarter to the next one."""
    number = F.year("loaded_at") * 4 + F.quarter("loaded_at")
    if after is not None:
        number = F.when(F.col("loaded_at") > F.lit(after), number).otherwise(0)
    frames = {t: raw[t].where(F.col("loaded_at") <= F.lit(through)).withColumn("landed", number) for t in LANDED_TABLES}
    if after is not None:
        touched = reduce(DataFrame.union, [df.where("landed > 0").select("order_id") for df in frames.values()])
        touched = touched.distinct().checkpoint()
        frames = {t: df.join(touched, "order_id", "left_semi") for t, df in frames.items()}
    steps = reduce(DataFrame.union, [df.select("order_id", "landed") for df in frames.values()]).groupBy("order_id").agg(
        F.sort_array(F.collect_set("landed")).alias("steps"))
    following = F.transform("steps", lambda step, i: F.struct(
        step.alias("step"), F.coalesce(F.get("steps", i + 1), F.lit(0)).alias("next")))
    steps = steps.select("order_id", following.alias("steps"))

    def standing(df: DataFrame) -> DataFrame:
        each = df.join(steps, "order_id").withColumn("step", F.explode(F.filter("steps", lambda s: s["step"] >= F.col("landed"))))
        return each.withColumn("order_id", F.concat_ws("/", "step.step", "step.next", "order_id")).drop("landed", "steps", "step")

    wh = Warehouse(RawTables.from_frames(raw.spark, {"raw_customers": raw["raw_customers"]} | {
        t: standing(df) for t, df in frames.items()}))
    step, following = (F.split_part("order_id", F.lit("/"), F.lit(i)).cast("int") for i in (1, 2))
    shares = person_months.order_shares(wh.person_orders.withColumns({"step": step, "next": following}), "step", "next")
    counts = F.filter(F.array(F.struct(F.col("step").alias("batch"), F.lit(1).alias("sign")),
                              F.struct(F.col("next").alias("batch"), F.lit(-1).alias("sign"))), lambda c: c["batch"] > 0)
    shares = shares.withColumn("count", F.explode(counts)).select("*", "count.*").drop("step", "next", "count")
    return person_months.person_month_facts(person_months.signed(shares, "sign"), "batch")


def refresh_marts(raw: RawTables, root: str, inactive_days: int = marts.INACTIVE_DAYS) -> DataFrame:
    """Take in all rows landed since the last refresh under ``root``, quarter by
    quarter; returns the log: per quarter the summary as it stood after it, NULL
    where there was none.

    Customers must be there before their orders land.  Rows with a ``loaded_at``
    that has been taken in are not looked for again."""
    spark = raw.spark
    shared_root(spark)
    log, facts = _last(raw, root, LOG), _last(raw, root, FACTS)
    after, latest = log.agg(*[F.max(c) for c in PROGRESS]).first() if log is not None else (None, None)
    batches = _batches(raw, after)
    if batches:
        # Sorted, so that a quarter's changes are read without those of the others.
        changes = _changes(raw, after, batches[-1][1]).sortWithinPartitions("batch")
        changes = spark.read.parquet(write_table(changes, root, CHANGES, MART_LAYER, new_build_id())[0])
    for quarter, through, bought in batches:
        build_id, written = new_build_id(), {}

        def store(name: str, df: DataFrame) -> DataFrame:
            written[name] = write_table(df, root, name, MART_LAYER, build_id)
            return spark.read.parquet(written[name][0])

        latest = max((t for t in (latest, bought) if t is not None), default=None)
        as_of = spark.createDataFrame([(latest,)], "as_of_date timestamp_ntz")

        change = changes.where(F.col("batch") == _number(quarter)).drop("batch")
        # Dealt by person once: the new facts and all marts are summed and joined where they are.
        months = (change if facts is None else facts.unionByName(change)).repartition("customer_unique_id")
        wh = Warehouse.from_month_facts(raw, person_months.person_month_facts(months), as_of, inactive_days).persist_mart_facts()
        facts = store(FACTS, wh.month_facts)
        stored = {name: store(name, mart) for name, mart in wh.marts().items()}
        wh.release()
        summary = stored["mart_kpi_summary"]

        entry = spark.createDataFrame([(quarter, through, latest)], "loaded_quarter timestamp_ntz, " + ", ".join(
            f"{c} timestamp_ntz" for c in PROGRESS)).join(summary, F.lit(True), "left")
        if log is not None:
            entry = log.where(F.col("loaded_quarter") != F.lit(quarter)).unionByName(entry)
        log = store(LOG, entry.coalesce(1))
        record_published(spark, written, root, MART_LAYER, build_id)
        after = through
    if log is None:  # nothing has ever landed
        empty = Warehouse(raw, inactive_days).kpi_summary.limit(0)
        return empty.select(F.lit(None).cast("timestamp_ntz").alias("loaded_quarter"), "*")
    return log.drop(*PROGRESS)
