"""Remove the personal data of people who stopped buying long ago."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff

FORMER_DAYS = 730


def former_customers(lifecycle: DataFrame, as_of: DataFrame, former_days: int = FORMER_DAYS) -> DataFrame:
    """People whose latest purchase lies ``former_days`` or more calendar days
    before the as-of time; people without a purchase time aren't among them."""
    last = lifecycle.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id").agg(
        F.max("order_purchased_at").alias("last_order_at"))
    return last.crossJoin(F.broadcast(as_of)).where(
        day_diff("last_order_at", "as_of_date") >= former_days).select("customer_unique_id")


def personal_rows(raw: Mapping[str, DataFrame], former: DataFrame) -> dict[str, DataFrame]:
    """The three tables with a column ``_former`` that marks rows of former people."""
    flag = F.lit(True).alias("_former")
    customers = raw["raw_customers"].join(former.select("customer_unique_id", flag), "customer_unique_id", "left")
    ids = customers.where("_former").select("customer_id", flag).distinct()
    orders = raw["raw_orders"].join(ids, "customer_id", "left")
    reviewed = orders.where("_former").select("order_id", flag).distinct()
    reviews = raw["raw_order_reviews"].join(reviewed, "order_id", "left")
    return {"raw_customers": customers, "raw_orders": orders, "raw_order_reviews": reviews}


def changed_rows(marked: Mapping[str, DataFrame]) -> dict[str, int]:
    """Rows per table that lose something; a review without title and message has nothing to lose."""
    says = "_former AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)"
    return {t: df.where(says if t == "raw_order_reviews" else "_former").count() for t, df in marked.items()}


def anonymize(marked: Mapping[str, DataFrame], columns: Mapping[str, list[str]]) -> dict[str, DataFrame]:
    """New versions of the marked tables, with the given columns.

    Former people and their customer ids get new keys: hashes with a random secret
    that lives only as long as this call's result and is stored nowhere, so nobody
    can compute them again from an old key.  The secret comes as a row of data, not
    as a literal, because Spark writes literals into its event log.  Hashes keep the
    32 hexadecimal digits of keys, and equal keys stay equal across tables.
    """
    spark = marked["raw_customers"].sparkSession
    secret = F.broadcast(spark.createDataFrame([(secrets.token_hex(32),)], "_secret string"))
    new_key = {c: F.substring(F.sha2(F.concat("_secret", c), 256), 1, 32) for c in ("customer_id", "customer_unique_id")}
    nothing = F.lit(None).cast("string")
    changes = {
        "raw_customers": new_key | {"customer_zip_code_prefix": nothing, "customer_city": nothing},
        "raw_orders": {"customer_id": new_key["customer_id"]},
        "raw_order_reviews": {"review_comment_title": nothing, "review_comment_message": nothing},
    }
    return {t: df.crossJoin(secret).select(*[
        F.when(F.col("_former"), changes[t][c]).otherwise(F.col(c)).alias(c) if c in changes[t] else F.col(c)
        for c in columns[t]]) for t, df in marked.items()}
