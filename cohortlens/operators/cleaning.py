"""Split raw tables into clean rows and a quarantine.

A row is judged by its staged values against the declared staging rules: keys
that must not be NULL, accepted values, and parents that must exist.  A parent
counts only if one of its own rows was accepted, so tables are cleaned parents
first and a rejected order takes its lines and payments with it.  Accepted rows
then shrink to one per natural key, the one landed last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import clean_lower, strip_spaces
from cohortlens.operators.contracts import ACCEPTED_VALUES, RELATIONSHIPS, STAGING_NOT_NULL
from cohortlens.operators.staging import STAGERS
from cohortlens.sources.schemas import NATURAL_KEYS

# Parents before their children.
CORE_TABLES = ("raw_customers", "raw_products", "raw_sellers", "raw_orders", "raw_order_items",
               "raw_order_payments", "raw_order_reviews")
CLEAN_KEYS = {t: NATURAL_KEYS[t] for t in CORE_TABLES} | {"raw_order_reviews": ("review_id", "order_id")}
REASONS = "rejected_for"

_MODEL_OF = {raw: model for model, (raw, _) in STAGERS.items()}
_RAW_OF = {model: raw for model, (raw, _) in STAGERS.items()}


def _staged(column: str) -> Column:
    """The staged value of a checked raw column: only these two are changed by staging."""
    changed = {"order_status": F.lower(strip_spaces("order_status")), "payment_type": clean_lower("payment_type")}
    return changed.get(column, F.col(column))


def row_reasons(table: str) -> list[Column]:
    """For each rule on single values of ``table``: its name where a row breaks it, else NULL."""
    model = _MODEL_OF[table]
    broken = [F.when(_staged(c).isNull(), F.lit(f"not_null:{c}")) for c in STAGING_NOT_NULL[model]]
    return broken + [F.when(~_staged(c).isin(list(values)), F.lit(f"accepted_values:{c}"))
                     for m, c, values in ACCEPTED_VALUES if m == model]


def parents_of(table: str) -> list[tuple[str, str, str]]:
    """(column, parent table, parent column) of each declared relationship of ``table``."""
    return [(c, _RAW_OF[parent], field) for m, c, parent, field in RELATIONSHIPS if m == _MODEL_OF[table]]


def judge(rows: DataFrame, table: str, orphans: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with the names of all rules they break in an array column.

    ``orphans`` gives, per child column, the distinct key values without an
    accepted parent (column ``key_value``).  Only these few keys are joined,
    not all parents, so rows of a key that holds a large share stay in place
    when the list is small enough to broadcast."""
    reasons, judged = row_reasons(table), rows
    for i, (column, keys) in enumerate(orphans.items()):
        missing = keys.select(F.col("key_value").alias(f"_key{i}"), F.lit(f"relationship:{column}").alias(f"_orphan{i}"))
        judged = judged.join(missing, F.col(column) == F.col(f"_key{i}"), "left")
        reasons.append(F.col(f"_orphan{i}"))
    return judged.select(*rows.columns, F.array_compact(F.array(*reasons)).alias(REASONS))


def latest_per_key(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The row landed last of each key.  Among equal times any would do; a hash
    of the whole row picks the same one on every run."""
    landed = [F.col("loaded_at").desc()] if "loaded_at" in rows.columns else []
    order = Window.partitionBy(*keys).orderBy(*landed, F.xxhash64(*rows.columns))
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
