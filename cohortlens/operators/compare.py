"""Differences between two builds of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_rows(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of two builds matched by ``key`` (NULL matches NULL; without a key, the
    one row of each): the key, ``old`` and ``new`` as structs of the other columns,
    NULL where a build lacks the row, and ``change``: added, removed, changed or same."""
    values = [c for c in new.columns if c not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(1).alias(f"{name}_one"), *[F.col(k).alias(f"{name}_{k}") for k in key],
                         F.struct(*values).alias(name))

    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in key] or [F.col("old_one") == F.col("new_one")]
    both = side(old, "old").join(side(new, "new"), reduce(lambda a, b: a & b, same), "full")
    change = (F.when(F.col("old_one").isNull(), "added").when(F.col("new_one").isNull(), "removed")
              .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
    return both.select(*[F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in key], change.alias("change"), "old", "new")


def changes_by_column(pairs: DataFrame) -> DataFrame:
    """Per column outside the key: matched rows, those whose value differs, and rows
    that only one of the builds has."""
    columns = pairs.schema["new"].dataType.names
    matched = F.col("change").isin("same", "changed")
    differs = {c: matched & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns}
    counts = pairs.agg(F.count_if(matched).alias("matched_rows"),
                       F.count_if(F.col("change") == "added").alias("added_rows"),
                       F.count_if(F.col("change") == "removed").alias("removed_rows"),
                       F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(d).alias("changed_rows"))
                                 for c, d in differs.items()]).alias("columns"))
    return counts.select("*", F.inline("columns")).select(
        "column_name", "matched_rows", "changed_rows", "added_rows", "removed_rows")
