"""Data checks over any DataFrame.

Each ``check_*`` returns the violations as a DataFrame; an empty result is a
pass.  Only the not-null check fails on NULL: NULL keys are never duplicates,
never orphans and never outside an accepted list, and a rule that evaluates
to NULL passes.

The ``*_report`` functions run many declared checks at once and are built
for large tables: all row-level checks on one table share a single
aggregate (one scan), and relationship checks reduce the child to its
distinct keys with counts *before* the anti join, so a key that holds a large
share of the child rows is collapsed map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur on more than one row, with their counts."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, and how many child rows
    carry each."""
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(field).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
    return keys.join(parents, on="key_value", how="left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    vals = list(values)
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(vals))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.filter(~predicate)


# -- reports over many declared checks ---------------------------------------------------


def _unpivot_counts(agg: DataFrame, model: str, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate with one column per check into one row per check."""
    aliases = [f"c{i}" for i in range(len(names))]
    stacked = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', c{i}" for i, n in enumerate(names))
    return agg.toDF(*aliases).selectExpr(
        f"'{model}' AS model", f"stack({len(names)}, {stacked}) AS ({label}, {value})"
    ).select("model", label, F.col(value).cast("long").alias(value))


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows where it is NULL (one scan)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(agg, model, columns, "column_name", "failures")


def rule_counts(df: DataFrame, model: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per named rule: rows where it is false (one scan)."""
    names = list(rules)
    agg = df.agg(*[F.count_if(~rules[n]).alias(f"r{i}") for i, n in enumerate(names)])
    return _unpivot_counts(agg, model, names, "rule", "failures")


def not_null_report(models: Mapping[str, DataFrame], declared: Mapping[str, Sequence[str]]) -> DataFrame:
    parts = [null_counts(models[m], m, cols) for m, cols in declared.items()]
    return union_all(parts)


def unique_report(models: Mapping[str, DataFrame], declared: Mapping[str, Sequence[str]]) -> DataFrame:
    parts = []
    for m, cols in declared.items():
        for c in cols:
            dup = check_unique(models[m], c)
            parts.append(dup.select(
                F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("key_value"), F.col("occurrences").cast("long"),
            ))
    return union_all(parts)


def relationship_report(models: Mapping[str, DataFrame], declared: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    parts = []
    for child, column, parent, field in declared:
        orphans = check_relationship(models[child], column, models[parent], field)
        parts.append(orphans.select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            F.col("key_value").cast("string").alias("key_value"), F.col("child_rows").cast("long"),
        ))
    return union_all(parts)


def accepted_values_report(models: Mapping[str, DataFrame], declared: Sequence[tuple[str, str, Sequence]]) -> DataFrame:
    parts = []
    for model, column, values in declared:
        bad = check_accepted_values(models[model], column, values)
        parts.append(bad.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"), F.col("row_count").cast("long"),
        ))
    return union_all(parts)


def expression_report(models: Mapping[str, DataFrame], declared: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    return union_all([rule_counts(models[m], m, rules) for m, rules in declared.items()])


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
