"""Scanning stored raw tables.

A raw table lives at ``<location>/<table>.parquet`` (a file or a directory of
part files).  Scans apply the declared schema, so a column that drifted in
type fails at read time instead of changing results downstream, and Parquet
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Resolve a logical raw table name to its stored Parquet data and scan it."""
    if table not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(location, table))


@dataclass
class RawTables:
    """The nine raw tables, scanned lazily from one location or given directly."""

    spark: SparkSession
    location: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.frames:
            if self.location is None:
                raise KeyError(f"raw table {table!r} was not given")
            self.frames[table] = scan_source(self.spark, self.location, table)
        return self.frames[table]

    @classmethod
    def from_location(cls, spark: SparkSession, location: str) -> "RawTables":
        return cls(spark=spark, location=location)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        return cls(spark=spark, frames=dict(frames))

    def names(self) -> tuple[str, ...]:
        return RAW_TABLES
