"""Loading exported CSV files into typed raw Parquet tables.

Each raw table arrives as ``<csv_dir>/<table>.csv`` (one file or a folder of
part files) with a header row, fields in double quotes and quotes doubled
inside.  The load reads with the declared schema and never infers one, so ids
and zip prefixes stay text with their leading zeros.

Strictness: the header is checked against the declared column names, and any
value that does not parse as its type fails the load (``FAILFAST``), so no
row is dropped or nulled silently.  An unquoted empty field is NULL while a
quoted one (``""``) stays an empty string.  Only the reviews file may hold
quoted line breaks, so only it is read in multi-line mode; every other file
stays splittable across tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.sources.publish import new_build_id
from cohortlens.sources.raw import table_path
from cohortlens.sources.schemas import OPTIONAL_TABLES, RAW_SCHEMAS, REQUIRED_TABLES

# Tables whose text fields may contain quoted line breaks.
MULTILINE_TABLES = frozenset({"raw_order_reviews"})
# Tables whose columns are named by position, not by the header row.
POSITIONAL_TABLES = frozenset({"raw_category_translation"})
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A token that never occurs in the files, so that only an unquoted empty
# field is read as NULL and a quoted empty field stays ''.
NULL_TOKEN = "\u0000"

LOAD_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("column_count", LongType(), False),
])


def csv_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{table}.csv"


def read_csv_table(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Parse one exported file with its declared schema (lazily)."""
    return spark.read.schema(RAW_SCHEMAS[table]).options(
        header=True,
        enforceSchema=table in POSITIONAL_TABLES,
        mode="FAILFAST",
        quote='"',
        escape='"',
        multiLine=table in MULTILINE_TABLES,
        nullValue=NULL_TOKEN,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        encoding="UTF-8",
    ).csv(csv_path(csv_dir, table))


def _exists(spark: SparkSession, csv_dir: str, table: str) -> bool:
    try:
        spark.read.text(csv_path(csv_dir, table)).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def header_names(spark: SparkSession, csv_dir: str, table: str) -> list[str]:
    """Column names in the first line of the table's file (one line read)."""
    first = spark.read.options(header=False, quote='"', escape='"', inferSchema=False).csv(
        csv_path(csv_dir, table)).limit(1).collect()
    return [v for v in first[0]] if first else []


def check_header(spark: SparkSession, csv_dir: str, table: str) -> None:
    """Raise when the header names differ from the declared columns.  Tables
    named by position only need the right number of columns."""
    found = header_names(spark, csv_dir, table)
    expected = RAW_SCHEMAS[table].fieldNames()
    ok = len(found) == len(expected) if table in POSITIONAL_TABLES else found == expected
    if not ok:
        raise ValueError(f"{table}: header {found} does not match the declared columns {expected}")


def parse_table(spark: SparkSession, csv_dir: str, table: str, parsed_dir: str) -> int:
    """Parse one table into a new folder; returns its row count."""
    out = table_path(parsed_dir, table)
    read_csv_table(spark, csv_dir, table).write.parquet(out)
    return spark.read.parquet(out).count()


def load_raw_files(spark: SparkSession, csv_dir: str, out_location: str) -> DataFrame:
    """Load every present raw table; the seven core files are required and
    the geolocation and translation files are skipped when absent.

    All required files are confirmed present, and every header is checked,
    before anything is written; each file's header is checked again while it
    is parsed.  Every table is parsed into a new folder first; the previous load
    is replaced only when none has failed.  Returns one row per table loaded with its data rows and
    columns.
    """
    missing = [t for t in REQUIRED_TABLES if not _exists(spark, csv_dir, t)]
    if missing:
        raise FileNotFoundError(f"required raw files missing under {csv_dir}: {', '.join(missing)}")
    tables = list(REQUIRED_TABLES) + [t for t in OPTIONAL_TABLES if _exists(spark, csv_dir, t)]
    for t in tables:
        check_header(spark, csv_dir, t)
    parsed = f"{out_location.rstrip('/')}/_parsed/{new_build_id()}"
    loaded = [(t, parse_table(spark, csv_dir, t, parsed), len(RAW_SCHEMAS[t].fields)) for t in tables]
    for t in tables:
        spark.read.schema(RAW_SCHEMAS[t]).parquet(table_path(parsed, t)).write.mode("overwrite").parquet(
            table_path(out_location, t))
    return spark.createDataFrame(loaded, LOAD_SCHEMA)
