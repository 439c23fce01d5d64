"""Reading the stories and comments tables with declared schemas.

A source is a table name in the catalog or a path to Parquet files.  Only the
declared columns are selected and cast, so the scan reads exactly the columns
a query uses (Catalyst prunes the rest) and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.schemas import COMMENTS, LINES, STORIES

SCHEMAS: dict[str, T.StructType] = {"stories": STORIES, "comments": COMMENTS, "lines": LINES}

NEEDED = ("id", "dead")
"""Columns that no job does without: read as null, ``dead`` would bring dead items back to life."""


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Missing columns read as null, but for those ``required``, without which the table is refused.
    """
    missing = [name for name in schema.fieldNames() if name not in df.columns]
    lacking = [name for name in required if name in missing]
    if lacking:
        raise ValueError(f"the table lacks the columns {', '.join(lacking)}")
    return df.select(*(
        (F.lit(None) if field.name in missing else F.col(field.name)).cast(field.dataType).alias(field.name)
        for field in schema.fields))


def scan_table(spark: SparkSession, source: str, kind: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Read ``kind`` ('stories', 'comments' or 'lines') from a catalog table or a Parquet path."""
    schema = SCHEMAS[kind]
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return conform(df, schema, required)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "stories"), "stories", NEEDED)


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "comments"), "comments", NEEDED)


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw extract lines ``file, line_no, line`` stored as table ``name``."""
    return scan_table(spark, table_path(data_dir, name), "lines")
