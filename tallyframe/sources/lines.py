"""Line tables: where the analyses get their raw lines.

Two inputs are supported and give the same columns the analyses use:

* a Parquet line table with ``file_name``, ``line_no``, ``line`` and (except
  for lookup lists) ``received_at``: one row per line of a delivered file;
* raw text files, read as a path, a folder of part files or a glob, exactly as
  a file-pattern job reads them: one row per line, blank lines kept,
  ``_SUCCESS`` and other hidden files skipped. Raw text has no line numbers,
  so ``file_name`` and ``line`` are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_COLUMNS = ("file_name", "line_no", "line", "received_at")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_line_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """A line table, optionally pruned to ``columns`` right at the scan."""
    df = read_table(spark, tables_dir, name)
    return df.select(*columns) if columns else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``file_name``, ``line`` (every line, blank ones too)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
