"""Builds small line tables, in the layout of the real ones, from lists of lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

LANDED = dt.datetime(2014, 8, 1, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def line_rows(file_name: str, lines: list[str], received_at=LANDED, first_no: int = 1) -> list[tuple]:
    return [(file_name, first_no + i, line, received_at) for i, line in enumerate(lines)]


def write_table(spark: SparkSession, tables_dir: str, table: str, rows: list[tuple], partitions: int = 2) -> None:
    spark.createDataFrame(rows, SCHEMA).repartition(partitions).write.mode("overwrite").parquet(
        f"{tables_dir}/{table}.parquet"
    )


def write_lines(spark: SparkSession, tables_dir: str, table: str, file_name: str, lines: list[str]) -> None:
    write_table(spark, tables_dir, table, line_rows(file_name, lines))
