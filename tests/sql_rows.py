"""Runs SQL in DuckDB over the line tables and makes its rows comparable with Spark's."""

from __future__ import annotations

import math
import os

import duckdb

LINE_TABLES = ["cite_lines", "count_lines", "name_fact_lines", "register_name_lines", "name_lists", "text_lines"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the line tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for table in LINE_TABLES:
        path = os.path.join(tables_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def normalize(value):
    """Comparable form of a cell: doubles rounded, lists as tuples, time zones dropped."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)
