"""Loops that save their rounds don't fill the disk, and leave citations where they are."""

from __future__ import annotations

import glob
import time

from pyspark.sql import functions as F
from tallyframe.session import saver


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_saved_rows_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    saved = saver(spark, "saver-test")(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    # Files are removed in the background.
    for _ in range(20):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.5)
    assert not left
    assert sorted(row["count"] for row in saved.collect()) == [142] + [143] * 6
