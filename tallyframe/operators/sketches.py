"""Approximate summaries: distinct counts, heavy hitters and quantiles.

* Distinct counts use a HyperLogLog sketch (Spark's DataSketches-based
  ``hll_sketch_agg``): each task keeps a fixed-size register array and only
  those arrays are merged, so no key is shuffled at all.
* Heavy hitters keep, per key, a count; the counts are combined map-side and
  only keys whose total reaches the reporting threshold survive. The counts
  are exact, which meets any error allowance.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` over the
  per-key counts, with an accuracy far finer than the allowed rank error; the
  maximum is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog registers, as log2: 2**16 registers give a relative standard
# error of about 0.4%, so a 2% error allowance is five of them. A task's
# sketch stays a few tens of kilobytes however many keys it sees.
HLL_LG_K = 16

# percentile_approx accuracy: rank error at most 1/accuracy of the row count,
# ten times finer than a 0.1% rank allowance. The partial summaries grow with
# the accuracy and are merged in one task, so it is not set finer than needed.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str, out: str) -> DataFrame:
    """One row: estimated number of distinct non-null ``key`` values, as a double.

    Sketches skip empty strings, so hashes of the values are counted.
    """
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_K)).cast("double").alias(out))


def heavy_hitters(df: DataFrame, key: str, phi: float, out: str = "estimated_count") -> DataFrame:
    """Keys making up at least ``phi`` of all rows, with their counts.

    Rows with a null ``key`` are not counted. The total is a scalar
    subquery over the same per-key counts, so the filter needs no join and
    Spark reuses the counts' shuffle for it instead of reading the rows again.
    """
    keyed = df.groupBy(key).agg(F.count(key).alias(out))
    counts = keyed.where(F.col(out) > 0)
    total = keyed.agg(F.sum(out)).scalar()
    return counts.where(F.col(out) >= F.lit(phi) * total)


def count_quantiles(counts: DataFrame, count_col: str, probabilities: list[float],
                    out: str = "citation_count") -> DataFrame:
    """One row per probability with an approximate quantile of ``count_col``.

    Probability 1.0 reports the exact maximum.
    """
    inner = [p for p in probabilities if p < 1.0]
    summary = counts.agg(
        F.percentile_approx(count_col, inner, QUANTILE_ACCURACY).alias("_q"),
        F.max(count_col).alias("_max"),
    )
    pairs = [
        F.struct(F.lit(p).cast("double").alias("probability"), F.col("_q")[i].alias("v"))
        for i, p in enumerate(inner)
    ]
    if any(p >= 1.0 for p in probabilities):
        pairs.append(F.struct(F.lit(1.0).cast("double").alias("probability"), F.col("_max").alias("v")))
    return summary.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.col("r.probability").alias("probability"), F.col("r.v").cast("bigint").alias(out)
    )
