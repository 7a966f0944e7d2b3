"""Approximate aggregates for data too large to count exactly.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).
* Heavy hitters by weight use a Misra-Gries summary of fixed size that is
  merged batch by batch (Agarwal et al., "Mergeable Summaries", 2012):
  add the new batch's exact per-key weights to the stored counters, then,
  if more than ``capacity`` keys remain, subtract the (capacity+1)-th
  largest weight from all and keep the positive ones.  Each estimate is an
  underestimate by at most total_weight / (capacity + 1).  Every step is a
  Spark aggregate or top-n, and the stored state never exceeds ``capacity``
  rows whatever the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import strict_date

# Relative standard deviation asked of HyperLogLog++; 5% bounds are 5 sigma.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(transaction_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customer ids per calendar month of valid dates."""
    d = strict_date("data")
    lines = transaction_rows.where(d.isNotNull() & F.col("id_cliente").isNotNull() & (F.col("id_cliente") != ""))
    return lines.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.approx_count_distinct("id_cliente", rsd).cast("long").alias("customers")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile per group,
    over values that are neither null nor NaN."""
    usable = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return usable.groupBy(group).agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q")).select(
        group, "amount_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def merge_heavy_hitters(summary: DataFrame | None, batch_weights: DataFrame, key: str, capacity: int) -> DataFrame:
    """Merge exact per-key weights of a batch into a Misra-Gries summary.

    ``summary`` has columns ``key``, ``weight`` (double) and ``total`` (the
    sum of all weights seen, repeated on every row), or is None at the start.
    ``batch_weights`` has ``key`` and ``weight``.  Returns the new summary of
    at most ``capacity`` rows.  Only the ``capacity + 1`` largest weights
    reach the driver, to fix the subtraction threshold.
    """
    batch = batch_weights.groupBy(key).agg(F.sum("weight").alias("weight"))
    total = batch.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    merged = batch
    if summary is not None:
        head = summary.select("total").limit(1).collect()
        total += head[0][0] if head else 0.0
        merged = summary.select(key, "weight").unionByName(batch).groupBy(key).agg(F.sum("weight").alias("weight"))
    positive = merged.where(F.col("weight") > 0)
    largest = [r[0] for r in positive.select("weight").orderBy(F.col("weight").desc()).limit(capacity + 1).collect()]
    threshold = largest[capacity] if len(largest) > capacity else 0.0
    return positive.select(
        key, (F.col("weight") - F.lit(threshold)).alias("weight"), F.lit(float(total)).alias("total")
    ).where(F.col("weight") > 0)
