"""Joins of transaction facts to the customer dimension that survive skew.

One customer id can hold a large share of all transactions.  A plain shuffle
join sends all of that key's rows to one task.  ``skew_safe_join`` first
counts rows per key with a map-side combined aggregate, takes the keys that
hold more than ``hot_share`` of the rows (at most ``1 / hot_share`` keys, so
the list has a proven size bound), and spreads each hot key's fact rows over
several salt buckets, copying the few matching dimension rows into every
bucket.  By default a key is hot when it holds more rows than an average
shuffle partition (or 1% of all rows, whichever is smaller).  The salt comes from a hash of the row, so a retried task puts every
row in the same bucket again.  Other keys join as usual, and Spark (with
adaptive execution) still chooses between a broadcast and a sort-merge join
from the measured sizes.

Aggregated reports avoid the problem altogether by aggregating the facts per
key before the join (see ``reports``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_SALTS = "_salts"


def default_hot_share(spark) -> float:
    """Share of all rows above which a key is hot: the smaller of 1% and the
    share of one average shuffle partition, so that no key larger than a
    partition stays in one task."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(0.01, 1.0 / max(parts, 1))


def hot_keys(facts: DataFrame, key: str, hot_share: float | None = None) -> list[tuple]:
    """Keys of ``facts`` holding more than ``hot_share`` of its rows with a
    key, each with the number of salt buckets its rows should be spread over.

    Fewer than ``1 / hot_share`` keys can pass the threshold, so the returned
    list has a proven size bound whatever the data.  The facts are read once:
    the per-key counts are cached while the total and the hot keys are taken
    from them.
    """
    spark = facts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_share = hot_share or default_hot_share(spark)
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).persist()
    try:
        total = per_key.agg(F.sum("_rows")).first()[0] or 0
        if total == 0:
            return []
        threshold = total * hot_share
        hot = per_key.where(F.col("_rows") > F.lit(threshold)).limit(math.ceil(1 / hot_share)).collect()
    finally:
        per_key.unpersist()
    return [(r[key], max(2, math.ceil(r["_rows"] / total * parts))) for r in hot]


def skew_safe_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on equal, non-null ``key`` with hot keys salted.

    ``how`` is inner, left, left_semi or left_anti (facts on the left).  The
    result equals ``facts.join(dim, key, how)``.  ``hot_share`` defaults to
    ``default_hot_share``.  Finding the hot keys runs one aggregate job over
    the join key when this function is called; the join itself stays lazy.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(facts, key, hot_share)
    if not hot:
        return facts.join(dim, key, how)
    spark = facts.sparkSession
    key_type = facts.schema[key].dataType.simpleString()
    hot_df = F.broadcast(spark.createDataFrame(hot, f"`{key}` {key_type}, {_SALTS} int"))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(hot_df, key, "left")
        .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_SALTS)).cast("int")))
        .drop(_SALTS)
    )
    salted_dim = (
        dim.join(hot_df, key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
        .drop(_SALTS)
    )
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)


def key_multiplicity(dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Number of dimension lines per (key, attrs), for joins after aggregation.

    A fact joined to a key with m lines appears m times in a row-level join;
    multiplying pre-aggregated measures by m gives the same totals.
    """
    return dim.where(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_lines"))
