"""Connected components of a graph of links, by alternating star operations.

Every round hangs each node's larger neighbours, then its smaller ones, onto
the smallest neighbour (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of links never grows, and long chains shrink
quickly. All work is joins and aggregates of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.run_tables import RunTables

#: A round's links are written in files of about this many, not in one file per shuffle partition.
FILE_LINKS = 100_000


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame, tables: RunTables) -> DataFrame:
    """(node, component) of every node in ``links``, a frame of two columns of integers or texts.

    ``component`` is the smallest node that the links reach. Links of a node
    with itself, repeated links and links with nulls add nothing; without
    links the result is empty.
    """
    a, b = links.columns
    pair = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now, path = tables.keep_at(pair.distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, old = state, path
        links = _small_star(_large_star(now).distinct()).distinct()
        now, path = tables.keep_at(links.coalesce(1 + state[0] // FILE_LINKS))
        tables.drop(old)
