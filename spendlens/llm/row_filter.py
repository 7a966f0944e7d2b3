"""Leaving out rows that a join can't match, before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter is a bitmap of so many words of 64 bits, whatever the number of keys.
WORDS = 1 << 18


def _bit(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(WORDS * 64))


def flag_possible(rows: DataFrame, keys: list[str], found: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: false where ``found`` surely has no row of equal ``keys``.

    ``found`` is hashed to a bitmap of fixed size, which is broadcast. Rows
    that share a bit by chance are flagged too, so an exact join has to follow.
    The keys' types have to be equal on both sides.
    """
    bits = found.select(_bit(keys).alias("_bit"))
    mask = F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    words = bits.groupBy(F.expr("_bit div 64").alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    marked = rows.withColumn("_bit", _bit(keys)).withColumn("_of", F.expr("_bit div 64"))
    marked = marked.join(F.broadcast(words), F.col("_of") == F.col("_word"), "left")
    return marked.withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))).drop("_bit", "_of", "_word", "_bits")


def possible(rows: DataFrame, keys: list[str], found: DataFrame) -> DataFrame:
    """``rows`` without those that surely have no match in ``found``."""
    return flag_possible(rows, keys, found, "_possible").where("_possible").drop("_possible")


def without(rows: DataFrame, keys: list[str], found: DataFrame) -> DataFrame:
    """``rows`` without a match in ``found``; only those that may have one are shuffled."""
    flagged = flag_possible(rows, keys, found, "_possible")
    rest = flagged.where("_possible").join(found.select(*keys), keys, "left_anti").select(rows.columns)
    return flagged.where("not _possible").select(rows.columns).union(rest)
