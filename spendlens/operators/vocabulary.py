"""Spending categories of the export and the live feed under common names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import amount_cents, double_cents, fold_text
from spendlens.operators.messages import decoded_transactions

#: Reporting categories and the folded spellings that belong to them.
REPORTING_CATEGORIES = {
    "Alimentação": ["alimentacao", "mercado", "supermercado", "restaurante", "lanchonete"],
    "Transporte": ["transporte", "combustivel"],
    "Saúde": ["saude", "farmacia"],
    "Vestuário": ["vestuario", "roupas"],
    "Eletrônicos": ["eletronico", "eletronicos"],
    "Lazer": ["lazer"],
    "Educação": ["educacao"],
}


def category_vocabulary_mapping(
    transaction_rows: DataFrame, log: DataFrame, categories: dict[str, list[str]] = REPORTING_CATEGORIES
) -> DataFrame:
    """Each folded category spelling with its reporting category and its
    lines and spend in the export and in the live feed.

    The live feed is the unkeyed part of the transaction topic; keyed messages
    repeat the export. ``reporting_amount`` is the spend of the whole
    reporting category in both.
    """
    export = transaction_rows.select(F.lit("csv").alias("side"), F.col("categoria").alias("category"), amount_cents("valor").alias("cents"))
    live = decoded_transactions(log.where("key is null"), with_object_flag=True).where("is_object")
    live = live.select(F.lit("live").alias("side"), "category", double_cents("amount").alias("cents"))
    # Spellings are few next to lines, so they are folded after a first count.
    spelt = export.unionByName(live).groupBy("side", "category").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))

    def total(column: str, side: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    names = [F.lit(x) for name, spellings in categories.items() for spelling in spellings for x in (spelling, name)]
    folded = (
        spelt.groupBy(fold_text("category").alias("folded"))
        .agg(*[total(c, s).alias(f"{s}_{c}") for s in ("csv", "live") for c in ("n", "cents")])
        .withColumn("reporting_category", F.try_element_at(F.create_map(*names), F.col("folded")))
    )
    # At most one row for each reporting category, and one for none.
    sums = folded.groupBy(F.col("reporting_category").alias("_name")).agg(F.sum(F.col("csv_cents") + F.col("live_cents")).alias("_sum"))
    return folded.join(F.broadcast(sums), F.col("reporting_category").eqNullSafe(F.col("_name"))).select(
        "folded",
        "reporting_category",
        F.col("csv_n").cast("long").alias("csv_count"),
        F.col("csv_cents").cast("double").alias("csv_amount"),
        F.col("live_n").cast("long").alias("live_count"),
        F.col("live_cents").cast("double").alias("live_amount"),
        F.col("_sum").cast("double").alias("reporting_amount"),
    )
