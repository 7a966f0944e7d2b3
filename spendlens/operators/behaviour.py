"""How customers buy: moving spend, unusual amounts, categories bought together and distinct buyers.

All functions read transaction lines of the export (``transaction_rows``).
Amounts are exact cents until the result.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import amount_cents, blank_to_null, fold_text, strict_date
from spendlens.operators.joins import skew_safe_join


def category_moving_spend(transaction_rows: DataFrame, days: int = 7) -> DataFrame:
    """Spend of each category per day, over the ``days`` up to it, and over as many before these.

    Windows span calendar days, so days without purchases count as zero. Lines
    are added up per category and day before any window sees them.
    """
    lines = transaction_rows.select(F.col("categoria").alias("category"), strict_date("data").alias("day"), amount_cents("valor").alias("cents"))
    daily = lines.where("day is not null").groupBy("category", "day").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    by_day = Window.partitionBy("category").orderBy(F.unix_date("day"))

    def spend(first: int, last: int) -> Column:
        return F.coalesce(F.sum("cents").over(by_day.rangeBetween(first, last)), F.lit(0)).cast("double")

    return daily.select(
        "category",
        "day",
        F.col("cents").cast("double").alias("day_amount"),
        spend(1 - days, 0).alias("week_amount"),
        spend(1 - 2 * days, -days).alias("previous_week_amount"),
    )


def middle_sums(counts: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """(key, total, middle): per key the number of values and the sum of the two middle ones.

    ``counts`` has (key, value, n), ``value`` a whole number that occurs ``n``
    times. The middle is first looked for among ranges of ``width`` values, and
    only the one or two ranges that hold it are then sorted, so no task gets
    all values of a key with very many.
    """
    ranges = counts.withColumn("range", F.floor(F.col("value") / width)).groupBy(key, "range").agg(F.sum("n").alias("held"))
    whole = Window.partitionBy(key)
    ranges = ranges.withColumns({"upto": F.sum("held").over(whole.orderBy("range")), "total": F.sum("held").over(whole)})
    # Counted from 0, the middle values are those at (total - 1) div 2 and total div 2.
    ranges = ranges.withColumns({"low": F.expr("(total - 1) div 2"), "high": F.expr("total div 2")})
    chosen = ranges.where("upto > low and upto - held <= high").withColumn("before", F.col("upto") - F.col("held")).drop("upto", "held")
    inside = counts.withColumn("range", F.floor(F.col("value") / width)).join(chosen, [key, "range"])
    inside = inside.withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(key, "range").orderBy("value")))

    def value_at(place: str) -> Column:
        return F.max(F.when(F.expr(f"upto > {place} and upto - n <= {place}"), F.col("value")))

    return inside.groupBy(key).agg(F.max("total").alias("total"), (value_at("low") + value_at("high")).alias("middle"))


def unusual_amounts(transaction_rows: DataFrame, times: int = 10, least: int = 10) -> DataFrame:
    """Purchases that differ from their customer's median amount by more than ``times`` the typical deviation.

    The typical deviation is the median of the differences from the median.
    Repeated lines count once, and customers with fewer than ``least``
    purchases have no usual amount.
    """
    lines = transaction_rows.distinct().select(
        F.col("id_transacao").alias("transaction_id"),
        blank_to_null("id_cliente").alias("customer_id"),
        (amount_cents("valor") * 100).cast("long").alias("value"),
    )
    bought = lines.where("customer_id is not null and value is not null")
    counts = bought.groupBy("customer_id", "value").agg(F.count("*").alias("n"))
    # Sums of two middle values are twice the median, which keeps halves of a cent whole.
    usual = middle_sums(counts, "customer_id").where(F.col("total") >= least).select("customer_id", "middle")
    apart = F.abs(F.col("value") * 2 - F.col("middle"))
    gaps = counts.join(usual, "customer_id").groupBy("customer_id", apart.alias("value")).agg(F.sum("n").alias("n"))
    typical = middle_sums(gaps, "customer_id").select("customer_id", F.col("middle").alias("gap"))
    found = skew_safe_join(bought, usual.join(typical, "customer_id"), "customer_id")
    return found.where(apart * 2 > F.col("gap") * times).select(
        "transaction_id",
        "customer_id",
        (F.col("value") / 100).alias("amount"),
        (F.col("middle") / 200).alias("median_amount"),
        (F.col("gap") / 400).alias("typical_deviation"),
    )


def categories_bought_together(transaction_rows: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of categories that at least ``min_percent`` hundredths of all customers' months contain.

    ``lift`` compares a set's share of all months with what it would be if its
    categories were bought independently.
    """
    category, day = fold_text("categoria"), strict_date("data")
    lines = transaction_rows.select(blank_to_null("id_cliente").alias("customer_id"), F.trunc(day, "month").alias("month"), category.alias("category"))
    lines = lines.where("customer_id is not null and month is not null and category <> ''")
    baskets = lines.groupBy("customer_id", "month").agg(F.collect_set("category").alias("items")).select("items").persist()
    try:
        total = baskets.count()
        # A little less than the share, so that rounding loses no set; the exact bound follows.
        frequent = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    finally:
        baskets.unpersist()
    frequent = frequent.where(F.col("freq") * 100 >= total * min_percent).select(F.array_sort("items").alias("categories"), "freq")
    single = frequent.where(F.size("categories") == 1).select(F.col("categories")[0].alias("category"), F.col("freq").alias("own"))
    parts = frequent.where(F.size("categories") > 1).withColumn("category", F.explode("categories")).join(single, "category")
    sets = parts.groupBy("categories", "freq").agg(F.sort_array(F.collect_list(F.struct("category", "own"))).alias("parts"))
    support = F.col("freq") / total
    chance = F.aggregate("parts", F.lit(1.0), lambda product, part: product * part["own"] / total)
    return sets.select("categories", F.col("freq").alias("basket_count"), support.alias("support"), (support / chance).alias("lift"))


def monthly_buyers(transaction_rows: DataFrame, log_size: int = 14) -> DataFrame:
    """(month, buyers): a sketch of the distinct customers of each month.

    A sketch has at most about ``2**log_size`` bytes, however many customers
    it counts, and an error of under 1% with the default.
    """
    lines = transaction_rows.select(F.trunc(strict_date("data"), "month").alias("month"), blank_to_null("id_cliente").alias("customer_id"))
    found = lines.where("month is not null and customer_id is not null")
    return found.groupBy("month").agg(F.hll_sketch_agg("customer_id", F.lit(log_size)).alias("buyers"))


def buyers_by_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers of every range of months, from ``monthly_buyers`` alone.

    A range's sketch is that of the range one month shorter, joined with one more month.
    """
    months = summaries.agg(F.collect_set("month").alias("months"))
    pairs = summaries.join(F.broadcast(months)).withColumn(
        "from_month", F.explode(F.filter("months", lambda month: month <= F.col("month")))
    )
    so_far = Window.partitionBy("from_month").orderBy("month")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far))
    return pairs.select("from_month", F.col("month").alias("to_month"), estimate.cast("long").alias("customers"))
