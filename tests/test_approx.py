"""Approximate operators checked against exact brute-force answers."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from spendlens.operators import approx, messages
from spendlens.sources.tables import read_table
from spendlens.sources.topics import TopicLog


def test_distinct_customers_within_five_percent(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.01"), "transaction_rows")
    got = {(r.year, r.month): r.customers for r in approx.approx_distinct_customers_by_month(rows).collect()}
    exact_df = rows.where("id_cliente IS NOT NULL AND id_cliente != '' AND data RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'")
    exact_df = exact_df.where(F.call_function("try_to_date", F.col("data"), F.lit("yyyy-MM-dd")).isNotNull())
    exact = {(r.y, r.m): r.n for r in exact_df.groupBy(F.year(F.to_date("data")).alias("y"), F.month(F.to_date("data")).alias("m")).agg(F.countDistinct("id_cliente").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, data_root):
    log = TopicLog.table(os.path.join(data_root, "sf0.01")).read(spark)
    d = messages.decoded_transactions(log)
    got = {r.category: r for r in approx.approx_quantiles(d, "category", "amount").collect()}
    values = {}
    for r in d.where("amount IS NOT NULL AND NOT isnan(amount)").collect():
        values.setdefault(r.category, []).append(r.amount)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].amount_count == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            ranks = [i for i, v in enumerate(vs) if v == est]
            assert ranks, (cat, q)
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitter_summary_error_bound(spark):
    rnd = random.Random(5)
    weights = Counter()
    batches = []
    for b in range(4):
        rows = []
        for _ in range(3000):
            c = f"c{int(rnd.paretovariate(1.2)) % 900}"
            w = round(rnd.uniform(10, 1000), 2)
            weights[c] += w
            rows.append((c, w))
        batches.append(rows)
    summary = None
    capacity = 50
    for rows in batches:
        summary = approx.merge_heavy_hitters(summary, spark.createDataFrame(rows, "customer_id string, weight double"), "customer_id", capacity)
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    est = {r.customer_id: r.weight for r in summary.collect()}
    total = sum(weights.values())
    assert len(est) <= capacity
    assert abs(summary.first().total - total) < 1e-6 * total
    for c, w in weights.items():
        assert 0 <= w - est.get(c, 0.0) <= total / (capacity + 1) + 1e-6
