"""Synthetic tables: domains, uniqueness, resolution and partition independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import synthetic


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_seed_customers_domains_and_determinism(spark):
    df = synthetic.synthetic_customers(spark, 3000, "seed", 7)
    stats = df.agg(F.min("age"), F.max("age"), F.countDistinct("customer_id"), F.countDistinct("state")).first()
    assert tuple(stats) == (18, 70, 3000, 27)
    assert df.where("name = '' OR email = '' OR name IS NULL").count() == 0
    assert {r.state for r in df.select("state").distinct().collect()} == set(synthetic.SEED_STATES)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synthetic.synthetic_customers(spark, 3000, "seed", 7).repartition(5)
        assert _rows(again) == _rows(df)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    other = synthetic.synthetic_customers(spark, 3000, "seed", 8)
    assert _rows(other) != _rows(df)


def test_live_customers_ids_and_ranges(spark):
    df = synthetic.synthetic_customers(spark, 12345, "live", 1)
    ids = {r.customer_id for r in df.where("customer_id IN ('CLI0001', 'CLI12345')").collect()}
    assert ids == {"CLI0001", "CLI12345"}
    stats = df.agg(F.min("age"), F.max("age")).first()
    assert tuple(stats) == (18, 80)
    assert {r.state for r in df.select("state").distinct().collect()} <= set(synthetic.LIVE_STATES)


def test_transactions_resolve_and_are_reproducible(spark):
    customers = spark.createDataFrame([(f"c{i}",) for i in range(37)] + [(None,), ("c1",)], "customer_id string")
    tx = synthetic.synthetic_transactions(spark, customers, 5000, "seed", 3, "2024-06-30")
    assert tx.count() == 5000 and tx.select("transaction_id").distinct().count() == 5000
    assert tx.join(customers, "customer_id", "left_anti").count() == 0
    assert tx.select("customer_id").distinct().count() == 37
    stats = tx.agg(F.min("amount"), F.max("amount"), F.min("date"), F.max("date")).first()
    assert stats[0] >= 10.0 and stats[1] <= 1000.0
    assert str(stats[2]) >= "2023-07-02" and str(stats[3]) <= "2024-06-30"
    assert tx.where("round(amount, 2) != amount").count() == 0
    again = synthetic.synthetic_transactions(spark, customers.repartition(7), 5000, "seed", 3, "2024-06-30")
    assert _rows(again) == _rows(tx)


def test_live_transactions_have_uuid4_ids(spark):
    customers = spark.createDataFrame([("CLI0001",), ("CLI0002",)], "customer_id string")
    tx = synthetic.synthetic_transactions(spark, customers, 500, "live", 3, "2024-06-30")
    pattern = "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    assert tx.where(~F.col("transaction_id").rlike(pattern)).count() == 0
    assert tx.select("transaction_id").distinct().count() == 500
    assert {r.city for r in tx.select("city").distinct().collect()} <= set(synthetic.LIVE_CITIES)
    assert str(tx.agg(F.min("date")).first()[0]) >= "2024-06-01"


@pytest.mark.parametrize("profile, ages, states", [("seed", (18, 70), synthetic.SEED_STATES), ("live", (18, 80), synthetic.LIVE_STATES)])
def test_every_allowed_value_appears_at_scale(spark, profile, ages, states):
    df = synthetic.synthetic_customers(spark, 100_000, profile, 11)
    got_ages = {r.age for r in df.select("age").distinct().collect()}
    got_states = {r.state for r in df.select("state").distinct().collect()}
    assert got_ages == set(range(ages[0], ages[1] + 1))
    assert got_states == set(states)
    assert df.select("customer_id").distinct().count() == 100_000
