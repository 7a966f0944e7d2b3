"""Reports and joins on hand-made edge cases, with exact expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import enrich
from spendlens.operators.prepare import typed_customers, typed_transactions
from tests import fixtures


@pytest.fixture(scope="module")
def cust(spark):
    return typed_customers(fixtures.customers(spark))


@pytest.fixture(scope="module")
def tx(spark):
    return typed_transactions(fixtures.transactions(spark))


def test_age_bands_follow_bounds_and_null(cust):
    got = {r.customer_id: r.age_band for r in cust.collect()}
    assert got == {"1": "jovem", "2": "adulto", "3": "adulto", "4": "idoso", "5": "idoso", "6": "jovem"}


def test_age_text_rules(spark):
    rows = [(str(i), "n", a, "e", "SP") for i, a in enumerate(["45.0", " 33", "-1", "n/d", "", "134", "99999999999"])]
    got = [(r.age, r.age_band) for r in typed_customers(fixtures.customers(spark, rows)).orderBy("customer_id").collect()]
    assert got == [(None, "idoso"), (33, "adulto"), (-1, "jovem"), (None, "idoso"), (None, "idoso"), (134, "idoso"), (None, "idoso")]


def test_age_band_parameters(spark, cust):
    from spendlens.functions.parsing import age_band

    got = {r.customer_id: r.b for r in cust.select("customer_id", age_band("age", (20, 40), ("a", "b", "c"), "u").alias("b")).collect()}
    assert got == {"1": "b", "2": "b", "3": "c", "4": "c", "5": "u", "6": "a"}


def test_amount_text_rules(spark):
    values = [" 12.345 ", "1.234,50", "R$ 20,00", "NaN", "-5", "+7.5", "", None, "10.005", ".5", "5."]
    rows = [(str(i), "1", "2024-01-01", v, "c", "x") for i, v in enumerate(values)]
    got = [(r.amount, None if r.cents is None else str(r.cents)) for r in typed_transactions(fixtures.transactions(spark, rows)).orderBy(F.col("transaction_id").cast("int")).collect()]
    assert got == [
        (12.345, "12.35"),
        (None, None),
        (None, None),
        (None, None),
        (-5.0, "-5.00"),
        (7.5, "7.50"),
        (None, None),
        (None, None),
        (10.005, "10.01"),
        (None, None),
        (None, None),
    ]


def test_strict_dates(spark):
    good = ["2024-02-29"]
    bad = ["2023-02-29", "2024-1-5", "05/01/2024", "2024-01-05 10:00:00", "", None, "20240105", "2024-13-01", " 2024-01-05", "2024-01-05\n"]
    rows = [(str(i), "1", d, "1", "c", "x") for i, d in enumerate(good + bad)]
    got = [r.date for r in typed_transactions(fixtures.transactions(spark, rows)).orderBy(F.col("transaction_id").cast("int")).collect()]
    assert str(got[0]) == "2024-02-29"
    assert got[1:] == [None] * len(bad)


def test_join_keeps_matching_pairs_only(tx, cust):
    got = sorted(r.transaction_id for r in enrich.enriched_transactions(tx, cust).collect())
    assert got == ["t1", "t2", "t3", "t4", "t5", "t6"]


def test_high_value_is_strictly_above_threshold(tx, cust):
    assert [r.transaction_id for r in enrich.high_value_transactions(tx, cust).collect()] == ["t2"]


def test_skew_safe_join_equals_plain_join(spark):
    from spendlens.operators.joins import skew_safe_join

    facts = spark.range(0, 3000).selectExpr("CAST(IF(id % 3 = 0, 7, id % 50) AS STRING) AS k", "id")
    dim = spark.createDataFrame([(str(i), i) for i in range(40)] + [("7", 700)], "k string, v long")
    for how in ("inner", "left", "left_anti", "left_semi"):
        salted = sorted(tuple(r) for r in skew_safe_join(facts, dim, "k", how, hot_share=0.05).collect())
        plain = sorted(tuple(r) for r in facts.join(dim, "k", how).collect())
        assert salted == plain, how
