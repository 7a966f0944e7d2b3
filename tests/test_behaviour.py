"""Reports on how customers buy equal plain computations. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from spendlens.operators import behaviour
from tests.fixtures import transactions


@pytest.fixture(scope="module")
def lines():
    chance = random.Random(11)
    start = dt.date(2023, 12, 20)
    rows = []
    for k in range(900):
        who = chance.choice(["7"] * 9 + ["1", "2", "3", "4", "", None, "07"])
        day = str(start + dt.timedelta(days=chance.randrange(90) // 3 * 3))
        day = chance.choice([day] * 12 + [None, "2024-1-5", "2023-02-29"])
        amount = chance.choice([f"{chance.randrange(2000) / 100 + 50:.2f}"] * 9 + ["9000", " 12.345 ", "R$ 1", None, "-70.5", "1e3"])
        category = chance.choice(["Saúde", "saude ", "food", "tech", "tech", "toys" if chance.random() < 0.05 else "food", " ", None])
        rows.append((str(k), who, day, amount, category, "Recife"))
    return rows + rows[:40]


def day_of(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def cents_of(text):
    known = {"9000": 900000, " 12.345 ": 1235, "R$ 1": None, None: None, "-70.5": -7050, "1e3": None}
    return known[text] if text in known else round(float(text) * 100)


def test_moving_spend_counts_calendar_days(spark, lines):
    daily = defaultdict(int)
    for _, _, day, amount, category, _ in lines:
        if day_of(day):
            daily[category, day_of(day)] += cents_of(amount) or 0

    def spend(category, day, first, last):
        return sum(daily.get((category, day + dt.timedelta(days=k)), 0) for k in range(first, last + 1)) / 100

    expected = {(c, d): (daily[c, d] / 100, spend(c, d, -6, 0), spend(c, d, -13, -7)) for c, d in list(daily)}
    found = behaviour.category_moving_spend(transactions(spark, lines)).collect()
    assert {(row.category, row.day): tuple(row[2:]) for row in found} == {key: pytest.approx(row) for key, row in expected.items()}
    assert len(found) == len(expected)


def test_unusual_amounts_use_exact_medians(spark, lines):
    amounts = defaultdict(list)
    for number, who, _, amount, _, _ in set(lines):
        if who and cents_of(amount) is not None:
            amounts[who].append((number, cents_of(amount)))
    expected = set()
    for who, bought in amounts.items():
        middle = median(c for _, c in bought)
        typical = median(abs(c - middle) for _, c in bought)
        if len(bought) >= 10:
            expected |= {(n, who, c / 100, middle / 100, typical / 100) for n, c in bought if abs(c - middle) > 10 * typical}
    found = behaviour.unusual_amounts(transactions(spark, lines)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 20


@pytest.mark.parametrize("width", [1, 3, 100])
def test_middle_values_in_any_ranges(spark, width):
    chance = random.Random(width)
    counts = {k: Counter(chance.randrange(-20, 20) for _ in range(chance.randrange(1, 30))) for k in range(40)}
    rows = [(k, value, n) for k, count in counts.items() for value, n in count.items()]
    found = behaviour.middle_sums(spark.createDataFrame(rows, "k int, value long, n long"), "k", width).collect()
    assert {row.k: (row.total, row.middle / 2) for row in found} == {k: (c.total(), median(c.elements())) for k, c in counts.items()}


@pytest.mark.parametrize("percent", [1, 20])
def test_categories_bought_together_equal_counting(spark, lines, percent):
    baskets = defaultdict(set)
    for _, who, day, _, category, _ in lines:
        if who and day_of(day) and category and category.strip():
            baskets[who, day[:7]].add({"Saúde": "saude", "saude ": "saude"}.get(category, category))
    counts = Counter(tuple(c) for basket in baskets.values() for n in range(1, 5) for c in combinations(sorted(basket), n))
    total, expected = len(baskets), {}
    for group, n in counts.items():
        if len(group) > 1 and n * 100 >= total * percent:
            chance = 1.0
            for category in group:
                chance *= counts[category,] / total
            expected[group] = (n, pytest.approx(n / total), pytest.approx(n / total / chance))
    found = behaviour.categories_bought_together(transactions(spark, lines), percent).collect()
    assert {tuple(row.categories): tuple(row[1:]) for row in found} == expected and expected


def test_buyers_of_any_range_from_monthly_summaries(spark):
    chance = random.Random(5)
    rows = [(str(k), str(chance.randrange(30_000)), f"2024-{chance.randrange(1, 5):02}-10", "1", "a", "b") for k in range(40_000)]
    seen = defaultdict(set)
    for _, who, day, *_ in rows:
        seen[dt.date.fromisoformat(day[:7] + "-01")].add(who)
    found = behaviour.buyers_by_range(behaviour.monthly_buyers(transactions(spark, rows + rows[:500]))).collect()
    assert len(found) == 10
    for row in found:
        exact = len(set().union(*(who for month, who in seen.items() if row.from_month <= month <= row.to_month)))
        assert abs(row.customers - exact) <= 0.05 * exact
