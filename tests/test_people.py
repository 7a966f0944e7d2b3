"""Linked customer ids equal those found by comparing all pairs. All names and emails are made up for the tests."""

from __future__ import annotations

import random
import unicodedata
from itertools import combinations

from spendlens.operators import people
from tests.fixtures import customers, transactions


def fold(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.strip()) if unicodedata.category(c)[0] != "M")
    return bare.lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def mistyped(chance, name):
    for _ in range(chance.randrange(4)):
        at = chance.randrange(len(name) + 1)
        name = name[:at] + chance.choice(["", "", "x", "é", "Z"]) + name[at + chance.randrange(2) :]
    return name


def expected_people(lines):
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    known = [(who, fold(name), fold(email)) for who, name, _, email, _ in lines if all(x and x.strip() for x in (who, name, email))]
    for (a, name_a, email_a), (b, name_b, email_b) in combinations(known, 2):
        if email_a == email_b and edits(name_a, name_b) <= 2:
            low, high = sorted((top(a), top(b)))
            above[high] = low
    groups = {}
    for who in {who for who, _, _ in known}:
        groups.setdefault(top(who), set()).add(who)
    return {who: (first, len(ids)) for first, ids in groups.items() if len(ids) > 1 for who in ids}


def test_people_equal_all_pairs(spark):
    chance = random.Random(1)
    base = ["Ana", "Li", "João da Silva", "Maria  Conceição", "Térlu Minaís de Albuquerque e Souza Prado Z", "Beatriz " * 9, "中文 名字"]
    lines = []
    for k in range(220):
        email = chance.choice(["a@mail.example"] * 3 + [" A@Mail.example", "b@mail.example", "ç@mail.example", None, " "])
        name = chance.choice([mistyped(chance, chance.choice(base))] * 12 + [None, " ", "X"])
        lines.append((chance.choice([f"{k:03}"] * 9 + ["007", " 7", "", None]), name, "30", email, "SP"))
    lines += [(f"n{k}", f"Cliente {k:03}", "30", "shared@mail.example", "SP") for k in range(0, 400, 37)]
    found = people.linked_customers(customers(spark, lines), transactions(spark, [])).collect()
    assert {r.customer_id: (r.person_id, r.id_count) for r in found} == expected_people(lines)
    assert len(found) == len({r.customer_id for r in found})
    assert all(r.person_amount is None for r in found)


def test_amounts_of_all_ids_are_added(spark):
    lines = [(who, name, "30", "a@mail.example", "SP") for who, name in [("2", "Ana Luz"), ("10", "ána lus"), ("3", "Rui"), ("4", "Rui Costa")]]
    bought = [("1", "2", None, " 1.005 ", None, None), ("1", "2", None, "1.005", None, None), ("2", "10", None, "x", None, None), ("3", "3", None, "9", None, None)]
    found = people.linked_customers(customers(spark, lines), transactions(spark, bought)).collect()
    assert sorted(map(tuple, found)) == [("10", "10", 2, 2.02), ("2", "10", 2, 2.02)]


def test_no_customers(spark):
    assert people.linked_customers(customers(spark, []), transactions(spark, [])).count() == 0
