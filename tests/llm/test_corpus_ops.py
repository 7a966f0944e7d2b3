"""Proofs of a table's content, removal of repeated text and ranked search, each against a plain version.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.llm import merkle, repeated_text, suffixes, term_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, lang string, key string, first int, tree string"


def frame(spark, texts, langs=("en",)):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(k if k % 7 else None, text, langs[k % len(langs)], "x", 1, None) for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 7, 9, 65, 513, 4200])
def test_every_proof_leads_to_the_root(spark, n):
    langs = ["en", "en", "en", None, "é"]
    docs = frame(spark, [None if k % 11 == 0 else f"text {k // 3}" for k in range(n)], langs)
    leaf = merkle.row_hash(F.col("doc_id"), F.col("text"))
    found = merkle.manifest(docs, leaf, tree="lang", order="doc_id", carry={"key": F.col("text")})
    rows = found.select("doc_id", "leaf", "subroot", "root", merkle.fold(F.col("leaf"), F.col("proof")), "proof", "key").collect()
    parts = {}
    for row in docs.collect():
        hashed = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.text)))
        parts.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id, hashed))
    roots = {lang: plain_root([h for _, _, h in sorted(leaves, key=lambda x: (x[0], x[1] or 0, x[2]))]) for lang, leaves in parts.items()}
    root = plain_root([roots[lang] for lang in sorted(roots, key=lambda lang: (lang is not None, (lang or "").encode()))])
    assert len(rows) == n
    assert {row.subroot for row in rows} == set(roots.values())
    assert all(row.root == root == row[4] for row in rows)
    assert sorted(row.leaf for row in rows) == sorted(h for leaves in parts.values() for _, _, h in leaves)


def test_manifest_of_an_empty_table(spark):
    docs = frame(spark, ["a"]).where("false")
    assert merkle.manifest(docs, merkle.row_hash(F.col("text")), tree="lang", order="doc_id").collect() == []


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("ab\x00é", max_size=30), max_size=6), length=st.integers(1, 12))
def test_repeated_strings_equal_counts(texts, length):
    texts = [text.encode() for text in texts]
    counts = Counter(text[k : k + length] for text in texts for k in range(len(text) - length + 1))
    expected = [k + length <= len(text) and counts[text[k : k + length]] > 1 for text in texts for k in range(len(text) + 1)]
    data = np.frombuffer(b"".join(text + b"\xff" for text in texts), np.uint8)
    assert suffixes.repeated_strings(data, length).tolist() == expected


def plain_removal(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    counts = Counter(text[k : k + length] for text in texts for k in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        out.append((bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\x01+", bytes(gone)))))
    return out


def test_pieces_of_repeated_keys_are_found_in_one_shuffle(spark):
    rows = [(1, 0, 0, 9, 5, False, 50), (2, 0, 7, 9, 5, False, 50), (3, 0, 0, 9, 5, False, 51), (4, 0, 0, 9, 6, False, 60), (4, 0, 9, 9, 7, True, 70)]
    cut = spark.createDataFrame(rows, "id bigint, mark int, first bigint, n int, key bigint, twice boolean, hash bigint")
    found = repeated_text._repeated_keys(cut)
    columns = ["id", "key", "entered", "copied", "pieces", "within"]
    expected = [(1, 5, True, True, 2, False), (2, 5, False, True, 2, False), (3, 5, True, False, 2, False), (4, 7, True, False, 1, True)]
    assert sorted(map(tuple, found.select(columns).collect())) == expected
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("length", [50, 200, 500])
def test_keys_occur_once_in_text_without_repeats(length):
    data = np.frombuffer("".join(random.Random(length).choices("abcdefgh ", k=60_000)).encode(), np.uint8)
    keys = np.concatenate([piece[3] for piece in repeated_text._pieces(data, np.array([0, 20_000, 60_000]), length)])
    assert len(keys) == len(set(keys.tolist())) > 100


@pytest.mark.parametrize("crowd", [None, 3])
@pytest.mark.parametrize("length", [50, 200])
def test_repeated_text_is_removed(spark, monkeypatch, length, crowd):
    if crowd:  # keys with more pieces than this are counted string by string
        monkeypatch.setattr(repeated_text, "MOST", repeated_text.BATCH + crowd * (repeated_text.STRINGS + length))
    chance = random.Random(length)

    def word() -> str:
        return "".join(chance.choices("abcdefghiklé", k=5))

    passage, other = (" ".join(word() for _ in range(n)) for n in (60, 36))
    texts = [None, "", "short", "ab" * 400, "x" * 900, passage, passage, passage.upper()]
    for _ in range(30):
        cut = chance.randrange(100)
        texts.append(" ".join([word() * 3, passage[cut : cut + chance.randrange(300)], word() * 9, other, word()]))
    found = repeated_text.remove_repeated(frame(spark, texts), length)
    got = [(row.doc_id, bytes(row.kept), len(row.spans)) for row in found.collect()]
    expected = plain_removal([(text or "").encode() for text in texts], length)
    assert sorted(got, key=repr) == sorted(((k if k % 7 else None, *row) for k, row in enumerate(expected, 1)), key=repr)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", 12)  # several blocks of items
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    chance = random.Random(3)
    words = ["One", "two", "été", "x1", "a", "中文", "One-two", "b_c", "\x7f", "TWO", "É"]
    texts = [None, "", "--", "a " * 5000, *(" ".join(chance.choices(words, k=chance.randrange(1, 30))) for _ in range(80))]
    items = [None, "", "one one TWO", "été x1 É", "中文 a a", "nowhere", "b c one-two"]
    split = [term.findall((text or "").translate(LOWER)) for text in texts]
    n_docs, n_terms = sum(map(bool, split)), sum(map(len, split))
    held = Counter(t for terms in split for t in set(terms))
    expected = []
    for number, item in enumerate(items):
        scores = []
        for k, terms in enumerate(split, 1):
            m = 75 + 25 * len(terms) * n_docs // n_terms
            score = 0
            for t in term.findall((item or "").translate(LOWER)):
                idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += idf * (10**9 * terms.count(t) // (1000 * terms.count(t) + 12 * m))
            if score > 0:
                scores.append((-score, k % 7 == 0, k))
        expected += [(number, rank, None if missing else k, -score) for rank, (score, missing, k) in enumerate(sorted(scores)[:5], 1)]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = term_search.search(frame(spark, texts), asked, top=5)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert term_search.search(frame(spark, texts).where("false"), asked).collect() == []
    assert term_search.search(frame(spark, texts), asked.where("false")).collect() == []
