"""Tokens, scores, near duplicates and packing of texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import corpus_pipeline
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import bpe, host_rules, near_text, packing, quality_model, subword_lm, toxicity, words
from spendlens.llm.queries import tokenizer_file
from spendlens.operators.components import components
from spendlens.sources.run_tables import RunTables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \n\t", "one", "One  two\u00a0three", "a b c " * 40, "x" * 3000, "é\u2028ñ 中文 😀", "same text here",
    "same text here", "it's '' 'Re\r\n\r\n  end ", "A\x00b <|endoftext|> c", "word " * 5000,
]
SCHEMA = "doc_id bigint, text string, source string, id string, component string, label int"


def frame(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(k, text, None if k % 3 else "host", "x", None, 5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_bytes(bpe.read_file(tokenizer_file("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def expected_encoding(vocabulary):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aabcdes' \n\t\u00a0é中😀1!"), max_size=40), at=st.integers(0, 40), new=st.binary(max_size=4))
def test_encoding_appends_and_edits(vocabulary, expected_encoding, text, at, new):
    encoded = np.frombuffer(bpe.TextEncoder(vocabulary)(text), "<u4")
    assert encoded.tolist() == expected_encoding.encode_ordinary(text)
    assert vocabulary.decode(encoded) == text.encode()
    data, at = text.encode(), min(at, len(text.encode()))
    table = bpe.PrefixTable(vocabulary, data[:at])
    table.append(data[at:])
    assert table.last == bpe.PrefixTable(vocabulary, data).last
    table.replace(at, min(len(data), at + 2), new)
    assert table.data == data[:at] + new + data[at + 2 :]
    assert table.last == bpe.PrefixTable(vocabulary, table.data).last


def test_encode_and_decode_round_trip(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = bpe.decode(bpe.encode(frame(spark, ODD_TEXTS), ranks), ranks).collect()
    assert {r.doc_id: r.decoded.decode() for r in rows} == {k: text or "" for k, text in enumerate(ODD_TEXTS)}
    assert bpe.encode(frame(spark, []), ranks).count() == 0


def test_word_hashes_tell_words_apart():
    texts = ["The the THE", "a\tb\x0bc", "", "É é", "x" * 5000 + " y"]
    hashes = {}
    for first, count, found in words.slices(pa.array(texts), slice_bytes=10):
        for k in range(count):
            own = found.hashes[found.bounds[k] : found.bounds[k + 1]].tolist()
            expected = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(texts[first + k])]
            assert len(own) == len(expected)
            for word, value in zip(expected, own):
                assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)


def test_hashing_words_takes_little_memory_however_many_texts_come_at_once():
    texts = pa.array(["several words of a text " * 80] * 4000)
    tracemalloc.start()
    assert sum(len(found.hashes) for _, _, found in words.slices(texts)) == 4000 * 400
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 25_000_000


def shingle_set(text, size):
    found = WORD.findall((text or "").lower())
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    return group


@pytest.mark.parametrize("task_shingles", [8_000_000, 400])
def test_near_duplicates_equal_brute_force(spark, task_shingles):
    rng = np.random.default_rng(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{n}" for n in rng.integers(0, 500, 60)]
        for _ in range(8):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 6)):
                copy[at] = f"v{rng.integers(0, 99)}"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 2) for t in texts]
    links = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    expected = groups_of(links, range(len(texts)))
    rows = near_text.near_duplicates(frame(spark, texts), shingle_words=2, task_shingles=task_shingles).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in enumerate(sets)}
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)


def test_ids_are_broadcast_only_within_the_size_limit(spark, monkeypatch):
    plans, with_sets = [], near_text._with_sets

    def noted(docs, size):
        plans.append(docs._jdf.queryExecution().toString())
        return with_sets(docs, size)

    monkeypatch.setattr(near_text, "_with_sets", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert near_text.near_duplicates(frame(spark, ["a b c d e f", "a b c d e f g"])).count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 1 and "Join" in plans[0] and "BroadcastHashJoin [id#" not in plans[0]


def test_near_duplicates_of_nothing(spark):
    assert near_text.near_duplicates(frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, n) for n in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "x bigint, y bigint"), RunTables(spark, "test")).collect()
    expected = groups_of(links, {n for link in links for n in link})
    assert sorted((r.node, r.component) for r in found) == sorted(expected.items())


def test_few_links_are_written_in_one_file(spark):
    links = spark.range(2000).selectExpr("id + 1 x", "id - id % 4 y").repartition(4)
    assert len(components(links, RunTables(spark, "test")).inputFiles()) == 1


def test_host_rules_measures_and_verdicts(spark):
    texts = [*ODD_TEXTS, "p q r s p q r t\nline\nline\n \nline", "| # $ " * 30 + " ".join(f"w{k}" for k in range(60))]
    texts.append(" ".join(f"clean{k}" for k in range(80)))
    rows = {r.doc_id: r for r in host_rules.judge(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        found = WORD.findall(text or "")
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {i + j for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert rows[k].n_words == len(found)
        assert rows[k].word_chars == sum(map(len, found))
        assert rows[k].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert rows[k].n_dup_lines == len(lines) - len(set(lines))
        assert rows[k].n_repeat_words == len(covered)
        assert rows[k].base_failed == (len(found) < 50 or 2 * len(covered) > len(found))
    assert rows[len(texts) - 1].kept and not rows[0].kept
    assert host_rules.judge(frame(spark, [])).count() == 0


def test_stages_judge_each_row_by_itself(spark):
    good, other = (" ".join(f"{start}{k}" for k in range(60)) for start in ("word", "text"))
    rows = [(1, good), (1, good), (2, "too short"), (2, other), (None, "too short"), (None, good), (0, good + " end")]
    docs = spark.createDataFrame([(k, text, "host") for k, text in rows], "doc_id bigint, text string, source string")
    passed = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert sorted(r.text for r in passed.collect()) == sorted(text for _, text in rows if text != "too short")
    left = corpus_pipeline.drop_near_duplicates(spark, passed, "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(0, good + " end"), (2, other)]


def test_packing_keeps_every_token_once(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack(frame(spark, ODD_TEXTS), tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for k, text in enumerate(ODD_TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[k], key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64 and len(end) <= sum(r.length for r in rows) / 64 + 2
    assert packing.pack(frame(spark, []), tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("most", [3, 1000])
def test_json_encoder_encodes_a_shared_part_once(most, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder, tokenizer = packing.JsonEncoder(packing.read_file(path), most), Tokenizer.from_file(path)
    encoded, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: encoded.extend(parts.to_pylist()) or encode(parts))
    texts = [*ODD_TEXTS, "One fjordling, two fjordling.", "A fjordling\nand\u2003\n\n fjordling", "'sx\u00a0 \nit's", "end. \n"]
    for _ in range(2):
        found = list(encoder(pa.array(texts)))
        assert found == [np.array(tokenizer.encode(x or "", add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    assert encoded.count(b" fjordling") == 1 or most == 3
    assert {part for part in encoded if b"fjordling" in part} == {b" fjordling", "\nand\u2003\n\n fjordling".encode()}


def test_plan_is_near_the_bound():
    counts = np.zeros(101, np.int64)
    np.add.at(counts, np.random.default_rng(3).integers(1, 101, 3000), 1)
    patterns = packing.plan(counts, 100)
    packed = np.zeros(101, np.int64)
    for pattern, uses in patterns.items():
        assert sum(length * times for length, times in pattern) <= 100
        for length, times in pattern:
            packed[length] += times * uses
    assert (packed == counts).all()
    assert sum(patterns.values()) <= 1.01 * (counts * np.arange(101)).sum() / 100


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b" ab"]
    lattice = subword_lm.Lattice(pieces, np.log([0.2, 0.5, 0.1, 0.2, 0.3, 0.3]), np.log(0.4))

    def total(rest):
        return 1.0 if not rest else sum(
            np.exp(w) * total(rest[len(p) :]) for p, w in zip(pieces, lattice.log_weights) if rest.startswith(p)
        )

    texts = ["a", "ab", "abab", "bba"]
    found = lattice.log_probability(pa.array(texts, pa.large_string()))
    assert np.allclose(np.exp(found), [0.4 * total(b" " + t.encode()) for t in texts])
    # Every word begins with one piece, and its pieces cover its bytes and the space.
    counts = lattice.expected_counts(pa.array(texts, pa.large_string()))
    assert np.isclose(counts[lattice.begins].sum(), len(texts))
    assert np.isclose((counts * [len(p) for p in pieces]).sum(), sum(len(t) + 1 for t in texts))


def test_document_probabilities(spark):
    texts = [*ODD_TEXTS, "the cat sat", "the cat ran", "the cat sat on the mat"]
    train = F.col("doc_id") != len(texts) - 1
    rows = {r.doc_id: r for r in subword_lm.score(frame(spark, texts), train, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    tokens = [[w.lower() for w in WORD.findall(t or "")] + [None] for t in texts]
    counts = Counter(w for own in tokens[:-1] for w in own)
    n, distinct = sum(counts.values()), len(counts)
    for k, own in enumerate(tokens):
        assert (rows[k].n_tokens, rows[k].train_tokens) == (len(own), n)
        assert rows[k].n_known == sum(counts[w] > 0 for w in own)
        assert rows[k].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + distinct + 1)) for w in own))
        assert np.isfinite(rows[k].score) and rows[k].score < 0
    assert subword_lm.score(frame(spark, []), train, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_labels(spark, data_root, label):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    if label == "quality":
        scored = quality_model.score_quality(docs, labels.where(~held_out)).withColumn("found", F.col("predicted") == 1)
    else:
        scored = toxicity.score_toxicity(docs, labels.where(~held_out)).drop("toxic").withColumn("found", F.col("p_toxic") >= 0.5)
    rows = scored.join(labels, "doc_id").where(held_out).select("found", label).collect()
    assert sum(r.found == bool(r[1]) for r in rows) >= 0.93 * len(rows)


def test_rare_toxic_words_are_learned(spark):
    # Made-up words; each occurs in three of 7,500 labelled documents.
    texts = [f"{'abcde'[k % 5] * 9} it is" if k < 15 else f"it is day{k % 50}" for k in range(7500)]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 15).alias("toxic"))
    found = toxicity.score_toxicity(docs, labels).where("toxic")
    assert sorted(r.doc_id for r in found.collect()) == list(range(15))


def test_classifiers_without_labels_and_on_odd_texts(spark):
    docs, labels = frame(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert not any(r.toxic for r in toxicity.score_toxicity(docs, labels).collect())
    scores = [r.score for r in quality_model.score_quality(docs, labels).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
