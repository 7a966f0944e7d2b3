"""Web pages, URLs and embeddings. All pages, URLs and vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import near_vectors, page_text, url_filter
from spendlens.llm.queries import URL_RULES


def fits(rule, host, path):
    rule_host, slash, rule_path = rule.partition("/")
    return (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path)


def test_url_rules(spark):
    urls = [
        None, "", "no scheme", "http://Example.com/en/x?y#z", "http://www.example.com/en/1", "http://m.www.example.com/en/1",
        "https://a.net/es/1", "https://net/fr/", "https://a.net/de/es/", "http://example.com", "http://com/", "http://xcom/",
        "http://a.com?b=/en/", "ftp://a.example.com:80/en/", "http://a.com/en/", "http://user@example.com/en/", "http://", "x://y://z.com/",
    ]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    for row in url_filter.judge_urls(pages, URL_RULES).collect():
        rest = row.url.split("://", 1)[1] if row.url and "://" in row.url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        found = max((r for r in URL_RULES if fits(r[0], host.lower(), path)), key=lambda r: len(r[0]), default=(None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, *found)
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    (tmp_path / "index").write_bytes(url_filter.index_bytes(URL_RULES))
    index = url_filter.RuleIndex(str(tmp_path / "index"))
    assert index.longest(["www.example.com", "a.org"], ["/en/1", "/"]) == [("www.example.com/en/", "allow"), None]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<div class="site-header">My site</div><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<div class="post-content"><h1>A &amp; B</h1><p>First <b>bold</b>
  words of a long enough paragraph about many things.<br>Next line.<p>Short.</p>
<div class="advert">Buy now!</div><p>Last paragraph, with a <a href="#">link</a> in it.</p></div>
<div id="comments"><h3>Comments</h3><p>I liked this article a lot.</p></div>
<form><label>Your mail</label><button>Send</button></form><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(0, PAGE, "old"), (1, None, ""), (2, "", ""), (3, "<div", ""), (4, "<p>" * 3000, "")], "id int, html string, text string")
    found = {r.id: r.text for r in page_text.extract(pages).collect()}
    assert found[0].split("\n\n") == [
        "A & B",
        "First bold words of a long enough paragraph about many things. Next line.",
        "Short.",
        "Last paragraph, with a link in it.",
    ]
    assert found[1] == found[2] == found[4] == ""
    assert page_text.extract(pages.limit(0)).count() == 0


def test_pages_without_optional_tags(spark):
    cut = [PAGE, PAGE.replace("</head>", ""), PAGE.replace("</head><body>", ""), PAGE.replace("<head>", "").replace("</head>", "")]
    found = page_text.extract(spark.createDataFrame([(x,) for x in cut], "html string")).collect()
    assert len({r.text for r in found}) == 1 and found[0].text.startswith("A & B")
    assert not {"T", 'var a="'} & {x for r in found for x in r.text.split("\n\n")}


def test_pages_may_use_the_label_attribute(spark):
    pages = [PAGE, PAGE.replace('<div class="post-content">', '<div class="post-content" data-main="app">')]
    plain, marked = page_text.extract(spark.createDataFrame([(x,) for x in pages], "html string")).collect()
    assert "data-main" in marked.html and marked.text == plain.text != ""


def test_formulas_stay_in_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x{=}2</annotation></semantics></math>"
    nodes = page_text.parse(f"<p>If {formula}, stop.</p>")
    assert page_text.join_blocks(nodes, [True] * len(nodes)) == "If x=2, stop."


def test_no_node_is_kept_without_its_parent():
    nodes = page_text.parse("<div><p>a</p><p>b</p></div><div>c</div>")
    odds = np.random.default_rng(0).normal(0, 2, (200, len(nodes)))
    for row in odds:
        kept = page_text.keep(nodes, row)
        assert all(kept[x.parent] or not k for x, k in zip(nodes[1:], kept[1:]))


def test_kept_nodes_are_the_best_choice():
    nodes = page_text.parse("<div><p>a</p><div><p>b</p><p>c</p></div></div><div>c<p>d</p></div>")
    choices = [c for c in product([False, True], repeat=len(nodes)) if all(c[x.parent] or not k for x, k in zip(nodes[1:], c[1:]))]
    for row in np.random.default_rng(1).normal(0, 2, (100, len(nodes))):
        best = max(sum(row[1:][np.array(choice[1:])]) for choice in choices)
        assert sum(row[1:][np.array(page_text.keep(nodes, row)[1:], bool)]) == pytest.approx(best)


def test_links_count_for_both_ends(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 0.2)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(400, 16))
    vectors = np.concatenate([base, base + rng.normal(0, 0.14, base.shape)])
    frame = spark.createDataFrame([(k, v.tolist(), 0, [1]) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int, cells array<int>")
    found = near_vectors.near_duplicates(frame, recall=0.6).collect()  # many links are found from one side only
    group = Counter(r.component_id for r in found)
    assert 100 < sum(r.n_links for r in found) and sum(r.n_links for r in found) % 2 == 0
    assert all((r.n_links > 0) == (group[r.component_id] > 1) for r in found)


def test_near_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + rng.normal(0, 0.03, (60, 16)), np.repeat(base[:1], 90, axis=0)])
    labels = [int(k % 150 == 7) for k in range(210)] + [0] * 90
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, base[0].tolist(), None)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    links = np.array([found[k].n_links for k in range(len(vectors))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum()
    assert all(found[k].component_id == 0 for k in range(210, 300))
    assert all(found[k].kept and found[k].n_links == 0 for k in found if k >= 1000)


def test_copies_of_one_vector_find_its_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 0.5)  # 77 entries per codebook
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1700, 64))
    turned = base[0] + rng.normal(0, 0.17, (300, 64))
    vectors = np.concatenate([np.repeat(base[:1], 1000, axis=0), turned, base[1:]])
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    links = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert (expected[1000:1300] >= 1000).sum() > 200
    assert (links <= expected).all()
    for part in (slice(0, 1000), slice(1000, 1300)):
        assert links[part].sum() >= 0.98 * expected[part].sum()
    # Almost every near copy finds all the copies.
    assert (links[1000:1300] >= 1000).sum() >= 0.98 * (expected[1000:1300] >= 1000).sum()


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_no_sound_vectors(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = near_vectors.near_duplicates(frame)
    assert found.count() == len(rows) and found.where(~F.col("kept")).count() == 0
