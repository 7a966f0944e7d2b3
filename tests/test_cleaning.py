"""Cleaned exports, checked messages and common category names.

All rows are made up for the tests, deliberately broken ones included.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from spendlens.functions.parsing import fold_text
from spendlens.operators import messages, vocabulary
from spendlens.operators.prepare import typed_customers
from spendlens.schemas import ENVELOPE
from spendlens.sources.topics import TopicLog
from spendlens.streaming import jobs as stream_jobs
from tests import fixtures
from tests.conftest import normalised_rows

CUSTOMERS = [
    ("1", "Ana", "29", "a@example.com", "SP"),
    ("1", "Ana", "29", "a@example.com", "SP"),
    ("2", "Bia", "30", "b@example.com", "SP"),
    ("2", "Bia", "31", "b@example.com", "SP"),
    ("3", 'a "quoted", name', " 61", "", None),
    ("", "nobody", None, None, None),
    (None, "nobody", None, None, None),
]
TRANSACTIONS = [
    ("t1", "1", "2024-01-05", "10.00", "food", "X"),
    ("t1", "1", "2024-01-05", "10.00", "food", "X"),
    ("t2", "2", "2024-01-05", "10.00", "food", "X"),
    ("t3", "3", "2024-02-30", "10.00", "food", "X"),
    ("t4", "3", "2024-02-01", "x", None, ""),
    ("t5", None, "2024-02-01", " 7.5 ", "food", "X"),
]


def message(body: str | None, topic: str = "transacoes", key: bytes | None = None, offset: int = 0):
    return (key, None if body is None else body.encode(), topic, 0, offset, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def test_missing_messages_are_published_once(spark, tmp_path):
    customers, transactions = fixtures.customers(spark, CUSTOMERS), fixtures.transactions(spark, TRANSACTIONS)
    empty = spark.createDataFrame([], ENVELOPE)
    first = messages.missing_messages(customers, transactions, empty)
    assert first.where("topic = 'clientes'").count() == 5
    assert first.where("topic = 'transacoes'").count() == 5
    TopicLog(path=str(tmp_path)).publish(first)
    assert messages.missing_messages(customers, transactions, TopicLog(path=str(tmp_path)).read(spark)).count() == 0


def test_messages_are_checked(spark, tmp_path):
    full = '{"id_transacao":1,"id_cliente":null,"valor":"2","data":"%s"}'
    bodies = [full % "2024-01-05", full % "2024-1-5", "{}", "[1]", None, '{"id_transacao":1,"id_cliente":2,"Valor":3,"data":null}']
    log = spark.createDataFrame([message(b, offset=k) for k, b in enumerate(bodies)], ENVELOPE)
    log.write.parquet(str(tmp_path / "log"))
    job = stream_jobs.StreamJob(TopicLog(path=str(tmp_path / "log")), str(tmp_path / "job"))
    stream_jobs.start_validation(spark, job).awaitTermination()
    bad = {r.offset: [tuple(p) for p in r.problems] for r in spark.read.parquet(job.dead_letters).collect()}
    required = [("required_column", name) for name in ("id_transacao", "id_cliente", "valor", "data")]
    not_object = [("json_object", None)]
    assert bad == {1: [("valid_date", "data")], 2: required, 3: not_object, 4: not_object, 5: [required[2], ("valid_date", "data")]}
    assert [r.offset for r in spark.read.parquet(job.result).collect()] == [0]


def test_bodies_of_good_messages_are_not_held(spark, tmp_path, monkeypatch):
    customers = typed_customers(fixtures.customers(spark, CUSTOMERS))
    held = []
    unpersist = type(customers).unpersist

    def measured(frame, *args):
        held.append(sum(info.memSize() + info.diskSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return unpersist(frame, *args)

    # Made-up messages with a long field that no table takes.
    body = '{"id_transacao":%d,"id_cliente":"1","valor":900,"data":"2024-01-05","note":"' + "x" * 100_000 + '"}'
    spark.createDataFrame([message(body % k, offset=k) for k in range(20)], ENVELOPE).write.parquet(str(tmp_path / "log"))
    starts = {
        "validation": stream_jobs.start_validation,
        "enriched": lambda s, job: stream_jobs.start_enriched(s, job, customers),
        "high_value": lambda s, job: stream_jobs.start_high_value(s, job, customers),
        "orphans": lambda s, job: stream_jobs.start_orphans(s, job, customers),
    }
    monkeypatch.setattr(type(customers), "unpersist", measured)
    spark.catalog.clearCache()
    for name, start in starts.items():
        start(spark, stream_jobs.StreamJob(TopicLog(path=str(tmp_path / "log")), str(tmp_path / name))).awaitTermination()
    assert len(held) == 4 and all(0 < size < 200_000 for size in held)


def test_negative_amounts_lower_running_totals(spark, tmp_path):
    job = stream_jobs.StreamJob(TopicLog(path=str(tmp_path / "log" / "*")), str(tmp_path / "job"))
    for k, amount in enumerate([-500, 600]):
        log = spark.createDataFrame([message(f'{{"id_cliente":"a","valor":{amount}}}', offset=k)], ENVELOPE)
        log.write.parquet(str(tmp_path / "log" / str(k)))
        stream_jobs.start_approx_top_customers(spark, job).awaitTermination()
    found = stream_jobs.read_snapshot(spark, job.result).collect()
    assert [tuple(r) for r in found] == [("a", 100.0)]


def test_labels_are_folded_as_unicode_decomposes_them(spark):
    labels = [" Saúde\u00a0", "\u212b\u2126", "한국 가각", "ﬁ", "\U0001d15e", "が", "Ǖ", None]
    found = spark.createDataFrame([(x,) for x in labels], "x string").select(fold_text("x")).collect()
    for label, (folded,) in zip(labels, found):
        bare = label and "".join(c for c in unicodedata.normalize("NFD", label.strip()) if unicodedata.category(c)[0] != "M")
        assert folded == (bare and bare.lower())


def test_categories_under_common_names(spark):
    rows = fixtures.transactions(spark, [("t", "1", "d", v, c, None) for v, c in [("1.005", "Saúde"), ("x", "farmacia"), ("5", None), ("2", "?")]])
    log = [message('{"valor":3,"categoria":"SAUDE "}'), message('{"valor":"3","categoria":"saude"}'), message('{"valor":9,"categoria":"saude"}', key=b"1"), message("[]")]
    found = vocabulary.category_vocabulary_mapping(rows, spark.createDataFrame(log, ENVELOPE))
    assert normalised_rows(found.collect()) == normalised_rows(
        [("saude", "Saúde", 1, 1.01, 2, 3.0, 4.01), ("farmacia", "Saúde", 1, 0.0, 0, 0.0, 4.01), (None, None, 1, 5.0, 0, 0.0, 7.0), ("?", None, 1, 2.0, 0, 0.0, 7.0)]
    )
