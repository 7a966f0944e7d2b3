"""Round trips: CSV export and read back, JSON encode and decode, publishing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from spendlens.operators import messages, monitor
from spendlens.plans import replay
from spendlens.schemas import ENVELOPE
from spendlens.sources.tables import read_csv_export, write_csv_export
from spendlens.sources.topics import TopicLog
from tests import fixtures

# Made-up lines with the characters a CSV writer must protect.
ODD_LINES = [
    ("1", "7", "2024-01-01", "1,5", 'say "hi"', "São\nPaulo"),
    ("2", "", "2024-01-02", None, "  padded  ", "São Paulo"),
    ("3", None, "", "12.5", "", "x\r\ny"),
    ("4", "8", "2024-01-04", "\\", "back\\slash", "tab\there"),
    ("5", "9", None, "1.234,50", "#hash", ","),
]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    df = fixtures.transactions(spark, ODD_LINES + ODD_LINES[:1])
    path = str(tmp_path / "csv")
    write_csv_export(df, path)
    write_csv_export(df, path)
    back = read_csv_export(spark, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_is_read_by_header_name(spark, tmp_path):
    df = fixtures.transactions(spark).select("valor", "data", "id_cliente", "id_transacao", "cidade", "categoria")
    path = str(tmp_path / "csv")
    write_csv_export(df, path)
    back = read_csv_export(spark, path).select("id_transacao", "valor")
    assert sorted(map(tuple, back.collect()), key=repr)[0] == ("t1", "500.00")


def test_published_tables_decode_back_to_source_fields(spark, tmp_path):
    log = TopicLog(path=str(tmp_path / "log"))
    cust = fixtures.customers(spark)
    tx = fixtures.transactions(spark, fixtures.EDGE_TRANSACTIONS + [("t9", "1", "x", " 12.5 ", "Saúde", "São")])
    replay.publish_tables(cust, tx, log)
    env = log.read(spark)
    assert env.where("topic = 'clientes'").count() == 6 and env.where("topic = 'transacoes'").count() == 9
    decoded = {r.transaction_id: r for r in messages.decoded_transactions(env).collect()}
    assert decoded["t9"].amount == 12.5 and decoded["t9"].category == "Saúde" and decoded["t9"].city == "São"
    assert decoded["t4"].amount is None
    keys = {r.key for r in env.where("topic = 'transacoes'").select(F.col("key").cast("string").alias("key")).collect()}
    assert keys == {f"t{i}" for i in range(1, 10)}
    bodies = [json.loads(r.value) for r in env.where("topic = 'clientes'").select(F.col("value").cast("string").alias("value")).collect()]
    eli = [b for b in bodies if b["nome"] == "Eli"][0]
    assert "idade" in eli and eli["idade"] is None
    ines = [b for b in bodies if b["nome"] == "Inês"][0]
    assert ines["idade"] == 29 and ines["id_cliente"] == "1"


def test_customers_are_published_before_transactions(spark, tmp_path):
    log = TopicLog(path=str(tmp_path / "log"))
    replay.publish_tables(fixtures.customers(spark), fixtures.transactions(spark), log)
    times = {r.topic: (r.lo, r.hi) for r in log.read(spark).groupBy("topic").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()}
    assert times["clientes"][1] <= times["transacoes"][0]


def test_json_documents(spark):
    # Made-up posted bodies.
    bodies = ['{"key": 7, "n": {"key": 1}}', '{"a": 1}', "[1]", "{x", '{"key": {"b": [1, 2]}, "z": 1}', '{"key": null, "q": "é"}', None, "", "plain"]
    df = spark.createDataFrame([(i, " Topic ", b) for i, b in enumerate(bodies)], "request_id long, topic string, body string")
    got = {r.request_id: r for r in messages.json_documents(df).collect()}
    assert (got[0].key, json.loads(got[0].value), got[0].accepted) == ("7", {"n": {"key": 1}}, True)
    assert (got[1].key, json.loads(got[1].value)) == (None, {"a": 1})
    assert [got[i].accepted for i in (2, 3, 6, 7, 8)] == [False] * 5
    assert all(got[i].key is None and got[i].value is None for i in (2, 3, 6, 7, 8))
    assert got[4].key == '{"b":[1,2]}' and json.loads(got[4].value) == {"z": 1}
    assert got[5].key is None and json.loads(got[5].value) == {"q": "é"}
    assert got[0].topic == " Topic "


def test_offset_span_and_count_differ_with_gaps(spark):
    rows = [(None, b"{}", "t", 0, o, None) for o in (5, 6, 9)]
    got = monitor.topic_message_counts(spark.createDataFrame(rows, ENVELOPE)).collect()[0]
    assert (got.partition_count, got.message_count, got.offset_span) == (1, 3, 5)


def test_monitoring_gives_zero_for_empty_topics(spark):
    log = spark.createDataFrame([(None, b"{}", "a", 0, 1, None)], ENVELOPE)
    catalog = spark.createDataFrame([("a", 2, 1), ("empty", 3, 1)], "topic string, partitions int, replication_factor int")
    got = {r.topic: (r.partition_count, r.message_count, r.offset_span) for r in monitor.topic_monitoring(log, catalog).collect()}
    assert got == {"a": (2, 1, 1), "empty": (3, 0, 0)}


def test_latest_messages_ranks_by_time_partition_offset(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(None, b"v", "a", p, o, t + dt.timedelta(seconds=s)) for p, o, s in [(0, 1, 1), (1, 1, 1), (0, 2, 0), (0, 3, 5)]]
    got = [(r.rank, r.partition, r.offset) for r in monitor.latest_messages(spark.createDataFrame(rows, ENVELOPE), 3).orderBy("rank").collect()]
    assert got == [(1, 0, 3), (2, 1, 1), (3, 0, 1)]


def test_streamed_publish_appends_each_message_once(spark, tmp_path):
    from spendlens.streaming.runner import AVAILABLE_NOW, await_all

    src = tmp_path / "lines"
    fixtures.transactions(spark).coalesce(1).write.parquet(str(src / "a"))
    fixtures.transactions(spark).coalesce(1).write.parquet(str(src / "b"))
    lines = spark.readStream.schema(fixtures.TRANSACTION_COLUMNS).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    log = TopicLog(path=str(tmp_path / "log"))
    q = log.publish_stream(messages.transaction_messages(lines, keyed=False), str(tmp_path / "cp"), "publish_test", AVAILABLE_NOW)
    await_all([q], 120)
    assert log.read(spark).where("key IS NULL AND topic = 'transacoes'").count() == 16
    q = log.publish_stream(messages.transaction_messages(lines, keyed=False), str(tmp_path / "cp"), "publish_test", AVAILABLE_NOW)
    await_all([q], 120)
    assert log.read(spark).count() == 16


def test_csv_read_without_multi_line_matches_for_single_line_fields(spark, tmp_path):
    # Made-up lines with no line breaks inside fields.
    lines = [(str(i), "7", "2024-01-01", f"{i}.50", 'say "hi", ok', " São ") for i in range(50)]
    df = fixtures.transactions(spark, lines + [("x", None, "", None, "", "a,b")])
    path = str(tmp_path / "csv")
    write_csv_export(df.repartition(3), path)
    back = read_csv_export(spark, path, multi_line=False)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
