"""Topic logs stored as folders, strict message decoding, and versions of ids.

All rows are made up for the tests, deliberately broken bodies included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators import enrich, history, messages
from spendlens.schemas import ENVELOPE
from spendlens.sources.topics import TopicLog
from spendlens.streaming import reports


def log_of(spark, bodies, days=None):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, b if isinstance(b, (bytes, type(None))) else b.encode(), "transacoes", 0, k, start + dt.timedelta(minutes=k))
        for k, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_log_table_as_file_or_folder(spark, data_root, tmp_path):
    single = TopicLog.table(f"{data_root}/sf0.001").read(spark)
    single.repartition(3).write.parquet(str(tmp_path / "message_log.parquet"))
    folder = TopicLog.table(str(tmp_path))
    assert single.count() == folder.read(spark).count() > 0
    query = folder.read_stream(spark).writeStream.format("memory").queryName("folder_log").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_log").count() == single.count()


def test_only_whole_json_objects_are_decoded(spark):
    good = ['{"id_transacao":"a","valor":1.5}', ' {"id_transacao":"a","valor":1.5,"x":[1,{"y":"]"}]}\n']
    bad = [None, "", "{}x", '{"id_transacao":"a"} x', '{"id_transacao":"a"}{"id_transacao":"b"}', "{'id_transacao':'a'}",
           '[{"id_transacao":"a"}]', '{"id_transacao":"a"},{"id_transacao":"b"}', b'{"id_transacao":"\xff"}', "1", "null"]
    rows = messages.decoded_transactions(log_of(spark, good + bad), ["offset"], with_object_flag=True).orderBy("offset").collect()
    assert [(r.transaction_id, r.amount, r.is_object) for r in rows] == [("a", 1.5, True)] * 2 + [(None, None, False)] * len(bad)
    amounts = log_of(spark, ['{"valor":NaN}', '{"valor":"NaN"}', '{"valor": "Infinity"}', '{"valor":"3"}'])
    found = [r.amount for r in messages.decoded_transactions(amounts, ["offset"]).orderBy("offset").collect()]
    assert found[0] != found[0] and found[1:] == [None, None, None]


def test_lines_without_an_id_are_not_joined(spark):
    lines = [(str(k), None if k % 2 else str(k % 7), 1.0) for k in range(400)]
    tx = spark.createDataFrame(lines, "transaction_id string, customer_id string, amount double").repartition(4)
    customers = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    found = enrich.orphan_transactions(tx, customers)
    assert found.count() == sum(c is None or c not in "12" for _, c, _ in lines)
    tasks = found.where("customer_id is null").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_a_date_far_ahead_does_not_close_earlier_days(spark, tmp_path):
    for k, day in enumerate(["2999-01-01", "2023-12-30", "2024-01-02"]):
        log_of(spark, [f'{{"data":"{day}","valor":1,"categoria":"c"}}']).write.parquet(str(tmp_path / "log" / f"f{k}"))
    stream = TopicLog(path=str(tmp_path / "log" / "*")).read_stream(spark, max_files_per_trigger=1)
    report = reports.watermarked_daily_spend(stream, lateness="0 days")
    query = report.writeStream.format("memory").queryName("daily").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [str(r.day) for r in spark.table("daily").collect()] == ["2023-12-30"]


def test_customer_version_conflicts(spark):
    rows = [("1", "A", "3", None, "SP"), ("1", "A", "4", None, "SP"), ("1", "A", "4", "", "SP"), ("2", "B", "1", "e", "x"), (None, "C", "1", "e", "x"), (None, "D", "1", "e", "x")]
    found = history.customer_version_conflicts(spark.createDataFrame(rows, "id_cliente string, nome string, idade string, email string, estado string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [("1", "age", "3", 1), ("1", "age", "4", 2), ("1", "email", None, 2), ("1", "email", "", 1)], key=repr
    )


def test_transaction_amount_changes(spark):
    bodies = ['{"id_transacao":1,"valor":NaN}', '{"id_transacao":"1","valor":2}', '{"id_transacao":1,"valor":NaN}', '{"id_transacao":2,"valor":5}', '{"id_transacao":2,"valor":5.0}', '{"id_transacao":3}', '{"id_transacao":3,"valor":7}']
    rows = history.transaction_amount_changes(log_of(spark, bodies)).orderBy("transaction_id", "position").collect()
    assert [(r.transaction_id, r.position, str(r.amount), r.message_count, r.kept) for r in rows] == [
        ("1", 1, "nan", 2, True), ("1", 2, "2.0", 1, False), ("3", 1, "None", 1, True), ("3", 2, "7.0", 1, False),
    ]


def test_customer_retention(spark):
    rows = [("a", "2023-12-05", "10.00"), ("a", "2024-02-01", " 5.505 "), ("a", "2024-02-01", "x"), ("b", "2023-12-31", None), ("c", "2024-02-30", "1"), ("", "2024-01-01", "1")]
    found = history.customer_retention(spark.createDataFrame(rows, "id_cliente string, data string, valor string")).orderBy("month_number").collect()
    assert [(str(r[0]), *r[1:]) for r in found] == [("2023-12-01", 0, 2, 2, 10.0), ("2023-12-01", 2, 2, 1, 5.51)]


def test_customer_history(spark):
    minutes = [0, 1, 2, 3000, 3001, 3002]
    ages = [30, 30, 31, 31, 30, 30]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, f'{{"id_cliente":"1","idade":{a}}}'.encode(), "clientes", 0, k, start + dt.timedelta(minutes=m)) for k, (a, m) in enumerate(zip(ages, minutes))]
    rows.append((None, b'{"idade":4}', "clientes", 0, 9, start))
    found = history.customer_history(spark.createDataFrame(rows, ENVELOPE)).orderBy("version").collect()
    assert [(r.customer_id, r.version, r.age, r.message_count) for r in found] == [("1", 1, 30, 2), ("1", 2, 31, 2), ("1", 3, 30, 2)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]
