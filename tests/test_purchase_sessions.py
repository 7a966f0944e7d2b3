"""Purchase sessions equal a plain computation in whatever order messages arrive. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from spendlens.schemas import ENVELOPE
from spendlens.sources.topics import TopicLog
from spendlens.streaming.jobs import StreamJob
from spendlens.streaming.purchase_sessions import current_sessions, start_purchase_sessions
from spendlens.streaming.runner import await_all

START = dt.datetime(2024, 3, 1)


def expected(rows):
    first = {}
    for _, body, _, partition, offset, at in rows:
        body = json.loads(body)
        place = (at, partition, offset)
        if body["id_transacao"] is not None and place <= first.get(body["id_transacao"], (place,))[0]:
            first[body["id_transacao"]] = (place, body)
    bought = sorted((b["id_cliente"], dt.date.fromisoformat(b["data"]), b["valor"]) for _, b in first.values() if b["id_cliente"] and b["data"])
    out = []
    for who, day, amount in bought:
        if not out or out[-1][0] != who or (day - out[-1][2]).days > 7:
            out.append([who, day, day, 0, 0])
        out[-1][2] = day
        out[-1][3] += 1
        out[-1][4] += amount
    return {tuple(row) for row in out}


def test_late_repeated_and_replaced_purchases(spark, tmp_path):
    chance = random.Random(8)
    rows = []
    for offset in range(150):
        day = chance.choice([str(dt.date(2024, 1, 1) + dt.timedelta(days=chance.randrange(120)))] * 9 + [None])
        # Few ids, so that most messages are copies, some of another customer.
        body = {"id_transacao": chance.choice([str(chance.randrange(90)), None]), "id_cliente": chance.choice("1123") or None, "valor": 1.25, "data": day}
        rows.append((None, json.dumps(body).encode(), "transacoes", 0, offset, START + dt.timedelta(minutes=chance.randrange(400))))
    log = TopicLog(path=f"{tmp_path}/log")
    job = StreamJob(log, f"{tmp_path}/job", max_files_per_trigger=1)
    for begin, end in ((0, 60), (60, 61), (61, 150)):  # a restart before each part
        for part in (rows[begin:end:2], rows[begin + 1 : end : 2]):
            spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(log.path)
        await_all([start_purchase_sessions(spark, job)])
        assert {tuple(row) for row in current_sessions(spark, job).collect()} == expected(rows[:end])
