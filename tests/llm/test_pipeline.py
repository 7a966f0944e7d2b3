"""The whole corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


def texts(chance: random.Random) -> list[tuple[str, str]]:
    """(text, what becomes of it)."""
    words = ["".join(chance.choices("abcdefghiklmnoprstu", k=chance.randrange(3, 9))) for _ in range(4000)]
    rows = [(" ".join(chance.choices(words, k=90)), "kept") for _ in range(60)]
    rows += [(" ".join([*chance.choices(words, k=80), *["zxqinsult", "zxqcurse", "zxqthreat"] * 3]), "toxic") for _ in range(40)]
    rows += [("too short", "low quality"), (None, "low quality"), ("", "low quality")]
    copied = chance.sample([text for text, what in rows if what == "kept"], 10)
    return rows + [(text, "copy") for text in copied] + [(copied[0] + " more", "copy")]


def write(spark, folder, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row int, toxic string, severity string"
    docs = [(k, text, "en", "host", len(text or ""), 7, "own", None) for k, (text, _) in enumerate(rows)]
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(what == "toxic")) for k, (_, what) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_its_documents_out(spark, tmp_path):
    rows = texts(random.Random(1))
    write(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = [what for _, what in rows]
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], ("toxic", "low quality", "copy")):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        left = [what for what in left if what != gone]
        assert sorted(rows[row.doc_id][1] for row in docs.collect()) == sorted(left)
        assert {(row._row, row.toxic, row.severity) for row in docs.collect()} == {(7, "own", None)}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == {row.doc_id for row in docs.collect()}


@pytest.mark.parametrize("rows", [[], [(None, "toxic")]])
def test_nothing_left_to_pack(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
