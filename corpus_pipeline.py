"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``, with the same columns; the last one returns the packed pieces.
``run`` writes each stage's result as Parquet in the shared folder and reads
it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import host_rules, near_text, packing, toxicity
from spendlens.llm.queries import tokenizer_file
from spendlens.llm.row_filter import possible, without
from spendlens.sources.run_tables import RunTables
from spendlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic language."""
    own = docs.select(F.col("doc_id"), F.col("text"), F.struct("*").alias("row"))
    scored = toxicity.score_toxicity(own, read_table(spark, tables_dir, "labels"))
    return scored.where("not toxic").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules for texts and hosts."""
    return host_rules.judge(docs, carry="row").where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one of the smallest id.

    Rows are told apart by a number of their own, as ids can be missing or
    shared. It depends on how rows are read, so it is written down once.
    """
    own = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    tables = RunTables(spark, "numbered_rows")
    rows = tables.keep(own)
    texts = rows.select("number", "row.doc_id", "row.text")
    groups = near_text.near_duplicates(texts, doc_id="number").select("number", "component_id")
    # Only groups of several rows lose any, and only their rows are looked at again.
    several = tables.keep(groups.where("number <> component_id"))
    members = several.union(several.select("component_id", "component_id").distinct())
    # Rows without an id come last; equal ids are told apart by their texts.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "number")
    ordered = possible(texts, ["number"], members).select("number", order.alias("order")).join(members, "number")
    first = ordered.groupBy("component_id").agg(F.min("order").alias("order")).select("order.number")
    dropped = members.join(first, "number", "left_anti").select("number")
    return without(rows, ["number"], dropped).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    tables = RunTables(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    before = None
    for _, stage in STAGES:
        docs, path = tables.keep_at(stage(spark, docs, tables_dir))
        if before:
            tables.drop(before)
        before = path
    return docs
