"""Every operation over the tables of a folder, as functions of ``(spark, tables_dir)``.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label) and ``benchmark`` (item_id, text). Vocabulary files are read from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    bpe,
    host_rules,
    merkle,
    near_text,
    near_vectors,
    packing,
    page_text,
    quality_model,
    repeated_text,
    subword_lm,
    term_search,
    toxicity,
    url_filter,
)
from spendlens.llm.labelled import crc32_of_id
from spendlens.sources.tables import read_table

#: Hosts and paths that the URL filter lets through or blocks.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    held_out = crc32_of_id() % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = subword_lm.score(docs, ~held_out, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs."""
    return near_text.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model of the labels of four fifths of them."""
    held_out = crc32_of_id() % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "severity", "p_toxic", "toxic")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is at least 0.98."""
    return near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject every document by its own measures and by its host's record."""
    return host_rules.judge(read_table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash and proof of every document, and whether the proof still holds after some texts were lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    fields, text = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(crc32_of_id() % 3 == 0, merkle.row_hash(*fields, lowered))
    proved = merkle.manifest(docs, merkle.row_hash(*fields, text), tree="lang", order="doc_id", carry={"found": found})
    folded = merkle.fold(F.coalesce("found", "leaf"), F.col("proof"))
    proved = proved.withColumns({"proof_sha256": merkle.proof_hash(F.col("proof")), "folded_root": folded})
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return proved.select(*columns, (F.col("folded_root") == F.col("root")).alias("verified"))


def without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur elsewhere too; sizes and a digest of what is kept."""
    cut = repeated_text.remove_repeated(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return term_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
