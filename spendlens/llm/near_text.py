"""Near-duplicate documents: MinHash candidates, verified sequentially.

A document is the set of its distinct word shingles; two documents are linked
when their sets' Jaccard similarity reaches a threshold. The work goes:

1. Documents with equal sets are represented by the smallest id.
2. Bands of MinHash values put similar sets into common buckets. Each bucket
   links its members to one of them only, never all pairs; sets connected by
   such links form a cluster, and links are looked for inside clusters.
3. In a cluster, signatures are compared batch by batch. After each batch the
   posterior probability that a pair reaches the threshold is bounded, and the
   pair is dropped once it is below the chosen miss probability. Survivors are
   confirmed on their full sets. A set that is known to be connected is
   compared only with those that are not yet.
4. Clusters too large for one task are cut into parts, and every two parts are
   compared in a task of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import words
from spendlens.llm.row_filter import possible
from spendlens.operators.components import components
from spendlens.sources.run_tables import RunTables

#: 40 bands of 6 values: a pair of similarity 0.8 shares no band with probability 5e-6.
BANDS, BAND_VALUES = 40, 6
#: Signature values compared between two looks at the posterior.
BATCH = 24
#: Shingles of the sets that one task compares at most, besides a single larger set.
TASK_SHINGLES = 8_000_000

_DRAWS = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * BAND_VALUES), dtype=np.uint64).astype(np.uint32)
_FACTORS, _TERMS = _DRAWS[0] | np.uint32(1), _DRAWS[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at : at + 512, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T:
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def text_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, shingle set) of every text in the second column."""
    for first, count, found in words.slices(batch.column(1)):
        for k in range(count):
            yield first + k, words.shingles(found.hashes[found.bounds[k] : found.bounds[k + 1]], size)


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior the similarity's posterior is a beta distribution, and
    its share above the threshold is a binomial sum.
    """
    share = 0.0
    for m in range(compared + 1):
        share += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if share >= miss:
            return m
    return compared


class Verifier:
    """Sets of one task with their signatures; finds links that connect all that are connected."""

    def __init__(self, sets: list[np.ndarray], percent: int, miss: float) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.signatures = np.stack([signature(s) for s in sets])
        stops = range(BATCH, self.signatures.shape[1] + 1, BATCH)
        self.looks = [(stop - BATCH, stop, least_matches(stop, percent / 100, miss)) for stop in stops]

    def linked(self, x: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose similarity with set x reaches the threshold."""
        sizes = self.sizes[others]
        fits = 100 * np.minimum(sizes, self.sizes[x]) >= self.percent * np.maximum(sizes, self.sizes[x])
        others = others[fits]
        equal = np.zeros(len(others), int)
        for start, stop, least in self.looks:
            if not len(others):
                return others
            equal += (self.signatures[others, start:stop] == self.signatures[x, start:stop]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        return others[[self._similar(x, y) for y in others]] if len(others) else others

    def _similar(self, x: int, y: int) -> bool:
        a, b = self.sets[x], self.sets[y]
        if len(a) > len(b):
            a, b = b, a
        at = np.searchsorted(b, a)
        common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    def links(self) -> Iterator[tuple[int, int]]:
        waiting = np.arange(len(self.sets))
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                x = reached.pop()
                found = self.linked(x, waiting)
                yield from ((x, y) for y in found)
                reached.extend(found)
                waiting = np.setdiff1d(waiting, found, assume_unique=True)


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, digest of the set, band keys); no digest and keys for empty sets and null ids."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for row, found in text_sets(batch, size):
                counts.append(len(found))
                useful = len(found) and batch.column(0)[row].is_valid
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if useful else None)
                keys.append(band_keys(signature(found)) if useful else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.list_(pa.int64()))], names=names)

    names = ["id", "n_shingles", "digest", "keys"]
    return docs.mapInArrow(made, "id bigint, n_shingles bigint, digest binary, keys array<bigint>")


def _verified(sets: DataFrame, percent: int, miss: float) -> DataFrame:
    def verify(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        pairs = Verifier([np.frombuffer(s.as_buffer(), np.uint64) for s in group["set"]], percent, miss).links()
        a, b = np.array(list(pairs), int).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return sets.groupBy("cluster", "tile").applyInArrow(verify, "a bigint, b bigint")


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([found.tobytes() for _, found in text_sets(batch, size)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sets, batch.column(2), batch.column(3)], names=["id", "set", "cluster", "tiles"]
            )

    return docs.mapInArrow(made, "id bigint, set binary, cluster bigint, tiles array<int>")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-6,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Documents are linked when the shared part of their distinct shingles of
    ``shingle_words`` words is at least ``percent`` hundredths of the union. A
    document with fewer words has one shingle, its whole word sequence; one
    without words (null or empty text) has none and is linked with nothing.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the document of that id. Rows with equal ids count as one document; a row
    without an id is linked with nothing and kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "near_text")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    prints = tables.keep(_fingerprints(texts, shingle_words))

    least = prints.where("digest is not null").groupBy("digest").agg(F.min("id").alias("representative"))
    members = tables.keep(prints.drop("keys").join(least, "digest", "left"))
    chosen = prints.join(least.select(F.col("representative").alias("id"), "digest"), ["id", "digest"])

    keys = chosen.select("id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    clusters = components(keys.join(buckets, "key").select("id", "first"), tables)

    sized = tables.keep(
        chosen.groupBy("id").agg(F.max("n_shingles").alias("n")).join(clusters.withColumnRenamed("node", "id"), "id")
    )
    totals = sized.groupBy("component").agg(F.ceil(F.sum("n") * 2 / task_shingles).cast("int").alias("parts"))
    # One part: tile 0. Several: each part meets every other one in the tile of their two numbers.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda k: F.when(k == F.col("part"), F.lit(None)).otherwise(
            F.least(k, "part") * F.col("parts") + F.greatest(k, "part")
        ),
    )
    tiles = F.when(F.col("parts") <= 1, F.array(F.lit(0))).otherwise(F.array_compact(other))
    placed = sized.join(totals, "component").withColumn("part", part).select("id", F.col("component").alias("cluster"), tiles.alias("tiles"))
    sets = _with_sets(possible(texts, ["id"], placed).join(placed, "id").select("id", "text", "cluster", "tiles"), shingle_words)
    links = _verified(sets.select("id", "set", "cluster", F.explode("tiles").alias("tile")), percent, miss)

    joined = components(links, tables).withColumnRenamed("node", "representative")
    component = F.coalesce("component", "representative", "id")
    return members.join(joined, "representative", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
