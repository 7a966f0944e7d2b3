"""Near-duplicate vectors by an inverted multi-index.

Each half of a unit vector is assigned to the nearest entry of a codebook of
its own, and the two entries name a cell of the product grid. A vector is
compared with the members of the cells nearest to it, by the sum of its
distances to both entries. How many cells it visits is measured on a sample:
as many as it takes for vectors just at the similarity threshold to find each
other with the target recall. Every link is then confirmed by its cosine.

Entries start out farther apart than linked vectors are. Many copies of one
vector, exact or near, therefore share few cells, and don't stand between a
vector and the cells of its other partners.

Cells with many vectors are cut into blocks that are compared in tasks of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.components import components
from spendlens.sources.run_tables import RunTables

#: Vectors that the codebooks are fitted on at most; every vector is indexed.
SAMPLE_ROWS = 10_000
#: Vectors per cell that the codebook size aims at, and the largest codebook.
CELL_ROWS, MOST_ENTRIES = 60, 512
#: Members and visitors of a cell that are compared in one task at most.
BLOCK_ROWS = 4_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, less the rows' own squares, which don't change the order."""
    return (entries**2).sum(axis=1) - 2 * rows @ entries.T


def codebook(rows: np.ndarray, entries: int, gap: float, rounds: int = 8) -> np.ndarray:
    """At most ``entries`` entries fitted to the distinct ``rows`` by k-means.

    They start from rows whose squared distances are all over ``gap``.
    """
    rows = np.random.default_rng(5).permutation(np.unique(rows, axis=0))
    free, chosen = np.ones(len(rows), bool), []
    while len(chosen) < entries and free.any():
        chosen.append(free.argmax())
        free &= ((rows - rows[chosen[-1]]) ** 2).sum(axis=1) > gap
    centres = rows[chosen]
    for _ in range(rounds):
        nearest = distances(rows, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each vector, its own first.

        The cell of the i-th and j-th nearest entries is preceded by all pairs
        of nearer ones, so only pairs with i * j up to ``visits`` are looked at.
        """
        half = self.first.shape[1]
        a, b = distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)
        visits = min(visits, a.shape[1] * b.shape[1])
        rank_a, rank_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        pairs = [(i, j) for i in range(min(visits, a.shape[1])) for j in range(min(visits // (i + 1), b.shape[1]))]
        i, j = np.array(pairs).T
        total = np.take_along_axis(a, rank_a[:, i], 1) + np.take_along_axis(b, rank_b[:, j], 1)
        best = np.argsort(total, axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(rank_a, i[best], 1) * len(self.second) + np.take_along_axis(rank_b, j[best], 1)

    def visits_to(self, vectors: np.ndarray, partners: np.ndarray) -> np.ndarray:
        """How many cells each vector has to visit to reach the one of its partner."""
        half, row = self.first.shape[1], np.arange(len(vectors))
        a, b = distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)
        i, j = distances(partners[:, :half], self.first).argmin(axis=1), distances(partners[:, half:], self.second).argmin(axis=1)
        # Cells as near as the partner's count as nearer; the margin covers rounding.
        reach, b = a[row, i] + b[row, j] + 1e-9, np.sort(b, axis=1)
        return np.array([np.searchsorted(b[k], reach[k] - a[k], "right").sum() for k in row])


def fit(sample: np.ndarray, rows: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for ``rows`` vectors like those of the sample, which are of length 1."""
    entries = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, min(MOST_ENTRIES, len(sample))))
    half = sample.shape[1] // 2
    # Vectors at the threshold are 2 - 2 * cosine apart, half of it in each half.
    index = MultiIndex(*(codebook(part, entries, 1 - cosine) for part in (sample[:, :half], sample[:, half:])))
    # Partners at the threshold: each sample vector turned by its angle in a random direction.
    some = sample[:2000]
    turn = np.random.default_rng(9).normal(size=some.shape)
    turn -= (turn * some).sum(axis=1, keepdims=True) * some
    norm = np.linalg.norm(turn, axis=1, keepdims=True)
    partner = cosine * some + np.sqrt(1 - cosine**2) * turn / np.where(norm > 0, norm, 1)
    needed = np.sort(np.concatenate([index.visits_to(some, partner), index.visits_to(partner, some)]))
    index.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))])
    return index


def _visits(vectors: DataFrame, index: MultiIndex, size: int) -> DataFrame:
    """A row for every cell that a vector visits; ``member`` marks its own."""

    # Fewer rows at a time where each visits many cells.
    step = max(1, min(1000, 200_000 // index.visits))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                cells = index.nearest_cells(unit(_values(part.column(2), size)), index.visits)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(list(cells))], names=names)

    names = ["id", "label", "cells"]
    return vectors.select("id", "label", "vector").mapInArrow(made, "id bigint, label string, cells array<bigint>")


def _values(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _compare(group: pa.Table, size: int, cosine: float) -> pa.Table:
    """Of one block: the links of its vectors, and links that connect what is connected.

    A link counts for both ends. The member's other blocks count it too if it
    visits the visitor's own cell, so only then is it left to them.
    """
    ids = group["id"].to_numpy()
    vectors = unit(_values(group["vector"].combine_chunks(), size))
    member = group["member"].to_numpy(zero_copy_only=False)
    q, a = np.flatnonzero(~member), np.flatnonzero(member)
    linked = np.concatenate([vectors[q[k : k + 500]] @ vectors[a].T >= cosine for k in range(0, len(q), 500)] or [np.zeros((0, len(a)), bool)])
    linked &= ids[q][:, None] != ids[a]
    some = linked.any(axis=1)
    linked, q, a = linked[some][:, linked.any(axis=0)], q[some], a[linked.any(axis=0)]
    visited = np.array(group["cells"].take(pa.array(a)).to_pylist(), np.int64).reshape(len(a), -1 if len(a) else 1)
    own, place = np.unique([cells[0] for cells in group["cells"].take(pa.array(q)).to_pylist()], return_inverse=True)
    left_to_it = np.array([(visited == cell).any(axis=1) for cell in own], bool).reshape(len(own), len(a))
    n_links, n_back = linked.sum(axis=1), (linked & ~left_to_it[place]).sum(axis=0)
    none = np.iinfo(np.int64).max
    least_a = ids[a]
    while len(q):
        least_q = np.minimum(ids[q], np.where(linked, least_a, none).min(axis=1))
        now = np.minimum(least_a, np.where(linked, least_q[:, None], none).min(axis=0))
        if (now == least_a).all():
            break
        least_a = now
    least_q = np.where(linked, least_a, none).min(axis=1) if len(q) else least_a[:0]
    columns = [np.concatenate([ids[q], ids[a]]), np.concatenate([n_links, n_back]), np.concatenate([least_q, least_a])]
    return pa.table(dict(zip(("id", "n_links", "other"), columns)))


def near_duplicates(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.98,
    recall: float = 0.995,
) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    Vectors of equal label are linked when their cosine is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the vector of that id.
    Linked with nothing are vectors without an id or label, null or zero
    vectors, those with null or non-finite components, and those whose length
    differs from the most frequent one. Ids are expected to be unique; rows
    that share one aren't linked with each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    tables = RunTables(spark, "near_vectors")
    all_rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = all_rows.where("id is not null and label is not null").where(finite & F.exists("vector", lambda x: x != 0))
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select(vec_id, F.lit(0).cast("long").alias("n_links"), F.col(vec_id).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    size = sizes["size"]
    sound = sound.where(F.size("vector") == size)
    sample = sound.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    index = fit(unit(_values(sample, size)), sizes["count"], cosine, recall)

    visits = tables.keep(_visits(sound, index, size))
    member = visits.select("label", F.col("cells")[0].alias("cell"))
    # Blocks of a cell's members; its visitors are cut into as many, and more where they are many.
    blocks = member.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    visitors = visits.select("id", "label", F.slice("cells", 1, 1).alias("cells"), F.explode("cells").alias("cell")).join(blocks, ["label", "cell"])
    crowds = visitors.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds"))
    own = F.xxhash64("id")
    as_visitor = visitors.join(crowds, ["label", "cell"]).select(
        "id", "label", "cell", "cells", F.lit(False).alias("member"), F.pmod(own, "crowds").alias("crowd"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    as_member = visits.withColumn("cell", F.col("cells")[0]).join(blocks, ["label", "cell"]).join(crowds, ["label", "cell"]).select(
        "id", "label", "cell", "cells", F.lit(True).alias("member"), F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"), F.pmod(own, "blocks").alias("block")
    )
    places = as_visitor.union(as_member.select(as_visitor.columns))
    compared = tables.keep(
        places.join(sound.select("id", "vector"), "id")
        .groupBy("label", "cell", "crowd", "block")
        .applyInArrow(lambda group: _compare(group, size, cosine), "id bigint, n_links bigint, other bigint")
    )
    counts = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    joined = components(compared.select("id", "other"), tables).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return all_rows.select("id").join(counts, "id", "left").join(joined, "id", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
