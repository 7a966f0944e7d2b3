"""Toxicity of documents by ordinal regression.

A cumulative-link model: one weight vector scores a document, and ordered
thresholds cut the score's logistic distribution into severity grades, so all
grades share the weights. The result is the expected grade.

Features are the words of a text and their beginnings, which catch inflected
and compounded forms. Only those that occur far more often in documents
labelled toxic are kept, each counted once per document: a long clean text
gathers no score from its length, and a short insult in it still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import words
from spendlens.llm.labelled import labelled_sample
from spendlens.sources.run_tables import RunTables

#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 8_000
#: Lengths in bytes of the word beginnings that are features.
PREFIXES = (4, 5, 6, 7, 8)
#: Severity grades: none, then by how many marked words a toxic document has.
GRADE_WORDS = (1, 4, 8)


def word_features(found: words.Words) -> list[np.ndarray]:
    """Feature hashes of each word: the word itself and its beginnings."""
    return [found.hashes] + [words.mix(found.prefixes(n) + np.uint64(n)) for n in PREFIXES]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct feature hashes of every text."""
    for _, count, found in words.slices(texts):
        kinds = word_features(found)
        for k in range(count):
            yield np.unique(np.concatenate([kind[found.bounds[k] : found.bounds[k + 1]] for kind in kinds]))


@dataclass
class SeverityModel:
    """Sorted feature hashes, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """Of every text, the probabilities that its grade is above 0, above 1 and so on."""
        scores, size = np.zeros(len(texts)), len(self.features)
        for first, count, found in words.slices(texts) if size else ():
            text = np.repeat(np.arange(count), np.diff(found.bounds))
            marks = []
            for kind in word_features(found):
                at = np.minimum(np.searchsorted(self.features, kind), size - 1)
                hit = self.features[at] == kind
                marks.append(text[hit] * size + at[hit])
            marks = np.unique(np.concatenate(marks))
            scores[first : first + count] = np.bincount(marks // size, self.weights[marks % size], count)
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def marked_features(sample: DataFrame, least: int = 3, share: float = 0.02, odds: float = 8.0) -> np.ndarray:
    """Sorted features ``odds`` times as frequent in toxic documents as elsewhere.

    ``sample`` has (text, label). Features must occur in ``least`` toxic
    documents and in this ``share`` of them, which leaves out words that only
    copies of one document repeat, and bounds how many there can be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() > 0
            sets = list(text_features(batch.column(0)))
            found, place = np.unique(np.concatenate(sets), return_inverse=True)
            bad = np.bincount(place, np.repeat(toxic, [len(s) for s in sets]), len(found)).astype(np.int64)
            good = np.bincount(place, minlength=len(found)) - bad
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(good)], ["feature", "bad", "good"])

    n_bad, n_good = sample.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    counts = sample.select("text", "label").mapInArrow(count, "feature bigint, bad bigint, good bigint")
    sums = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    marked = sums.where(F.col("bad") >= max(least, int(share * n_bad))).where(
        F.col("bad") / max(1, n_bad) >= odds * (F.col("good") + 0.5) / max(1, n_good)
    )
    return np.sort(marked.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def fit(features: np.ndarray, found: list[np.ndarray], toxic: np.ndarray, steps: int = 400, decay: float = 1e-4) -> SeverityModel:
    """Fit weights and thresholds by gradient steps on the likelihood of the grades.

    ``found`` holds which of the ``features`` each document has. Labels only
    say toxic or not. Toxic documents are graded by their number of marked
    features, so severity follows how much of a text is abusive.
    """
    grades = len(GRADE_WORDS)
    thresholds = np.arange(1.0, grades + 1)
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.full(grades, 10.0))
    marks = np.array([len(f) for f in found])
    grade = np.where(toxic, np.maximum(1, np.searchsorted(GRADE_WORDS, marks, "right")), 0)
    column, row = np.concatenate(found), np.repeat(np.arange(len(found)), marks)
    weights = np.full(len(features), 0.5)
    state = np.zeros(len(weights) + grades)
    for _ in range(steps):
        score = np.bincount(row, weights[column], len(found))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        inside = np.hstack([np.ones((len(found), 1)), above, np.zeros((len(found), 1))])
        share = np.take_along_axis(inside, grade[:, None], 1) - np.take_along_axis(inside, grade[:, None] + 1, 1)
        slope = above * (1 - above) / np.maximum(share, 1e-9)
        # Only the two thresholds around a document's grade enter its likelihood.
        pull = slope * ((np.arange(grades) == grade[:, None] - 1) * 1.0 - (np.arange(grades) == grade[:, None]))
        step = np.concatenate(
            [np.bincount(column, pull.sum(1)[row], len(weights)) / len(found) - decay * weights, -pull.sum(0) / len(found)]
        )
        state += step**2
        step = 0.3 * step / np.sqrt(state + 1e-12)
        weights, thresholds = weights + step[: len(weights)], np.sort(thresholds + step[len(weights) :])
    return SeverityModel(features, weights, thresholds)


def _features_of(sample: DataFrame, features: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Which of the ``features`` each document of the sample has, and whether it is toxic."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(features, s, assume_unique=True)) for s in text_features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column(1)], names=["found", "label"])

    rows = sample.select("text", "label").mapInArrow(find, "found array<bigint>, label int").toArrow()
    return [x.values.to_numpy() for x in rows["found"]], rows["label"].to_numpy() > 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, toxic_from: float = 0.5
) -> DataFrame:
    """``docs`` with their severity, in the columns ``severity``, ``p_toxic`` and ``toxic``.

    ``severity`` is the expected grade, from 0 (clean) to 3, and ``p_toxic``
    the probability of any grade above 0; ``toxic`` says whether it reaches
    ``toxic_from``. Empty and null texts score as texts without marked words.
    The model is fitted on at most ``sample_rows`` rows of ``labels`` (doc_id,
    toxic) and their documents; without toxic ones among them, none is found.
    Columns of these names are replaced; all others are kept.
    """
    sample = RunTables(docs.sparkSession, "toxicity").keep(labelled_sample(docs, labels, "toxic", sample_rows))
    features = marked_features(sample)
    model = fit(features, *_features_of(sample, features))

    @F.arrow_udf("severity double, p_toxic double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            above = model.above(batch)
            yield pa.StructArray.from_arrays([above.sum(axis=1), above[:, 0].copy()], names=["severity", "p_toxic"])

    both = docs.withColumn("_scored", scored(F.col("text")))
    return both.withColumns(
        {"severity": F.col("_scored.severity"), "p_toxic": F.col("_scored.p_toxic"), "toxic": F.col("_scored.p_toxic") >= toxic_from}
    ).drop("_scored")
