"""Text quality by a factorisation machine.

Features are hashed words and the structure of the text: its length and the
shares of capitals, digits, symbols, repeated words and lines, each by bucket.
Besides a weight, every feature has a short vector, and two features interact
by the product of their vectors. The sum over all pairs equals half the
difference between the square of the summed vectors and the sum of their
squares, so a text is scored in time linear in its features.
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

#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 8_000
#: Hashed words share so many places.
WORD_PLACES = 1 << 16
FACTORS = 8
_SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6])
_CLASSES = {
    "capitals": np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)),
    "digits": np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8)),
    "symbols": np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!@^~=_{}[]\\", np.uint8)),
    "stops": np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8)),
    "line ends": np.arange(256) == 10,
}
#: Buckets of each structure statistic.
_BUCKETS = len(_SHARES) + 1
#: Text statistics: the classes above, repeated neighbours, distinct words, word length, number of words.
STATISTICS = len(_CLASSES) + 4
PLACES = WORD_PLACES + STATISTICS * _BUCKETS


def _statistics(found: words.Words, offsets: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The bucket of every statistic of every text."""
    size = np.maximum(1, np.diff(offsets))
    n_words = np.diff(found.bounds)
    columns = []
    for members in _CLASSES.values():
        sums = np.concatenate(([0], np.cumsum(members[found.data])))
        columns.append(np.searchsorted(_SHARES, np.diff(sums[offsets]) / size))
    same = np.concatenate(([0, 0], np.cumsum(found.hashes[1:] == found.hashes[:-1])))[: len(found.hashes) + 1]
    columns.append(np.searchsorted(_SHARES, np.diff(same[found.bounds]) / np.maximum(1, n_words)))
    columns.append(np.searchsorted(_SHARES, 1 - distinct / np.maximum(1, n_words)))
    columns.append(np.clip(size / np.maximum(1, n_words) - 2, 0, _BUCKETS - 1).astype(int))
    columns.append(np.minimum(np.log2(n_words + 1) / 2, _BUCKETS - 1).astype(int))
    return np.stack(columns, axis=1)


@dataclass
class Features:
    """Places and values of the features of some texts, text after text."""

    places: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def text_places(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The feature places of every text, slice by slice.

    A text has a place for each hash of its words and one for each statistic.
    """
    for _, count, found in words.slices(texts):
        hashed = found.hashes & np.uint64(WORD_PLACES - 1)
        own = [np.unique(hashed[found.bounds[k] : found.bounds[k + 1]]) for k in range(count)]
        buckets = _statistics(found, found.offsets, np.array([len(x) for x in own]))
        structure = buckets + np.arange(STATISTICS) * _BUCKETS + WORD_PLACES
        yield [np.concatenate(pair).astype(np.int32) for pair in zip(own, structure)]


def features(texts: list[np.ndarray]) -> Features:
    """Texts given by their places; words weigh less the more of them a text has."""
    sizes = np.array([len(x) for x in texts])
    places = np.concatenate(texts)
    values = np.repeat(1 / np.sqrt(np.maximum(1, sizes - STATISTICS)), sizes).astype(np.float32)
    values[places >= WORD_PLACES] = 0.5
    return Features(places, values, np.concatenate(([0], np.cumsum(sizes))))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, the features' scaled vectors, and their sum in each text."""
        scaled = self.factors[x.places] * x.values[:, None]
        starts = x.bounds[:-1]
        total = np.add.reduceat(scaled, starts)
        pairs = (total**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[x.places] * x.values, starts) + pairs, scaled, total

    def probability(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0].astype(float), -500, 500)))


def fit(texts: list[Features], labels: np.ndarray, steps: int = 750, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by at least ``steps`` adaptive gradient steps on the logistic loss, one for each of ``texts`` in turn."""
    rng = np.random.default_rng(11)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(PLACES, np.float32),
        rng.normal(0, 0.05, (PLACES, FACTORS)).astype(np.float32),
    )
    seen = np.full((PLACES, FACTORS + 1), 1e-2, np.float32)
    firsts = np.concatenate(([0], np.cumsum([len(x.bounds) - 1 for x in texts])))
    for _ in range(-(-steps // max(1, len(texts)))):
        for k in rng.permutation(len(texts)):
            x = texts[k]
            score, scaled, total = model.parts(x)
            wrong = labels[firsts[k] : firsts[k + 1]] - 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            pull = np.repeat(wrong / len(wrong), np.diff(x.bounds)).astype(np.float32) * x.values
            inner = np.repeat(total, np.diff(x.bounds), axis=0) - scaled
            places, at = np.unique(x.places, return_inverse=True)
            step = np.stack([np.bincount(at, c, len(places)) for c in (pull, *(pull[:, None] * inner).T)], axis=1)
            step -= decay * np.column_stack([model.weights[places], model.factors[places]])
            seen[places] += step**2
            step *= rate / np.sqrt(seen[places])
            model.weights[places] += step[:, 0]
            model.factors[places] += step[:, 1:]
            model.bias += rate * 0.1 * float(wrong.mean())
    return model


def _sample_features(sample: DataFrame, group: int = 64) -> tuple[list[Features], np.ndarray]:
    """Features of the sample's texts in groups, and all labels."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array([x.tobytes() for part in text_places(batch.column(0)) for x in part], pa.binary())
            yield pa.RecordBatch.from_arrays([places, batch.column(1)], names=["places", "label"])

    rows = sample.select("text", "label").mapInArrow(made, "places binary, label int").toArrow()
    places = [np.frombuffer(x.as_py(), np.int32) for x in rows["places"]]
    return [features(places[at : at + group]) for at in range(0, len(places), group)], rows["label"].to_numpy()


def score_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, keep_from: float = 0.3
) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``predicted``, 1 from ``keep_from`` on.

    Only the text enters the score. The model is fitted on at most
    ``sample_rows`` rows of ``labels`` (doc_id, quality) and their documents;
    without any, every text scores one half. Null texts count as empty, and an
    empty text is scored by its structure. Columns of these names are
    replaced; all others are kept.
    """
    model = fit(*_sample_features(labelled_sample(docs, labels, "quality", sample_rows)))

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = [model.probability(features(part)) for part in text_places(batch)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return docs.withColumn("score", scored(F.col("text"))).withColumn(
        "predicted", (F.col("score") >= keep_from).cast("int")
    )
