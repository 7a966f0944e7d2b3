"""Document probabilities from a subword lattice.

Words are generated piece by piece from the vocabulary of an existing
tokenizer. A word's probability is the sum over all ways to cut it into
pieces, found by a forward recursion in log space, so no single segmentation
has to be chosen. Piece probabilities start from the vocabulary's ranks and
are refined on the words of the training documents by expectation
maximisation.

Words seen in training also have a probability of their own: their count less
a discount. The discounted share goes to the lattice, which thus speaks mainly
for rare and unseen words. Probabilities of all words sum to one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import words
from spendlens.llm.bpe import read_file
from spendlens.sources.run_tables import RunTables

#: The most frequent words, at most this many, are looked up in each task; all others are joined.
FREQUENT_WORDS = 300_000
#: Words whose lattices are computed together.
_ROWS = 20_000
_NONE = -1e300


class Lattice:
    """Pieces of words. Those that begin a word start with a space."""

    def __init__(self, pieces: list[bytes], log_weights: np.ndarray, log_stop: float) -> None:
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        sums = words.running_sums(np.frombuffer(b"".join(pieces), np.uint8))
        keys = words.span_hashes(sums, bounds[:-1], bounds[1:])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.begins = np.array([p[:1] == b" " for p in pieces])
        self.longest = max(map(len, pieces))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys & np.uint64(len(self.maybe) - 1)] = True
        self.log_weights, self.log_stop = log_weights, log_stop

    @classmethod
    def from_rank_file(cls, data: bytes) -> Lattice:
        """Pieces of a byte-level vocabulary that lower-cased words can hold, earlier ones more likely."""
        ranked = [(int(r), base64.b64decode(t)) for t, r in map(bytes.split, data.splitlines())]
        fits = [(r, p) for r, p in sorted(ranked) if p == p.lower() and re.fullmatch(rb" ?[^\x20\x09-\x0D]*", p)]
        lattice = cls([p for _, p in fits], np.zeros(len(fits)), 0.0)
        lattice.fit(1.0 / (np.array([r for r, _ in fits]) + 100.0), 1.0)
        return lattice

    def fit(self, counts: np.ndarray, n_words: float) -> None:
        """Set probabilities to expected counts; every piece keeps a small share."""
        counts = counts + 1e-4 * counts.sum() / len(counts)
        more = counts[~self.begins].sum()
        stop = n_words / (n_words + more) if n_words > 1 else 0.4
        share = np.where(self.begins, counts / counts[self.begins].sum(), (1 - stop) * counts / more)
        self.log_weights, self.log_stop = np.log(share), float(np.log(stop))

    def _lookup(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers, -1 where there is none."""
        out = np.full(len(keys), -1)
        some = np.flatnonzero(self.maybe[keys & np.uint64(len(self.maybe) - 1)])
        at = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == keys[some], self.order[at], -1)
        return out

    def _edges(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Node bounds of each word, and edges (from, to, piece) by the place where they end.

        Words must not be empty. Each is preceded by a space, and has a node
        before each byte and one at the end.
        """
        kind = pa.large_string()
        spaced = pc.binary_join_element_wise(pa.scalar("", kind), texts, pa.scalar(" ", kind))
        data, offsets = words.text_bytes(spaced)
        sums, sizes = words.running_sums(data), np.diff(offsets)
        start = np.repeat(np.arange(len(texts)), sizes)
        position, end = np.arange(len(data)), offsets[1:][start]
        found = []
        for size in range(1, min(self.longest, int(sizes.max(initial=0))) + 1):
            inside = position + size <= end
            position, end, start = position[inside], end[inside], start[inside]
            piece = self._lookup(words.span_hashes(sums, position, position + size))
            hit = np.flatnonzero(piece >= 0)
            found.append((position[hit] + start[hit], np.full(len(hit), size), piece[hit], (position - offsets[start])[hit] + size))
        origin, size, piece, place = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((origin + size, place))
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        edges = [(origin[k], origin[k] + size[k], piece[k]) for k in np.split(order, cuts)]
        return offsets[:-1] + np.arange(len(texts)), offsets[1:] + np.arange(len(texts)), edges

    def _sum(self, out: np.ndarray, to: np.ndarray, value: np.ndarray) -> None:
        """Log of the sum of exp(value) for each run of equal ``to``."""
        first = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
        most = np.maximum.reduceat(value, first)
        runs = np.diff(np.concatenate((first, [len(to)])))
        out[to[first]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, runs)), first))

    def _forward(self, texts: pa.Array):
        first, last, edges = self._edges(texts)
        alpha = np.full(last[-1] + 1, _NONE)
        alpha[first] = 0
        for origin, to, piece in edges:
            self._sum(alpha, to, alpha[origin] + self.log_weights[piece])
        return first, last, edges, alpha

    def log_probability(self, texts: pa.Array) -> np.ndarray:
        """Natural log of every word's probability."""
        parts = [self._forward(texts[k : k + _ROWS]) for k in range(0, len(texts), _ROWS)]
        return np.concatenate([alpha[last] + self.log_stop for _, last, _, alpha in parts] or [np.zeros(0)])

    def expected_counts(self, texts: pa.Array) -> np.ndarray:
        """How often each piece is expected in the words, by the posterior over segmentations."""
        counts = np.zeros(len(self.log_weights))
        for k in range(0, len(texts), _ROWS):
            _, last, edges, alpha = self._forward(texts[k : k + _ROWS])
            beta = np.full(len(alpha), _NONE)
            beta[last] = -alpha[last]
            for origin, to, piece in reversed(edges):
                value = self.log_weights[piece] + beta[to]
                counts += np.bincount(piece, np.exp(np.minimum(alpha[origin] + value, 0)), len(counts))
                np.logaddexp.at(beta, origin, value)
        return counts


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, n_train) of every distinct word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            parts = []
            for first, count, found in words.slices(batch.column(0)):
                _, chosen, back = np.unique(found.hashes, return_index=True, return_inverse=True)
                in_train = np.repeat(train[first : first + count], np.diff(found.bounds))
                n_train = np.bincount(back, in_train, len(chosen)).astype(np.int64)
                columns = [pa.array(found.hashes[chosen].view(np.int64)), found.texts(chosen).cast(pa.string()), pa.array(n_train)]
                parts.append(pa.table(columns, names=["key", "word", "n_train"]))
            if parts:
                merged = pa.concat_tables(parts).group_by(["key", "word"]).aggregate([("n_train", "sum")])
                yield from merged.rename_columns(["key", "word", "n_train"]).to_batches()

    rows = docs.select("text", "train").mapInArrow(counted, "key bigint, word string, n_train bigint")
    return rows.groupBy("key", "word").agg(F.sum("n_train").alias("n_train"))


def _refine(lattice: Lattice, vocabulary: DataFrame, rounds: int) -> None:
    """Expectation maximisation over the words seen in training, each counted once."""
    seen = vocabulary.where("n_train > 0").select("word")
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, n = np.zeros(len(lattice.log_weights)), 0
            for batch in batches:
                counts += lattice.expected_counts(batch.column(0).cast(pa.large_string()))
                n += batch.num_rows
            piece = np.append(np.flatnonzero(counts), -1)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(np.append(counts[piece[:-1]], n))], names=["piece", "n"])

        sums = seen.mapInArrow(expected, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        piece, n = sums["piece"].to_numpy(), sums["n"].to_numpy()
        if n[piece == -1].sum() == 0:
            return
        counts = np.zeros(len(lattice.log_weights))
        counts[piece[piece >= 0]] = n[piece >= 0]
        lattice.fit(counts, float(n[piece == -1].sum()))


def score(docs: DataFrame, train: Column, rank_file: str, doc_id: str = "doc_id", text: str = "text", rounds: int = 3) -> DataFrame:
    """One row per document: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from the documents where ``train`` holds. Tokens are the
    words of a text and one end, so an empty or null text has one token.
    ``n_known`` counts tokens seen in training, and ``train_tokens`` is the
    number of training tokens. ``score`` is the log10 probability of the
    document, ``base_score`` that of add-one smoothed word counts.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "subword_lm")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    vocabulary = tables.keep(_word_counts(texts))
    lattice = Lattice.from_rank_file(read_file(rank_file))
    _refine(lattice, vocabulary, rounds)

    ends = texts.where("train").count()
    by_count = vocabulary.where("n_train > 0").groupBy("n_train").agg(F.count("*").alias("n")).toArrow()
    times, kinds = by_count["n_train"].to_numpy(), by_count["n"].to_numpy()
    n_words, distinct = int((times * kinds).sum()), int(kinds.sum()) + (ends > 0)
    tokens = n_words + ends
    once, twice = kinds[times == 1].sum(), kinds[times == 2].sum()
    discount = float(once / (once + 2 * twice)) if once else 0.5
    # Without training words everything is left to the lattice.
    free = discount * kinds.sum() / n_words if n_words else 1.0
    end = (ends + 0.5) / (tokens + 1)
    nothing = tokens + distinct + 1

    def both_scores(words_: pa.Array, n_train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.maximum(n_train - discount, 0) / max(1, n_words)
        model = np.logaddexp(np.log(np.maximum(own, 1e-300)), np.log(free) + lattice.log_probability(words_))
        return np.log10((n_train + 1) / nothing), (model + np.log1p(-end)) / np.log(10)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, model = both_scores(batch.column(1).cast(pa.large_string()), batch.column(2).to_numpy())
            columns = [batch.column(0), pa.array(base), pa.array(model), pa.array(batch.column(2).to_numpy() > 0)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "base", "model", "known"])

    scores = tables.keep(
        vocabulary.select("key", "word", "n_train").mapInArrow(scored, "key bigint, base double, model double, known boolean")
    )
    # The count from which on words are few enough to be looked up in each task.
    order = np.argsort(-times)
    fits = np.flatnonzero(np.cumsum(kinds[order]) <= FREQUENT_WORDS)
    frequent_from = np.log10((times[order][fits[-1]] + 0.5) / nothing) if len(fits) else np.inf
    frequent = scores.where(F.col("known") & (F.col("base") > float(frequent_from))).drop("known").toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    table = spark.sparkContext.broadcast([frequent[c].to_numpy()[order] for c in ("key", "base", "model")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, base, model = table.value
        for batch in batches:
            for first, count, found in words.slices(batch.column(1)):
                key, row = found.hashes.view(np.int64), np.repeat(np.arange(count), np.diff(found.bounds))
                at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
                sums = [np.bincount(row[hit], v, count) for v in (np.ones(hit.sum()), base[at[hit]], model[at[hit]])]
                others = np.concatenate(([0], np.cumsum(np.bincount(row[~hit], minlength=count))))
                rest = pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(key[~hit]))
                columns = [batch.column(0).slice(first, count), pa.array(np.diff(found.bounds)), *map(pa.array, sums), rest]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n", "known", "base", "model", "rest"])

    schema = "row bigint, n bigint, known double, base double, model double, rest array<bigint>"
    numbered = tables.keep(texts.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(_with_id(summed), f"id {dict(docs.dtypes)[doc_id]}, {schema}"))
    rare = (
        numbered.select("row", F.explode("rest").alias("key"))
        .join(scores, "key")
        .groupBy("row")
        .agg(F.sum("base").alias("more_base"), F.sum("model").alias("more_model"), F.sum(F.col("known").cast("long")).alias("more_known"))
    )
    zero = F.lit(0)
    return numbered.join(rare, "row", "left").select(
        F.col("id").alias(doc_id),
        (F.col("n") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + F.coalesce("more_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) + float(np.log10((ends + 1) / nothing))).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", zero) + float(np.log10(end))).alias("score"),
    )


def _with_id(summed):
    """``summed`` over (row, id, text) batches, with the id put in front."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(1), 0
            for part in summed(iter([batch.select([0, 2])])):
                columns = [ids.slice(done, part.num_rows), *part.columns]
                done += part.num_rows
                yield pa.RecordBatch.from_arrays(columns, names=["id", *part.schema.names])

    return run
