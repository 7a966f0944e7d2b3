"""Ranked search of all documents for the terms of many short items.

The terms of all items form one Aho-Corasick automaton, which every task holds.
It reads a document once, however many terms there are, and its matches say
which term was found and so which items it counts for; no index of the
documents is built. A term is guarded by a space on either side, and all that
lies between terms is read as spaces, so only whole terms match.

A term is a run of digits, letters and characters beyond ASCII, with A to Z
lower-cased. A document's weight for a term found tf times in it is

    idf * ((10**9 * tf) div (1000 * tf + 12 * m)),  m = 75 + (25 * n * N) div L,

where n is its number of terms, N the number of documents with terms, L the
number of terms in all documents, and idf is floor(1000 * ln((2N + 2) / (2df + 1)))
for a term that df documents hold. Apart from the logarithm these are whole
numbers, so results don't depend on the order of adding up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Items are searched for in blocks of about this many terms, which bounds what a task holds.
BLOCK_TERMS = 200_000
#: Scores are added up for so many pairs of a document's term and an item at a time.
PAIRS = 1 << 20

_SPACED = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_SPACED).split()


@dataclass
class Block:
    """Items that are searched for together: their ids and, term by term, the items that hold it."""

    ids: pa.Array
    terms: list[bytes]
    bounds: np.ndarray  # the entries of term t are bounds[t] to bounds[t + 1]
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, terms: list[list[bytes]]) -> Block:
        held = sorted((term, item, n) for item, words in enumerate(terms) for term, n in Counter(words).items())
        names = sorted({term for term, _, _ in held})
        sizes = Counter(term for term, _, _ in held)
        bounds = np.cumsum([0, *(sizes[name] for name in names)])
        return cls(ids, names, bounds, *(np.array([row[k] for row in held], np.int64) for k in (1, 2)))

    def counter(self) -> Callable[[bytes | None], tuple[int, np.ndarray, np.ndarray]]:
        """A function from a text to its number of terms, and which of the block's it holds how often."""
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()

        def count(text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
            spaced = (text or b"").translate(_SPACED)
            found = automaton.iter(f" {spaced.decode('latin-1')} ")
            return len(spaced.split()), *np.unique(np.fromiter(map(itemgetter(1), found), np.int64), return_counts=True)

        return count


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Block]:
    kind = to_arrow_type(items.schema[item_id].dataType)
    ids, terms, size = [], [], 0
    for row in items.select(item_id, F.col(text).cast("binary")).toLocalIterator():
        words = terms_of(row[1])
        if not words:
            continue
        ids.append(row[0])
        terms.append(words)
        size += len(words)
        if size >= BLOCK_TERMS:
            yield Block.of(pa.array(ids, kind), terms)
            ids, terms, size = [], [], 0
    if ids:
        yield Block.of(pa.array(ids, kind), terms)


def _frequencies(texts: DataFrame, block: Block) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and documents that hold each of the block's terms."""
    size = len(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, matches = np.zeros(size + 2, np.int64), block.counter()
        for batch in batches:
            for text in batch.column("_text"):
                n, found, _ = matches(text.as_py())
                held[found] += 1
                held[size] += n > 0
                held[size + 1] += n
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    held = np.zeros(size + 2, np.int64)
    for term, n in texts.select("_text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return int(held[size]), int(held[size + 1]), held[:size]


class _Best:
    """The best documents found so far for each item."""

    def __init__(self, block: Block, top: int, doc_type: pa.DataType) -> None:
        self.block, self.top, self.least = block, top, np.ones(len(block.ids), np.int64)
        self.rows = pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], doc_type)], ["item", "score", "doc"])

    def add(self, docs: pa.Array, row: np.ndarray, found: np.ndarray, gains: np.ndarray) -> None:
        """Add up the gains that ``docs[row]`` have from the terms ``found``.

        Rows ascend, and all gains of a document come in one call.
        """
        block, n_items = self.block, len(self.block.ids)
        n = block.bounds[found + 1] - block.bounds[found]
        entry = np.arange(n.sum()) + np.repeat(block.bounds[found] - (np.cumsum(n) - n), n)
        totals = np.zeros((row[-1] - row[0] + 1) * n_items, np.int64)
        np.add.at(totals, np.repeat(row - row[0], n) * n_items + block.items[entry], np.repeat(gains, n) * block.repeats[entry])
        some = np.flatnonzero(totals >= np.tile(self.least, len(totals) // n_items))
        new = pa.table([pa.array(some % n_items), pa.array(totals[some]), docs.take(pa.array(some // n_items + row[0]))], self.rows.schema)
        rows = pa.concat_tables([self.rows, new]).sort_by([("item", "ascending"), ("score", "descending"), ("doc", "ascending")])
        item = rows["item"].to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = np.flatnonzero(place == self.top - 1)
        self.least[item[full]] = rows["score"].to_numpy()[full]
        self.rows = rows.filter(pa.array(place < self.top)).combine_chunks()


def _search(texts: DataFrame, block: Block, top: int, item_type: str) -> DataFrame:
    """For each item of a block, the best documents of every task."""
    n_docs, n_terms, held = _frequencies(texts, block)
    idf = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    doc_type = texts.schema["_doc"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, best = block.counter(), _Best(block, top, to_arrow_type(doc_type))
        sizes = np.diff(block.bounds)
        for batch in batches:
            waiting: list[tuple[np.ndarray, ...]] = []
            pairs = 0
            for row, text in enumerate(batch.column("_text")):
                n, found, tf = matches(text.as_py())
                if len(found):
                    m = 75 + 25 * n * n_docs // n_terms
                    waiting.append((np.full(len(found), row), found, idf[found] * (10**9 * tf // (1000 * tf + 12 * m))))
                    pairs += int(sizes[found].sum())
                if waiting and (pairs >= PAIRS or (row - waiting[0][0][0]) * len(block.ids) >= PAIRS):
                    best.add(batch.column("_doc"), *map(np.concatenate, zip(*waiting)))
                    waiting, pairs = [], 0
            if waiting:
                best.add(batch.column("_doc"), *map(np.concatenate, zip(*waiting)))
        item, total, doc = (column.combine_chunks() for column in best.rows.columns)
        yield pa.RecordBatch.from_arrays([item, block.ids.take(item), doc, total], ["_item", "item_id", "doc_id", "score"])

    return texts.mapInArrow(score, f"_item long, item_id {item_type}, doc_id {doc_type.simpleString()}, score long")


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item, best first.

    Documents of equal score go by ascending id, one without an id last. Only
    scores above 0 are listed, so an item can have fewer rows, or none if it
    is null or has no terms. Rows that repeat are documents or items of their
    own; further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).cast("binary").alias("_text"))
    item_type, doc_type = (df.schema[name].dataType.simpleString() for df, name in ((items, item_id), (docs, doc_id)))
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
    order = Window.partitionBy("_item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for block in _blocks(items, item_id, item_text):
        ranked = _search(texts, block, top, item_type).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
