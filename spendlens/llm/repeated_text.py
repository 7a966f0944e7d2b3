"""Removing long strings that occur more than once in a corpus.

Every byte goes that lies in a string of ``length`` bytes which also starts
anywhere else. Sorting the suffixes of a whole corpus would need all of it in
one place, so it is first dealt out. A string's key is the smallest hash of the
shorter strings in it; equal strings have equal keys. Neighbouring strings
mostly share their key, so a document falls into pieces, each standing for the
strings that it holds. Only pieces whose key occurs again can hold a repeated
string. Different pieces of one key are sorted together by their suffixes, and
``suffixes`` finds what they share; equal pieces are entered once and marked.
Where all pieces of a key are equal, there is nothing left to compare.

A key with very many different pieces would not fit one task. Their strings
are counted one by one instead, by hashes of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.row_filter import flag_possible, possible
from spendlens.llm.suffixes import END, MOST, repeated_strings
from spendlens.sources.run_tables import RunTables
from spendlens.llm.words import mix, text_bytes

#: Fewest bytes of the shorter strings whose smallest hash is a string's key.
GRAM = 70
#: Most strings of a piece. No more than these share one shorter string, or a cut would make its key occur again.
STRINGS = 131
_PLACE = np.uint64(21)
#: Strings are hashed for so many starts at a time, however long texts are.
SECTION = 1 << 16
#: Pieces are sorted in batches of about this many bytes.
BATCH = 1 << 17

_BASE = 0xD1342543DE82EF95
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Hashes:
    """Hashes of any span of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(17, len(data).bit_length())
        self.down = _powers(pow(_BASE, -1, 1 << 64), size + 1)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(_VALUES[data] * _powers(_BASE, size + 1)[: len(data)])))

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[: len(self.sums)][start])


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first start, strings, key, twice, hash) of the pieces of some texts, section by section.

    ``twice`` marks pieces that may hold a string twice, as the shorter string
    of their key is in more than one place.
    """
    gram = max(min(GRAM, length), length - STRINGS + 1)
    for base in range(0, len(data) - length + 1, SECTION):
        part = data[base : base + SECTION + length - 1]
        hashes = _Hashes(part)
        grams = hashes(slice(0, len(part) - gram + 1), slice(gram, len(part) + 1))
        # The low bits say where a hash is, so the first of the smallest ones is found.
        least = grams >> _PLACE << _PLACE | np.arange(len(grams), dtype=np.uint64)
        width, window = 1, length - gram + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)
        least, n = grams[at], len(least)
        moves = np.concatenate(([0], np.cumsum(at[1:] != at[:-1])))
        begins = np.searchsorted(offsets, [base, base + n], "right")
        bounds = np.clip(offsets[begins[0] - 1 : begins[1] + 1], base, base + n)
        # Whether a string from each position ends in the same text.
        inside = np.arange(base, base + n) <= np.repeat(offsets[begins[0] : begins[1] + 1] - length, np.diff(bounds))
        new = np.ones(n + 1, bool)
        new[1:n] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        new[bounds[:-1] - base] = True
        first = np.flatnonzero(new)
        size = np.diff(first)
        first, size = first[:-1][inside[first[:-1]]], size[inside[first[:-1]]]
        # Long runs, as in text that repeats itself, are cut.
        cuts = -(-size // STRINGS)
        k = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        first, size = np.repeat(first, cuts) + k * STRINGS, np.minimum(np.repeat(size, cuts) - k * STRINGS, STRINGS)
        text = np.searchsorted(offsets, first + base, "right") - 1
        twice = moves[first] < moves[first + size - 1]
        yield text, first + base - offsets[text], size, least[first].view(np.int64), twice, hashes(first, first + size + length - 1).view(np.int64)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, first, n, key, twice, digest in _pieces(*text_bytes(batch.column("text")), length):
                places = batch.select(["id", "mark"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*places.columns, pa.array(first), pa.array(n.astype(np.int32)), pa.array(key), pa.array(twice), pa.array(digest)],
                    ["id", "mark", "first", "n", "key", "twice", "hash"],
                )

    return texts.mapInArrow(cut, "id bigint, mark int, first bigint, n int, key bigint, twice boolean, hash bigint")


def _repeated_keys(cut: DataFrame) -> DataFrame:
    """The pieces whose key occurs again; one of each set of equal pieces is ``entered``, and ``copied`` if there are more.

    ``pieces`` counts the different pieces of a key, and ``within`` says whether
    any may hold a string twice. Rows are dealt out once, by key.
    """
    of_key, equal = Window.partitionBy("key"), Window.partitionBy("key", "hash")
    again = cut.withColumn("places", F.sum(F.col("twice").cast("int") + 1).over(of_key)).where("places > 1").drop("places")
    marked = again.withColumn("entered", F.row_number().over(equal.orderBy("id", "mark", "first")) == 1)
    marked = marked.withColumn("copied", F.count("*").over(equal) > 1)
    different = F.sum(F.col("entered").cast("int")).over(of_key)
    return marked.withColumns({"pieces": different, "within": F.max("twice").over(of_key)}).drop("twice")


def _shared(pieces: DataFrame, length: int) -> DataFrame:
    """(key, hash, first, last): runs of bytes in repeated strings, by their place in a piece.

    ``pieces`` has (key, hash, copied, body), all pieces of a key together.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(waiting: pa.Table) -> pa.RecordBatch:
            bodies = waiting["body"].combine_chunks().cast(pa.large_binary())
            bounds = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset :][: len(bodies) + 1]
            ended = bounds - bounds[0] + np.arange(len(bounds))
            data = np.full(ended[-1], END, np.uint8)
            holds = np.ones(len(data), bool)
            holds[ended[1:] - 1] = False
            data[holds] = np.frombuffer(bodies.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
            repeated = repeated_strings(data, length)
            copied = waiting["copied"].to_numpy()
            room = np.repeat(ended[1:] - 1, np.diff(ended)) - np.arange(len(data))
            repeated |= np.repeat(copied, np.diff(ended)) & (room >= length)
            edge = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
            start, end = edge[::2], edge[1::2] + length - 1
            piece = np.searchsorted(ended, start, "right") - 1
            found = waiting.select(["key", "hash"]).take(pa.array(piece)).combine_chunks()
            spans = [pa.array(start - ended[piece]), pa.array(end - ended[piece])]
            return pa.RecordBatch.from_arrays([found["key"].combine_chunks(), found["hash"].combine_chunks(), *spans], ["key", "hash", "first", "last"])

        # A key's pieces stay together: a batch ends where another key begins.
        waiting, size, last = [], 0, None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sizes = np.concatenate(([0], np.cumsum(pa.compute.binary_length(batch.column("body")).to_numpy() + 1)))
            begin = done = 0
            for end in [*(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(batch)]:
                group = int(sizes[end] - sizes[done])
                if size and size + group > BATCH and keys[done] != last:
                    yield search(pa.Table.from_batches([*waiting, batch.slice(begin, done - begin)]))
                    waiting, size, begin = [], 0, done
                size, last, done = size + group, keys[done], end
            waiting.append(batch.slice(begin))
        if size:
            yield search(pa.Table.from_batches(waiting))

    grouped = pieces.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(find, "key bigint, hash bigint, first bigint, last bigint")


def _counted(pieces: DataFrame, length: int, tables: RunTables) -> DataFrame:
    """The same as ``_shared`` by counting whole strings, for keys of any number of pieces."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in enumerate(batch.column("body")):
                data = np.frombuffer(body.as_py(), np.uint8)
                at = np.arange(len(data) - length + 1)
                whole = _Hashes(data)(at, at + length).view(np.int64)
                place = batch.select(["key", "hash", "copied"]).take(pa.array(np.full(len(at), row)))
                yield pa.RecordBatch.from_arrays([*place.columns, pa.array(at), pa.array(whole)], ["key", "hash", "copied", "first", "string"])

    found = tables.keep(pieces.mapInArrow(strings, "key bigint, hash bigint, copied boolean, first bigint, string bigint"))
    again = found.groupBy("key", "string").agg(F.sum(F.col("copied").cast("int") + 1).alias("n")).where("n > 1")
    return found.join(again, ["key", "string"], "left_semi").select("key", "hash", "first", (F.col("first") + length).alias("last"))


def _without(texts: DataFrame) -> DataFrame:
    """Take the bytes of all ``runs`` out of the texts; runs may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, runs in zip(batch.column("body"), batch.column("runs")):
                body = text.as_py()
                first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
                if not len(first):
                    kept.append(body)
                    spans.append([])
                    continue
                order = np.argsort(first)
                first, reach = first[order], np.maximum.accumulate(last[order])
                new = np.concatenate(([True], first[1:] > reach[:-1]))
                starts, ends = first[new].tolist(), reach[np.concatenate((new[1:], [True]))].tolist()
                kept.append(b"".join(body[a:b] for a, b in zip([0, *ends], [*starts, len(body)])))
                spans.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc", "kept", "spans"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc {kind}, kept binary, spans array<struct<start:bigint,end:bigint>>")


def remove_repeated(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, what is ``kept`` of its text as UTF-8 bytes, and the removed ``spans``.

    A byte is removed if a string of ``length`` bytes around it starts at
    another place too, in this or any other document. All places lose it, the
    first included. Spans are maximal and count bytes from 0. Null and empty
    texts have nothing to remove. Ids are whole numbers; rows of equal id and
    text, and rows without an id, are documents of their own. Other columns
    are ignored.
    """
    tables = RunTables(docs.sparkSession, "repeated_text")
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.col(doc_id).cast("long")
    texts = docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(known, F.xxhash64(body)).alias("id"), F.hash(known.isNull(), body).alias("mark"), body.alias("text")
    )
    place = ["id", "mark"]
    pieces, pieces_path = tables.keep_at(_repeated_keys(_cut(texts.where(F.octet_length("text") >= length), length)))
    different = pieces.where("entered")
    # A key with one piece that holds no string twice has nothing to compare: the piece is copied whole.
    alone, most = "pieces = 1 and not within", (MOST - BATCH) // (STRINGS + length)

    def with_bodies(of: DataFrame) -> DataFrame:
        entries = of.groupBy(*place).agg(F.collect_list(F.struct("key", "hash", "copied", "first", "n")).alias("entries"))
        sources = possible(texts, place, of.select(*place)).select(*place, F.col("text").cast("binary").alias("body"))

        def entry(e: Column) -> Column:
            span = F.substring("body", (e["first"] + 1).cast("int"), e["n"] + (length - 1))
            return F.struct(*[e[name].alias(name) for name in ("key", "hash", "copied")], span.alias("body"))

        return sources.join(entries, place).select(F.inline(F.transform("entries", entry)))

    found = _shared(with_bodies(different.where(f"not ({alone}) and pieces <= {most}")), length)
    crowded = different.where(F.col("pieces") > most)
    if not crowded.isEmpty():
        found = found.union(_counted(with_bodies(crowded), length, tables))
    whole = different.where(alone).select("key", "hash", F.lit(0).alias("first"), (F.col("n") + (length - 1)).alias("last"))
    found = pieces.select(*place, "first", "key", "hash").join(found.union(whole).toDF("key", "hash", "from", "to"), ["key", "hash"])
    run = F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    runs = tables.keep(found.groupBy(*place).agg(F.collect_set(run).alias("runs")))
    tables.drop(pieces_path)
    flagged = flag_possible(texts, place, runs, "touched").withColumn("body", F.col("text").cast("binary"))
    touched = flagged.where("touched").join(runs, place, "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    whole = flagged.where("not touched").select("doc", F.col("body").alias("kept"), none.alias("spans"))
    empty = F.array().cast("array<struct<first:bigint,last:bigint>>")
    cut = _without(touched.select("doc", "body", F.coalesce("runs", empty).alias("runs")))
    return whole.union(cut).withColumnRenamed("doc", doc_id)
