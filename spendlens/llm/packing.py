"""Packing of tokenised documents into as few training sequences as possible.

A pattern says how many pieces of each length share a sequence. The linear
program over patterns covers the histogram of piece lengths with the fewest
sequences. It is solved by multiplicative weights: every length has a price,
a knapsack finds the most valuable pattern at these prices, the pattern is
used a whole number of times, and the prices of the lengths it served go down.
What is left after the last round is packed best fit, longest first. Only the
histogram, which has one count per possible length, is handled in one place;
documents are then matched to patterns by their rank within their length.
"""

from __future__ import annotations

import functools
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.bpe import read_file
from spendlens.llm.words import text_bytes
from spendlens.sources.run_tables import RunTables

#: A pattern: (length, how many) pairs.
Pattern = tuple[tuple[int, int], ...]


def best_pattern(prices: np.ndarray, counts: np.ndarray, capacity: int) -> Pattern:
    """The most valuable pattern within ``capacity``, by dynamic programming.

    ``prices[n]`` is the value of a piece of length n. No length is used more
    often than ``counts`` has pieces of it.
    """
    value = np.zeros(capacity + 1)
    lengths, chosen = [], []
    for length in np.flatnonzero(counts)[::-1]:
        # Binary multiples reach every number of pieces up to the count.
        left, times = min(int(counts[length]), capacity // int(length)), 1
        while left > 0:
            times = min(times, left)
            size = int(length) * times
            with_it = value[: capacity + 1 - size] + prices[length] * times
            better = np.zeros(capacity + 1, bool)
            better[size:] = with_it > value[size:]
            value[size:] = np.maximum(value[size:], with_it)
            lengths.append((int(length), times))
            chosen.append(better)
            left, times = left - times, times * 2
    room, pattern = capacity, Counter()
    for (length, times), better in zip(reversed(lengths), reversed(chosen)):
        if better[room]:
            pattern[length] += times
            room -= length * times
    return tuple(sorted(pattern.items(), reverse=True))


def pack_rest(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Best fit, longest first, by length: equal open sequences are filled together."""
    rooms: list[Counter[Pattern]] = [Counter() for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        room = length
        while left and room < capacity:
            if not rooms[room]:
                room += 1
                continue
            pattern, there = rooms[room].popitem()
            fit = min(room // length, left)
            used = min(there, left // fit)
            if there > used:
                rooms[room][pattern] = there - used
            rooms[room - fit * length][(*pattern, (length, fit))] += used
            left -= used * fit
            room = length
        fit = capacity // length
        if left >= fit:
            rooms[capacity - fit * length][((length, fit),)] += left // fit
        if left % fit:
            rooms[capacity - left % fit * length][((length, left % fit),)] += 1
    return sum(rooms, Counter())


def plan(counts: np.ndarray, capacity: int, rounds: int = 200, rate: float = 0.1) -> Counter[Pattern]:
    """How often to use which pattern, so that all ``counts`` pieces are packed.

    ``counts[n]`` is the number of pieces of length n. A piece's price grows
    somewhat faster than its length, as short pieces fill gaps later on, times
    a weight that falls as its length is served.
    """
    shares = (np.arange(capacity + 1) / capacity) ** 1.3
    weights, left = np.ones(capacity + 1), counts.copy()
    used: Counter[Pattern] = Counter()
    for _ in range(rounds):
        pattern = best_pattern(shares * weights, left, capacity)
        if not pattern:
            break
        lengths, times = np.array(pattern).T
        uses = int((left[lengths] // times).min())
        used[pattern] += uses
        left[lengths] -= uses * times
        weights[lengths] *= np.exp(-rate * uses * times / counts[lengths])
    return used + pack_rest(left, capacity)


#: White space of one byte, and the last two bytes of all longer white space characters.
_SPACES = np.isin(np.arange(256), [*range(9, 14), 32])
_LONG_SPACES = [int.from_bytes(c.encode()[-2:], "big") for c in map(chr, range(128, 0x3001)) if c.isspace()]
_WORD_BYTES = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))
_SIGNS = ~_WORD_BYTES & (np.arange(256) < 128)
#: Texts are encoded in slices of about this many bytes.
SLICE = 1 << 22
#: Parts that the tokenizer is given at once.
CALL = 1 << 14


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of bytes between ``offsets`` of ``data``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def part_starts(data: np.ndarray) -> np.ndarray:
    """Whether a part of a text starts at each byte; parts can be encoded separately.

    A byte-level tokenizer never joins a letter or digit and a sign after it,
    nor anything but white space and white space after it.
    """
    before, after = data[:-1], data[1:]
    starts = np.ones(len(data), bool)
    starts[1:] = _WORD_BYTES[before] & _SIGNS[after] | (before > 32) & _SPACES[after]
    # White space of several bytes belongs to what follows.
    unsure = np.flatnonzero(starts[1:] & (before > 127))
    ends = data[unsure - 1].astype(np.int64) << 8 | data[unsure]
    starts[unsure[np.isin(ends, _LONG_SPACES)] + 1] = False
    return starts


class JsonEncoder:
    """Packed ids of texts by the file of a byte-level tokenizer of the ``tokenizers`` library.

    Texts are put together from parts that they share, mostly a word and the
    space before it. Each different part of a slice of texts is encoded once.
    Parts are remembered for later slices until there are more than ``most``;
    then only those of the latest slice stay.
    """

    def __init__(self, data: bytes, most: int = 500_000) -> None:
        self._tokenizer = Tokenizer.from_str(data.decode())
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        tokens = self._tokenizer.get_vocab()
        # A byte-level token is written with one character for each byte.
        self._n_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._n_bytes[list(tokens.values())] = [len(token) for token in tokens]
        self._most = most
        self._parts, self._ids = pa.array([], pa.large_binary()), pa.array([], pa.large_binary())

    def _has_special(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for special in self._special:
            found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        return found

    def _encode(self, parts: pa.Array) -> pa.Array:
        """The packed ids of each part."""
        ids = []
        for first in range(0, len(parts), CALL):
            texts = parts.slice(first, CALL).cast(pa.large_string()).to_pylist()
            found = self._tokenizer.encode_batch_fast([texts], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found[0].ids, "<u4"))
        if not ids:
            return parts
        ids = np.concatenate(ids)
        ends = np.cumsum(pc.binary_length(parts).to_numpy())
        stops = np.searchsorted(np.cumsum(self._n_bytes[ids]), ends) + 1
        return binary_array(ids, 4 * np.concatenate(([0], stops)))

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """The packed ids of different parts, which are remembered."""
        at = pc.index_in(parts, value_set=self._parts)
        new = parts.filter(at.is_null())
        # Long parts hardly occur again.
        ids, short = self._encode(new), pc.less(pc.binary_length(new), 100)
        places = at.to_numpy(zero_copy_only=False).copy()
        places[np.isnan(places)] = len(self._parts) + np.arange(len(new))
        found = pa.concat_arrays([self._ids, ids]).take(pa.array(places.astype(np.int64)))
        if len(self._parts) + len(new) > self._most:
            short = pc.less(pc.binary_length(parts), 100)
            self._parts, self._ids = parts.filter(short), found.filter(short)
        else:
            self._parts = pa.concat_arrays([self._parts, new.filter(short)])
            self._ids = pa.concat_arrays([self._ids, ids.filter(short)])
        return found

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        special = self._has_special(texts)
        data, offsets = text_bytes(texts)
        first = 0
        while first < len(texts):
            if special[first]:
                yield np.array(self._tokenizer.encode(texts[first].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
                first += 1
                continue
            last = int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            last = first + int(np.argmax(np.append(special[first:last], True)))
            yield from self._slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        starts = np.append(part_starts(data), True)
        starts[offsets] = True
        bounds = np.flatnonzero(starts)
        parts = binary_array(data, bounds).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        packed = ids.buffers()[2]
        stops = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(bounds, offsets)].tolist()
        for start, stop in zip(stops, stops[1:]):
            yield packed[start:stop].to_pybytes()


@functools.lru_cache(maxsize=2)
def _encoder(data: bytes) -> JsonEncoder:
    return JsonEncoder(data)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces."""
    data = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(data.value)
        for batch in batches:
            rows = []
            for document, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1))):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((document, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        # Python processes outlive their tasks; what is free is of use to others on the machine.
        pa.default_memory_pool().release_unused()

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(made, schema)


def _places(patterns: Counter[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """Of every length, runs of ranks: first rank, first sequence, pieces per sequence, offset of the first piece."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter[int] = Counter()
    sequence = 0
    for pattern, uses in patterns.items():
        offset = 0
        for length, times in pattern:
            runs.setdefault(length, []).append((taken[length], sequence, times, offset))
            taken[length] += times * uses
            offset += times * length
        sequence += uses
    return {length: tuple(np.array(column) for column in zip(*found)) for length, found in runs.items()}


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids followed by ``end_id``; null texts count as
    empty and are packed as ``end_id`` alone. Documents longer than
    ``capacity`` are cut into pieces of that length, the first of which may be
    shorter; no other document is cut. ``offset`` is the piece's place in its
    sequence, which has no gaps. Repeated rows are packed each for itself.
    """
    tables = RunTables(docs.sparkSession, "packing")
    cut_up = pieces(docs, tokenizer_file, capacity, end_id, doc_id, text)
    found = tables.keep(cut_up.withColumn("task", F.spark_partition_id()))

    # A piece's rank within its length: earlier tasks first, then by id in the task.
    by_task = found.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.select(
        "length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before")
    )
    in_task = F.row_number().over(Window.partitionBy("length", "task").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = found.withColumn("in_task", in_task).join(before, ["length", "task"])

    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan(counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in np.unique(length).tolist():
            own = np.flatnonzero(length == n)
            firsts, sequences, times, offsets = places[n]
            run = np.searchsorted(firsts, rank[own], "right") - 1
            inside = rank[own] - firsts[run]
            sequence[own] = sequences[run] + inside // times[run]
            offset[own] = offsets[run] + inside % times[run] * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    place = placed("length", F.col("before") + F.col("in_task") - 1)
    columns = ["piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return ranked.withColumn("place", place).select(F.col("doc_id").alias(doc_id), *columns)
