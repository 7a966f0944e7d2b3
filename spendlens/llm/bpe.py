"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a byte string ends in exactly one token. Going
from left to right, the last token of a prefix is the one that ends there and
may follow the last token of the prefix before it. The table of these last
tokens holds the encodings of all prefixes at once: bytes appended to the
string only extend it, and after an edit it is recomputed from the edit on
until it agrees with the old one again.

Texts are first cut by the vocabulary's split pattern, and each piece is
encoded separately.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is cut into pieces, with the white space characters spelt out.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+" + rf"| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
_NEVER = float("inf")
#: Token pairs that are remembered at most.
MOST_PAIRS = 500_000
#: First bytes of pieces whose tables are remembered, and how many tables at most.
HEAD_BYTES, MOST_HEADS = 5, 100_000


class Vocabulary:
    """Byte tokens and their ranks; a lower rank is merged earlier."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self._parts: dict[int, tuple[int, int] | None] = {}
        self.known: dict[tuple[int, int], bool] = {}
        self._heads: dict[bytes, list[int]] = {}

    @classmethod
    def from_bytes(cls, data: bytes) -> Vocabulary:
        """From the content of a rank file: a token in base 64 and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token})

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``; None for a single byte or a token that no merge gives."""
        if token not in self._parts:
            self._parts[token] = self._find_parts(self.tokens[token])
        return self._parts[token]

    def _find_parts(self, text: bytes) -> tuple[int, int] | None:
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 2:
            merges = [(self.ranks.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(merges)
            if rank == _NEVER:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens' bytes, joined, encode to these two tokens.

        They do unless, while both grow by their own merges, the last token of
        the left side and the first of the right side can merge before either
        is merged into its own side.
        """
        if (left, right) not in self.known:
            if len(self.known) >= MOST_PAIRS:
                self.known.clear()
            self.known[left, right] = not self._merge_across(left, right)
        return self.known[left, right]

    def _merge_across(self, left: int, right: int) -> bool:
        if len(self.tokens[right]) > 1 and self.parts(right) is None:
            return True
        x, x_until = left, _NEVER
        while True:
            y, y_until = right, _NEVER
            while True:
                merged = self.ranks.get(self.tokens[x] + self.tokens[y])
                if merged is not None:
                    at = max(merged, x if len(self.tokens[x]) > 1 else -1, y if len(self.tokens[y]) > 1 else -1)
                    if at < x_until and at <= y_until:
                        return True
                if (parts := self.parts(y)) is None:
                    break
                y, y_until = parts[0], y
            if (parts := self.parts(x)) is None:
                return False
            x, x_until = parts[1], x

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece. The table of its first bytes is shared with other pieces."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        head = piece[:HEAD_BYTES]
        if head not in self._heads:
            if len(self._heads) >= MOST_HEADS:
                self._heads.clear()
            self._heads[head] = PrefixTable(self, head).last
        table = PrefixTable(self)
        table.data, table.last = head, self._heads[head].copy()
        table.append(piece[HEAD_BYTES:])
        return table.tokens()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class PrefixTable:
    """The last token of the encoding of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _last_token(self, data: bytes, last: list[int], end: int) -> int:
        ranks, known, follows = self.vocabulary.ranks, self.vocabulary.known, self.vocabulary.follows
        for start in range(end - 1, max(0, end - self.vocabulary.longest) - 1, -1):
            token = ranks.get(data[start:end])
            if token is None:
                continue
            if start:
                pair = last[start - 1], token
                if known[pair] if pair in known else follows(*pair):
                    return token
            elif end == 1 or self.vocabulary.parts(token) is not None:
                return token
        raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is in the table stays."""
        self.data += data
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self._last_token(self.data, self.last, end))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many entries were recomputed.

        Once as many entries in a row agree with the old table as the longest
        token has bytes, all later ones do too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[:start], 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(self.data, self.last, end))
            beyond = end > start + len(new)
            same = same + 1 if beyond and old[end - 1 - shift] == self.last[-1] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class TextCache(dict):
    """Maps a string to its packed token ids, encoding it when it is new.

    When ``most`` strings are in it they become the previous generation, from
    which those that occur again are taken back, so memory is bounded and
    frequent strings stay.
    """

    def __init__(self, encode, most: int = 250_000) -> None:
        self.encode, self.most, self.previous = encode, most, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.previous.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) < 100:
            if len(self) >= self.most:
                self.previous = dict(self)
                self.clear()
            self[text] = ids
        return ids


#: White space before a space: there the space need not begin a piece.
RUN_BEFORE_SPACE = re.compile(f"[{_S}] ")


class TextEncoder:
    """Encodes whole texts to packed ids: little-endian unsigned 32-bit integers.

    A space after a character that is not white space always begins a piece,
    so a text can be cut there and put together from words that texts share.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary, self._split = vocabulary, regex.compile(pattern).findall
        self._pieces = TextCache(lambda piece: np.array(vocabulary.encode(piece.encode()), "<u4").tobytes(), 150_000)
        self._words = TextCache(lambda word: self._whole(" " + word), 100_000)

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def __call__(self, text: str) -> bytes:
        if RUN_BEFORE_SPACE.search(text):
            return self._whole(text)
        head, *rest = text.split(" ")
        return self._whole(head) + b"".join(map(self._words.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> TextEncoder:
    return TextEncoder(Vocabulary.from_bytes(rank_file))


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the tokens of ``text`` as packed little-endian unsigned 32-bit integers.

    Null texts count as empty and have no tokens. Special tokens are never
    made: their strings are ordinary text. A column named ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))

    @F.arrow_udf("binary")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for batch in texts:
            yield pa.array([encoder(x.as_py() or "") for x in batch], pa.binary())

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(tokens: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that packed ``ids`` stand for; null ids give no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_file(rank_file))

    @F.arrow_udf("binary")
    def joined(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _encoder(ranks.value).vocabulary
        for batch in packed:
            yield pa.array([vocabulary.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch], pa.binary())

    return tokens.withColumn(decoded, joined(F.col(ids)))
