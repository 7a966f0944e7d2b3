"""URL allow and block rules, looked up in a sorted array of digests.

A rule is a host and the beginning of a path, like ``example.com/en/``. The
index file holds the rules' 64-bit xxhash digests in order, then their texts.
Every task maps the file into memory, so processes on one machine share a
copy, and looks up all hosts and path beginnings of its URLs by one binary
search over arrays. A hit counts only if the stored text is equal, so digests
that collide do no harm.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.storage import run_location

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def index_bytes(rules: Iterable[tuple[str, str]]) -> bytes:
    """The index file of (rule, verdict) pairs; of equal rules the last one holds."""
    known = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        known[(host.lower() + slash + path).encode()] = verdict
    found = sorted((xxhash.xxh64_intdigest(rule), rule, verdict.encode()) for rule, verdict in known.items())
    digests = np.array([digest for digest, _, _ in found], "<u8")
    texts = [part for _, rule, verdict in found for part in (rule, verdict)]
    bounds = np.cumsum([0, *map(len, texts)], dtype="<u8")
    # Lengths of hosts and paths that occur, so that only these are looked up.
    lengths = np.array(sorted({len(rule) - rule.find(b"/") if b"/" in rule else 0 for rule in known}), "<u8")
    head = np.array([len(found), len(lengths)], "<u8")
    return b"".join([head.tobytes(), lengths.tobytes(), digests.tobytes(), bounds.tobytes(), *texts])


class RuleIndex:
    """An index file mapped into memory."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        n, n_lengths = self._numbers(0, 2).tolist()
        self.path_lengths = self._numbers(2, n_lengths).tolist()
        self.digests = self._numbers(2 + n_lengths, n)
        self.bounds = self._numbers(2 + n_lengths + n, 2 * n + 1)
        self.texts = self.data[8 * (3 + n_lengths + 3 * n) :]

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return self.data[8 * at : 8 * (at + n)].view("<u8")

    def _text(self, k: int) -> bytes:
        return self.texts[int(self.bounds[k]) : int(self.bounds[k + 1])].tobytes()

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every rule text that would fit the URL."""
        labels = host.split(".")
        hosts = [".".join(labels[k:]).encode() for k in range(len(labels))]
        begin = path.encode()
        starts = [begin[:n] for n in self.path_lengths if n <= len(begin)]
        return [h + start for h in hosts for start in starts]

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The longest rule that fits each URL, and its verdict.

        Of rules of one length, that with the longer host is taken.
        """
        tried = [self.candidates(host, path) for host, path in zip(hosts, paths)]
        flat = [text for own in tried for text in own]
        row = np.repeat(np.arange(len(tried)), [len(own) for own in tried])
        digests = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        first, last = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, "right")
        best: list[tuple[int, int, int] | None] = [None] * len(tried)
        for k in np.flatnonzero(first < last).tolist():
            for at in range(int(first[k]), int(last[k])):
                if self._text(2 * at) == flat[k]:
                    host_size = (flat[k] + b"/").find(b"/")
                    best[row[k]] = max(best[row[k]] or (0, 0, 0), (len(flat[k]), host_size, at))
        return [hit and (self._text(2 * hit[2]).decode(), self._text(2 * hit[2] + 1).decode()) for hit in best]


@functools.lru_cache(maxsize=4)
def _open(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def _share(spark: SparkSession, data: bytes) -> str:
    """Write the index to the shared folder and have every executor fetch it; returns its name."""
    name = f"url-rules-{uuid4().hex}"
    path = f"{run_location(spark, 'url_filter')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    for at in range(0, len(data), 1 << 24):
        out.write(data[at : at + (1 << 24)])
    out.close()
    spark.sparkContext.addFile(path)
    return name


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their URLs.

    ``rules`` are (host and path beginning, verdict) pairs. A rule fits its
    host and all subdomains where the path starts with the rule's path; the
    longest one that fits decides. Without one, ``rule`` is null and the
    verdict ``otherwise``. Columns of these names are replaced.
    """
    name = _share(pages.sparkSession, index_bytes(rules))

    @F.arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _open(name)
        for hosts, paths in batches:
            found = index.longest(hosts.to_pylist(), paths.to_pylist())
            rule, verdict = [hit and hit[0] for hit in found], [hit[1] if hit else otherwise for hit in found]
            yield pa.StructArray.from_arrays([pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=["rule", "verdict"])

    host, path = url_parts(F.col(url))
    both = pages.withColumns({"host": host, "path": path}).withColumn("_judged", judged("host", "path"))
    return both.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
