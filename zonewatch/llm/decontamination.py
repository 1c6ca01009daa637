"""Find and remove passages of benchmark items in training documents.

Executors build an FM-index for each shard of document words and search every
benchmark window in it.  Before that, words that no benchmark item holds, and
pairs of words that none holds in this order, are cut out: no window can reach
across them, so a shard has room for the words that matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from zonewatch.llm.common import map_batches, slices
from zonewatch.llm.fm_index import FMIndex

#: A word: ASCII letters and digits and everything beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FOUND = [StructField("n_words", LongType()), StructField("hits", ArrayType(IntegerType())),
         StructField("items", ArrayType(StringType()))]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(WORD_BYTES).split()


class Windows:
    """All windows of ``size`` consecutive words of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], dict[str, None]] = {}
        for item_id, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - size + 1) if words else 0):
                found.setdefault(tuple(words[i:i + size]), {})[item_id] = None
        self.items = [list(x) for x in found.values()]
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.patterns = np.zeros((len(found), size), np.int64)
        for i, w in enumerate(found):
            self.patterns[i, :len(w)] = w
        self.shortest = int(self.lengths.min(initial=size))
        pairs = np.zeros(1 << 22, bool)  # a false hit here only makes the shard longer
        left, right = self.patterns[:, :-1].ravel(), self.patterns[:, 1:].ravel()
        pairs[self._slot(left, right)[right > 0]] = True
        self.pairs = pairs

    @staticmethod
    def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 7 & ((1 << 22) - 1)

    def chains(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches of ``words`` that could hold a window; 0 is a word of no item."""
        known = words > 0
        joined = known[:-1] & known[1:]
        joined[joined] = self.pairs[self._slot(words[:-1][joined], words[1:][joined])]
        start = np.flatnonzero(known & ~np.append(False, joined))
        end = np.flatnonzero(known & ~np.append(joined, False)) + 1
        long = end - start >= self.shortest
        return start[long], end[long]


def _occurrences(shard: list[np.ndarray], windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and word positions in the joined shard."""
    index = FMIndex(np.concatenate(shard))
    low, high = index.search(windows.patterns, windows.lengths)
    count = high - low
    window = np.repeat(np.arange(len(low)), count)
    row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return window, index.locate(row)


def _search(texts: list[str | None], windows: Windows, room: int) -> tuple[list[int], list[list], list[list]]:
    """For each text: its words, merged hit spans as start, end, start, end..., and the items found."""
    counts, hits, items = [], [[] for _ in texts], [set() for _ in texts]
    shard, begins, docs, places, used = [], [], [], [], 0

    def flush() -> None:
        if not shard:
            return
        window, at = _occurrences(shard, windows)
        chain = np.searchsorted(begins, at, side="right") - 1
        place = at - np.array(begins)[chain] + np.array(places)[chain]
        for w, doc, start in zip(window.tolist(), np.array(docs)[chain].tolist(), place.tolist()):
            hits[doc].append((start, start + int(windows.lengths[w])))
            items[doc].update(windows.items[w])

    for doc, text in enumerate(texts):
        words = words_of(text)
        counts.append(len(words))
        if len(words) < windows.shortest or not windows.items:
            continue
        numbers = np.fromiter(map(windows.number.get, words, repeat(0)), np.int64, len(words))
        for start, end in zip(*(x.tolist() for x in windows.chains(numbers))):
            shard.append(np.append(numbers[start:end], 0))
            begins.append(used)
            docs.append(doc)
            places.append(start)
            used += end - start + 1
            if used >= room:
                flush()
                shard, begins, docs, places, used = [], [], [], [], 0
    flush()
    return counts, [_merged(x) for x in hits], [sorted(x) for x in items]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) if n > 1 else items
        yield [(r["item_id"] or "", r["text"]) for r in part.collect()]


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = 8 << 20,
                         room: int = 1 << 19) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` (replaced if they exist).

    ``hits`` lists the word places covered by any benchmark window of ``size``
    words, as start, end, start, end...; an item with fewer words is one window.
    ``items`` are the ids (as text) of the items found, sorted.  Null texts have
    no words; items without words match nothing.  The benchmark is searched in
    blocks of ``block_bytes``, each sent to the executors on its own, so its
    size has no limit; ``room`` is the number of words in a shard's index.
    """
    names = [f.name for f in FOUND]
    docs = docs.select(*(c for c in docs.columns if c not in names))
    columns = docs.columns
    out = docs.select("*", F.lit(None).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                      F.array().cast("array<string>").alias("items"))
    schema = StructType([*docs.schema.fields, *FOUND])
    for block in _blocks(benchmark, block_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def rows(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            windows = Windows(sent.value, size)
            for batch in slices(batches, 4096):
                n, hits, items = _search(batch.column("text").to_pylist(), windows, room)
                before = batch.column(len(columns) + 1).to_pylist(), batch.column(len(columns) + 2).to_pylist()
                hits = [_merged([*zip(b[::2], b[1::2]), *zip(h[::2], h[1::2])]) if b else h for b, h in zip(before[0], hits)]
                items = [sorted({*b, *i}) if b else i for b, i in zip(before[1], items)]
                data = [batch.column(i) for i in range(len(columns))]
                yield pa.record_batch([*data, pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                                       pa.array(items, pa.list_(pa.string()))], schema.names)

        out = map_batches(out, rows, schema)
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: words, words hit, items found with a digest of their ids, and a flag."""
    found = find_benchmark_words(docs.select("doc_id", "text"), benchmark, size).drop("text")
    hit = F.aggregate(F.sequence(F.lit(0), F.size("hits") - 2, F.lit(2)), F.lit(0).cast("long"),
                      lambda total, i: total + F.get("hits", i + 1) - F.get("hits", i))
    return found.select("doc_id", "n_words", F.when(F.size("hits") > 0, hit).otherwise(0).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all rows stay, other texts are untouched."""
    found = find_benchmark_words(docs, benchmark, size)
    columns = found.columns[:-len(FOUND)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [_without(t, h) if h else t
                     for t, h in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist())]
            yield pa.record_batch([pa.array(texts, pa.string()) if c == "text" else batch.column(i)
                                   for i, c in enumerate(columns)], columns)

    return map_batches(found, cut, found.select(*columns).schema)


def _without(text: str, hits: list[int]) -> str:
    spans = [m.span() for m in WORD.finditer(_ascii_lower(text))]
    kept, done = [], 0
    for start, end in zip(hits[::2], hits[1::2]):
        kept.append(text[done:spans[start][0]])
        done = spans[end - 1][1]
    return "".join([*kept, text[done:]])


def _ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})
