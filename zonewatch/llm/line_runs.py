"""Delete later copies of passages that occur more than once in a corpus.

A passage counts from ``min_words`` words, wherever it starts and ends, so every
run of that many words (a window) is compared.  Two steps keep this small.  A
window's mark is the least hash of the short word groups in it.  Equal windows
have equal marks, and neighbours mostly share theirs, so only marks are compared
first.  Where all documents with a mark also agree on the words around it, its
windows are copies as they stand.  Only near the ends of passages they differ,
and there the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from zonewatch.llm.common import kept_in_stage, map_batches, stored

#: A code point that no valid text holds marks where lines end.
MARK = "\ud800"
NO_ID = -(1 << 63)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
SPACE = np.array([chr(b).isspace() and b < 128 for b in range(256)])
WIDE_SPACES = [c for c in map(chr, range(128, 0x3001)) if c.isspace()]


def lines_of(text: str) -> list[str]:
    """The text cut after line feeds and after a sentence's end; joined they give the text again."""
    for end in (". ", "! ", "? ", "\n"):
        text = text.replace(end, end + MARK)
    return text.split(MARK)


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@kept_in_stage(3)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2 ** 64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        power = np.full(1 << bits, factor, np.uint64)
        power[0] = 1
        out.append(np.cumprod(power))
    return out[0], out[1]


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``_hashes`` takes the hash of any part of ``values``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values).bit_length())[0][:len(values)], out=total[1:])
    return total


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = _powers((len(sums) - 1).bit_length())[1]
    return _mix((sums[end] - sums[start]) * inverse[start], (end - start).astype(np.uint64))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


@dataclass
class Windows:
    """All runs of ``min_words`` words within the documents of a batch."""

    data: bytes
    at: np.ndarray  # of each document: its first byte, and the end of the last one
    first: np.ndarray  # and its first word, and the number of all words
    word: np.ndarray  # of each word: its first byte
    owner: np.ndarray  # of each window: its document
    start: np.ndarray  # its first word
    name: np.ndarray  # equal for equal windows
    group: np.ndarray  # and its group, neighbours with one mark
    group_owner: np.ndarray  # of each group: its document
    mark: np.ndarray  # its mark
    around: np.ndarray  # equal if all words of the group's windows are


def windows(texts: list[str | None], min_words: int) -> Windows:
    encoded = [(t or "").encode() for t in texts]
    data = plain = b" " + b" ".join(encoded) + b" "
    at = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    if not data.isascii():
        for wide in (c.encode() for c in WIDE_SPACES):
            plain = plain.replace(wide, b" " * len(wide))
    codes = np.frombuffer(plain, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes])) + 1
    word, end = edges[::2], edges[1::2]
    sums = _sums(_hashes(_sums(BYTE_VALUES[codes]), word, end))
    first = np.searchsorted(word, at)
    count = np.maximum(np.diff(first) - min_words + 1, 0)  # of windows
    owner = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    short = max(1, min_words // 3)
    groups = np.arange(max(0, len(word) - short + 1))
    mark = _least(_hashes(sums, groups, groups + short), min_words - short + 1)[start] if len(start) else start.astype(np.uint64)
    new = np.ones(len(start), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(start))[:len(head)] - 1
    return Windows(data, at, first, word, owner, start, _hashes(sums, start, start + min_words), np.cumsum(new) - 1, owner[head],
                   mark[head], _hashes(sums, start[head], start[tail] + min_words))


def _by_size(batches: Iterator[pa.RecordBatch], room: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``room`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size + 8) - size) // room
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.slice(a, b - a)


def _of_documents(names: pa.Array, owner: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Which of ``name`` are in the list that ``names`` holds for their owner."""
    found = np.zeros(len(name), bool)
    bounds = np.searchsorted(owner, np.arange(len(names) + 1))
    for i in np.flatnonzero(pc.fill_null(pc.list_value_length(names), 0).to_numpy(zero_copy_only=False)):
        lo, hi = bounds[i:i + 2]
        found[lo:hi] = np.isin(name[lo:hi], names[int(i)].values.to_numpy(zero_copy_only=False).view(np.uint64))
    return found


def _marks(docs: DataFrame, min_words: int) -> DataFrame:
    """``run_id, name, around`` for each group of windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(batches):
            w = windows(batch.column("text").to_pylist(), min_words)
            ids = batch.column("run_id").to_numpy(zero_copy_only=False)[w.group_owner]
            yield pa.record_batch([pa.array(ids), pa.array(w.mark.view(np.int64)), pa.array(w.around.view(np.int64))],
                                  ["run_id", "name", "around"])

    return map_batches(docs.select(_run_id().alias("run_id"), "text"), rows, "run_id long, name long, around long")


def _names(docs: DataFrame, marks: DataFrame, min_words: int) -> DataFrame:
    """``run_id, name`` for each window whose mark is among its document's ``marks``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(batches):
            w = windows(batch.column("text").to_pylist(), min_words)
            wanted = _of_documents(batch.column("marks"), w.group_owner, w.mark)[w.group]
            ids = batch.column("run_id").to_numpy(zero_copy_only=False)[w.owner[wanted]]
            yield pa.record_batch([pa.array(ids), pa.array(w.name[wanted].view(np.int64))], ["run_id", "name"])

    marked = docs.select(_run_id().alias("run_id"), "text").join(marks, "run_id")
    return map_batches(marked.select("run_id", "text", "marks"), rows, "run_id long, name long")


def _run_id():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _seen_further_up(w: Windows) -> np.ndarray:
    """Which windows have an equal one before them in their document."""
    own = _mix(w.name, w.owner.astype(np.uint64))
    order = np.sort(own)
    twice = order[1:][order[1:] == order[:-1]]
    seen = np.zeros(len(own), bool)
    if len(twice):
        places = np.flatnonzero(np.isin(own, twice))
        seen[places] = True
        seen[places[np.unique(own[places], return_index=True)[1]]] = False
    return seen


def without_repeats(texts: list[str | None], later: pa.Array, min_words: int) -> tuple[list[str | None], list[int]]:
    """The texts without windows named in ``later`` or seen further up, and from how many lines words went."""
    w = windows(texts, min_words)
    repeated = _of_documents(later, w.group_owner, w.mark)[w.group] | _of_documents(later, w.owner, w.name) | _seen_further_up(w)
    edge = np.zeros(len(w.word) + 1, np.int64)
    edge[w.start[repeated]] += 1
    edge[w.start[repeated] + min_words] -= 1
    gone = np.cumsum(edge)[:-1] > 0
    heads = np.zeros(len(gone) + 1, bool)  # the first words of documents, where a deletion can't go on
    heads[w.first] = True
    starts = np.flatnonzero(gone & (heads[:-1] | ~np.append(False, gone[:-1])))
    stops = np.flatnonzero(gone & (heads[1:] | ~np.append(gone[1:], False))) + 1
    owners = np.searchsorted(w.first, starts, side="right") - 1
    begin = np.where(heads[starts], w.at[owners], w.word[starts])
    end = np.minimum(np.append(w.word, len(w.data))[stops], w.at[owners + 1] - 1)
    out, lines = list(texts), [0] * len(texts)
    kept: dict[int, list[bytes]] = {}
    at = w.at.tolist()  # where the rest of each document starts
    for doc, a, b in zip(owners.tolist(), begin.tolist(), end.tolist()):
        kept.setdefault(doc, []).append(w.data[at[doc]:a])
        lines[doc] += sum(bool(s) and not s.isspace() for s in lines_of(w.data[a:b].decode()))
        at[doc] = b
    for doc, parts in kept.items():
        out[doc] = b"".join([*parts, w.data[at[doc]:int(w.at[doc + 1]) - 1]]).decode()
    return out, lines


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, count_column: str = "lines_deleted") -> DataFrame:
    """``docs`` with later copies of repeated passages deleted from ``text``.

    A passage counts from ``min_words`` words between white space, also if it
    starts or ends within a sentence; other white space makes no difference.
    The copy in the document with the least ``doc_id`` stays, within it the
    first one.  Every row stays, with an empty text if all of it is a copy, and
    ``count_column`` (replaced if it exists) tells from how many lines or
    sentences words went.  Null texts stay null.  Rows that share a ``doc_id``
    are one document and don't count as copies of each other; rows without an
    id come before all others.
    """
    marks = stored(_marks(docs, min_words), "passage-marks")
    # stored, so that the join reads two plain shuffles and a passage of very many documents can be split
    shared = stored(marks.groupBy("name").agg(F.min("run_id").alias("first"), F.max("run_id").alias("last"),
                                              (F.min("around") == F.max("around")).alias("alike"))
                    .where("first < last").select("name", "first", "alike"), "passage-marks-shared")
    found = stored(marks.select("run_id", "name").join(shared, "name").where("not alike or run_id > first")
                   .select("run_id", "name", "alike"), "passage-marks-found")
    names = stored(_names(docs, found.where("not alike").groupBy("run_id").agg(F.collect_set("name").alias("marks")),
                          min_words), "passage-windows")
    first = stored(names.groupBy("name").agg(F.min("run_id").alias("first"), F.max("run_id").alias("last"))
                   .where("first < last").select("name", "first"), "passage-windows-shared")
    later = (names.join(first, "name").where("run_id > first").select("run_id", "name")
             .unionByName(found.where("alike").select("run_id", "name"))
             .groupBy("run_id").agg(F.collect_set("name").alias("later_names")))
    columns = [c for c in docs.columns if c != count_column]
    rows = docs.select(F.struct(*columns).alias("row"), _run_id().alias("run_id")).join(later, "run_id", "left")
    rows = rows.select("row.*", F.col("later_names").alias("__later_names"))
    schema = StructType([*docs.select(*columns).schema.fields, StructField(count_column, IntegerType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(batches):
            out, gone = without_repeats(batch.column("text").to_pylist(), batch.column(len(columns)), min_words)
            data = [pa.array(out, pa.string()) if c == "text" else batch.column(i) for i, c in enumerate(columns)]
            yield pa.record_batch([*data, pa.array(gone, pa.int32())], schema.names)

    return map_batches(rows, rewrite, schema)
