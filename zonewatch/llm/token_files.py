"""Binary token files: blocks of ids in patched frame-of-reference coding.

A file holds a range of documents.  Each block of 256 ids is stored as its
least id, the distance of every id from it in ``width`` bits, and a list of the
ids that need more.  The width is chosen so that ``SHARE`` of the ids fit.

Layout: the blocks' bytes; then the tables of the index, little-endian, in this
order: document ids (i8), whether a document has one (u1), ids per document
(i8), block starts in bytes (i8, one more than blocks), least ids (u4), widths
(u1), exceptions (u2); then the numbers of documents and of ids (i8 each).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.common import map_batches, order_bounds, part_number, parts_of, slices, stored
from zonewatch.llm.tokens import piece_tokenizer
from zonewatch.session import work_dir

BLOCK = 256
SHARE = 0.9
END = b"\0\0\0\0"
FILE = "part long, path string, first_doc long, docs long, tokens long"


def encode_blocks(ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, least id, width and number of exceptions of each block; ``ids`` is (blocks, 256) uint32."""
    least = ids.min(axis=1)
    away = ids - least[:, None]
    typical = np.partition(away, int(SHARE * BLOCK), axis=1)[:, int(SHARE * BLOCK)]
    width = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    out: list[bytes] = [b""] * len(ids)
    exceptions = np.zeros(len(ids), np.uint16)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        some = away[own]
        bits = np.unpackbits(some.astype(">u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2)[:, :, 32 - w:]
        packed = np.packbits(bits.reshape(len(own), -1), axis=1)
        large = some >> np.uint64(w) > 0
        exceptions[own] = large.sum(axis=1)
        for i, block in enumerate(own):
            at = np.flatnonzero(large[i]) if exceptions[block] else ()
            patch = at.astype(np.uint8).tobytes() + some[i, at].astype("<u4").tobytes() if len(at) else b""
            out[block] = packed[i].tobytes() + patch
    return out, least, width, exceptions


class TokenWriter:
    """Writes documents' ids to one file; ``close`` adds the index."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.out = system.open_output_stream(name)
        self.open: list[bytes] = []
        self.waiting = 0
        self.docs: list[int | None] = []
        self.sizes: list[int] = []
        self.blocks: list[tuple[np.ndarray, ...]] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        self.docs.append(doc_id)
        self.sizes.append(len(data) // 4)
        self.open.append(data)
        self.waiting += len(data)
        if self.waiting >= 4 * BLOCK * 2048:
            self._write(False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.open), "<u4")
        full = len(ids) // BLOCK * BLOCK
        rest = ids[full:]
        if last and len(rest):
            ids = np.concatenate([ids, np.full(BLOCK - len(rest), rest[-1], "<u4")])
            full, rest = len(ids), rest[:0]
        for start in range(0, full, BLOCK * 2048):
            data, *index = encode_blocks(ids[start:min(full, start + BLOCK * 2048)].reshape(-1, BLOCK))
            self.out.write(b"".join(data))
            self.blocks.append((np.array([len(x) for x in data]), *index))
        self.open, self.waiting = [rest.tobytes()], 4 * len(rest)

    def close(self) -> None:
        self._write(True)
        size, least, width, exceptions = (np.concatenate(x) for x in zip(*self.blocks)) if self.blocks else [np.empty(0, int)] * 4
        docs = np.array([d or 0 for d in self.docs], "<i8"), np.array([d is not None for d in self.docs], np.uint8)
        tables = [*docs, np.array(self.sizes, "<i8"), np.concatenate([[0], np.cumsum(size)]).astype("<i8"),
                  least.astype("<u4"), width.astype(np.uint8), exceptions.astype("<u2"),
                  np.array([len(self.docs), sum(self.sizes)], "<i8")]
        self.out.write(b"".join(t.tobytes() for t in tables))
        self.out.close()


class TokenFile:
    """Reads any range of a file's ids by way of the block index."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        n, self.tokens = np.frombuffer(self._bytes(size - 16, 16), "<i8").tolist()
        blocks = -(-self.tokens // BLOCK)
        kinds = [("<i8", n), ("u1", n), ("<i8", n), ("<i8", blocks + 1), ("<u4", blocks), ("u1", blocks), ("<u2", blocks)]
        total = sum(np.dtype(k).itemsize * m for k, m in kinds)
        data, at, tables = self._bytes(size - 16 - total, total), 0, []
        for kind, m in kinds:
            tables.append(np.frombuffer(data, kind, m, at))
            at += tables[-1].nbytes
        self.docs, self.has_id, self.sizes, self.begin, self.least, self.width, self.exceptions = tables

    def _bytes(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        first, last = start // BLOCK, -(-stop // BLOCK)
        data = np.frombuffer(self._bytes(int(self.begin[first]), int(self.begin[last] - self.begin[first])), np.uint8)
        begin, width = self.begin[first:last] - self.begin[first], self.width[first:last].astype(np.int64)
        out = np.empty((last - first, BLOCK), np.uint32)
        for w in np.unique(width):
            own = np.flatnonzero(width == w)
            packed = data[begin[own][:, None] + np.arange(w * BLOCK // 8)]
            bits = np.zeros((len(own), BLOCK, 32), np.uint8)
            bits[:, :, 32 - w:] = np.unpackbits(packed, axis=1).reshape(len(own), BLOCK, w)
            out[own] = np.packbits(bits, axis=2).view(">u4")[..., 0]
        for block in np.flatnonzero(self.exceptions[first:last]):
            n, at = int(self.exceptions[first + block]), int(begin[block] + width[block] * BLOCK // 8)
            out[block, data[at:at + n]] = data[at + n:at + 5 * n].view("<u4") if (at + n) % 4 == 0 else np.frombuffer(
                data[at + n:at + 5 * n].tobytes(), "<u4")
        out += self.least[first:last, None]
        return out.ravel()[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Tokenize ``docs`` and write their ids in ascending ``doc_id`` order; returns the list of files.

    Each text (null as empty) is followed by the id 0.  A null ``doc_id`` comes
    first, equal ones are ordered by text.  ``folder`` must be one that all
    executors reach.  A file is listed once its task has succeeded, so files of
    lost or repeated tasks are never read.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    bounds = order_bounds(rows, "key", parts_of(docs))
    rows = rows.repartitionById(len(bounds) + 1, part_number("key", bounds)).sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, part = piece_tokenizer(tokenizer_file, spaces=True), None, TaskContext.get().partitionId()
        for batch in slices(batches):
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                if out is None:
                    path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.pfor"
                    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
                    out = TokenWriter(path)
                out.add(doc_id, data + END)
        if out is not None:
            out.close()
            row = [part, path, out.docs[0], len(out.docs), sum(out.sizes)]
            yield pa.record_batch([pa.array([x], t) for x, t in zip(row, [pa.int64(), pa.string(), *[pa.int64()] * 3])],
                                  ["part", "path", "first_doc", "docs", "tokens"])

    return stored(map_batches(rows.select("doc_id", "text"), write, FILE), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the listed files.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian uint32.
    """
    spark = files.sparkSession
    listed, start = [], 0
    for r in files.orderBy("part").collect():  # one row per task that wrote
        listed.append((r["path"], start))
        start += r["tokens"]
    places = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                ends = np.cumsum(file.sizes)
                begins = ends - file.sizes
                doc = 0
                while doc < len(ends):
                    stop = max(doc + 1, int(np.searchsorted(ends, begins[doc] + (1 << 20), side="right")))
                    ids = memoryview(file.ids(int(begins[doc]), int(ends[stop - 1])).astype("<u4")).cast("B")
                    edge = ((np.append(begins[doc:stop], ends[stop - 1]) - begins[doc]) * 4).tolist()
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(edge, edge[1:])]
                    yield pa.record_batch([pa.array(file.docs[doc:stop], mask=file.has_id[doc:stop] == 0),
                                           pa.array(begins[doc:stop] + start), pa.array(file.sizes[doc:stop]),
                                           pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    doc = stop

    return map_batches(places, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token files of ``docs`` below the shared checkpoint folder and read them back."""
    return read_token_files(write_token_files(docs, tokenizer_file, work_dir(docs.sparkSession, "token-files")))
