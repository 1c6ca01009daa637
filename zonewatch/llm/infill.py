"""Rewrite texts for fill-in-the-middle training: cut each into three at line ends and move the middle to the end.

Texts are handled as compressed frames.  Choosing the cuts opens only the
frames that hold them; all others move to their new place as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm import frames
from zonewatch.llm.common import map_batches, slices
from zonewatch.llm.frames import Frame

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FRAMES = "array<struct<data:binary,feeds:bigint,chars:bigint>>"
_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("feeds", pa.int64()), ("chars", pa.int64())]))


def draws(seed: int, key: str) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but ``seed`` and ``key``."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: bytes, key: str, seed: int = 7, share: int = 100, suffix_first: int = 50,
               marks: tuple[str, str, str] = MARKS) -> tuple[int, str, int | None, int | None, list[Frame]]:
    """Lines, form, characters of prefix and middle, and the new text's frames.

    ``share`` percent of the texts are rearranged, and of these ``suffix_first``
    percent start with the suffix (``spm``), the others with the prefix
    (``psm``).  Empty texts and those that hold a mark already stay ``plain``.
    """
    own = frames.frames(text)
    n = frames.lines(own)
    one, two, chance, order = draws(seed, key)
    p, s, m = (mark.encode() for mark in marks)
    if not text or p in text or s in text or m in text or chance % 100 >= share:
        return n, "plain", None, None, own
    first, second = sorted((one % (n + 1), two % (n + 1)))
    prefix, rest = frames.split(own, first)
    middle, suffix = frames.split(rest, second - first)
    sizes = [sum(f.chars for f in part) for part in (prefix, middle)]
    before, behind, last = ([frames.frame(mark)] for mark in (p, s, m))
    if order % 100 < suffix_first:
        return n, "spm", *sizes, behind + suffix + before + prefix + last + middle
    return n, "psm", *sizes, before + prefix + behind + suffix + last + middle


def restored(found: list[Frame], form: str, marks: tuple[str, str, str] = MARKS) -> list[Frame]:
    """The frames of the text as it was before ``rearranged``."""
    if form == "plain":
        return found
    p, s, m = (mark.encode() for mark in marks)
    first, second = (s, p) if form == "spm" else (p, s)
    at, last = frames.find(found, second), frames.find(found, m)
    one = frames.cut(found, len(first), at)
    two = frames.cut(found, at + len(second), last)
    middle = frames.cut(found, last + len(m))
    return two + middle + one if form == "spm" else one + middle + two


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars`` and the new text as ``frames``.

    The cuts depend on ``doc_id`` alone (null as the empty text), so repeated
    rows are cut alike and a lost task repeats its work exactly.  Null texts
    are empty.  Columns other than ``doc_id`` and ``text`` are left out.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = batch.column(1).cast(pa.binary())
            out = [rearranged(t.as_py() or b"", k or "", seed, share, suffix_first, marks)
                   for t, k in zip(texts, batch.column(2).to_pylist())]
            n, form, prefix, middle, new = zip(*out)
            numbers = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            new = pa.array([[f._asdict() for f in found] for found in new], _FRAMES)
            yield pa.record_batch([batch.column(0), *numbers, new],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    key = F.col("doc_id").cast("string").alias("key")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", key), rows, f"doc_id {kind}, n long, form string, prefix_chars long, "
                       f"middle_chars long, frames {FRAMES}")


def as_text(found: DataFrame, column: str = "text") -> DataFrame:
    """``found`` with its ``frames`` as plain text in ``column``."""
    others = [c for c in found.columns if c not in ("frames", column)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = [b"".join(frames.content(_frames(x))) for x in batch.column(len(others))]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.binary()).cast(pa.string())], [*others, column])

    schema = found.select(*others, F.lit("").alias(column)).schema
    return map_batches(found.select(*others, "frames"), rows, schema)


def _frames(value: pa.Scalar) -> list[Frame]:
    return [Frame(f["data"], f["feeds"], f["chars"]) for f in value.as_py()]


def with_digests(found: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``found`` with SHA-256 digests of the new text and of the text rebuilt from it, in place of ``frames``."""
    names = ["output_sha256", "restored_sha256"]
    others = [c for c in found.columns if c not in ("frames", "form", *names)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            out = []
            for form, value in zip(batch.column(len(others)).to_pylist(), batch.column(len(others) + 1)):
                new = _frames(value)
                out.append((frames.digest(new), frames.digest(restored(new, form, marks))))
            digests = [pa.array(x) for x in zip(*out)]
            yield pa.record_batch([*batch.columns[:-1], *digests], [*others, "form", *names])

    schema = found.select(*others, "form", *(F.lit("").alias(n) for n in names)).schema
    return map_batches(found.select(*others, "form", "frames"), rows, schema)
