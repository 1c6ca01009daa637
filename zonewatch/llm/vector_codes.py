"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The vectors are dealt into blocks of bounded size with a metric tree over each
part.  The trees are stored once; every round of fitting only walks them and
adds up a few sums per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

from zonewatch.llm.common import map_batches, stored
from zonewatch.llm.far_points import FarPoints, whole
from zonewatch.llm.metric_tree import MetricTree

TREE = ("points", "order", "nodes")
#: Points within this distance of zero are kept in trees, whose sums and squared distances fit 64 bits.
REACH = 2.0 ** 28
#: Sums are added up in digits of this many bits, so that they can have any size.
DIGIT = 40
MOST = 2 ** 63 - 1


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def whole_numbers(values: np.ndarray, width: int, parts: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers ``floor(scale * x)`` in doubles, shaped (vectors, parts, part width).

    Zeros fill the last part if the width can't be divided.
    """
    each = -(-width // parts)
    with np.errstate(over="ignore"):
        found = np.nan_to_num(np.floor(values.astype(float) * scale)).reshape(-1, width)
    return np.pad(found, ((0, 0), (0, each * parts - width))).reshape(-1, parts, each)


def _points(numbers: np.ndarray) -> MetricTree | FarPoints:
    """A tree over the points, or the plain points if one is out of reach."""
    if np.abs(numbers).max() * numbers.shape[1] ** 0.5 > REACH:
        return FarPoints(numbers)
    return MetricTree.build(numbers.astype(np.int32))


def _stored_trees(table: DataFrame, vector: str, width: int, parts: int, scale: int, block: int) -> DataFrame:
    """Blocks of up to ``block`` rows: the other columns as ``rows``, and a tree for each part."""
    others = [c for c in table.columns if c != vector]

    def build(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(found).combine_chunks()
        rows = pa.StructArray.from_arrays([whole.column(i).combine_chunks() for i in range(len(others))], others)
        values = whole.column(len(others)).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        numbers = whole_numbers(values, width, parts, scale)
        trees = [_points(numbers[:, i]) for i in range(parts)]
        packed = pa.StructArray.from_arrays([pa.array([getattr(t, c).tobytes() if hasattr(t, c) else None for t in trees]) for c in TREE], TREE)
        return pa.record_batch([pa.ListArray.from_arrays([0, len(x)], x) for x in (rows, packed)], ["rows", "trees"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            while batch.num_rows:
                taken = batch.slice(0, block - n)
                batch = batch.slice(taken.num_rows)
                waiting.append(taken)
                n += taken.num_rows
                if n == block:
                    yield build(waiting)
                    waiting, n = [], 0
        if n:
            yield build(waiting)

    rows = ArrayType(StructType([table.schema[c] for c in others]))
    schema = StructType([StructField("rows", rows), StructField("trees", ArrayType(StructType([StructField(c, BinaryType()) for c in TREE])))])
    return stored(map_batches(table.select(*others, vector), blocks, schema), "vector-trees")


def _trees(packed: list[dict], each: int) -> list[MetricTree | FarPoints]:
    kind = MetricTree.node_type(each)
    return [FarPoints(np.frombuffer(t["points"], "f8").reshape(-1, each)) if t["nodes"] is None else
            MetricTree(np.frombuffer(t["points"], "i4").reshape(-1, each), np.frombuffer(t["order"], "i4"),
                       np.frombuffer(t["nodes"], kind)) for t in packed]


def _rivals(points: MetricTree | FarPoints, entries: np.ndarray) -> tuple[MetricTree | FarPoints, np.ndarray, np.ndarray]:
    """The points, and numbers and components of the entries that can be nearest to one of them."""
    everyone = np.arange(len(entries))
    if isinstance(points, FarPoints):
        return points, everyone, entries
    with np.errstate(over="ignore"):
        length = np.sqrt((entries.astype(float) ** 2).sum(1))
    if length.min() > REACH:
        return FarPoints(points.points[np.argsort(points.order)].astype(float)), everyone, entries
    # All points lie within reach of zero, so an entry beyond this is farther from each than the innermost one.
    near = np.flatnonzero(length <= length.min() + 2.001 * REACH)
    return points, near, entries[near].astype(np.int64)


def _digits(number: int) -> Iterator[tuple[int, int]]:
    """Place and value of the digits other than 0, each with the number's sign."""
    sign, rest, place = (-1 if number < 0 else 1), abs(number), 0
    while rest:
        rest, digit = divmod(rest, 2 ** DIGIT)
        if digit:
            yield place, sign * digit
        place += 1


def _improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, each = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, each + 1), object)  # the last one counts
        for batch in batches:
            for packed in batch.column(0):
                for i, points in enumerate(_trees(packed.as_py(), each)):
                    points, rivals, own = _rivals(points, books[i])
                    n, total = points.sums(own)
                    totals[i, rivals] += np.column_stack([total.astype(object), n.astype(object)])
        found = [(*at, *digit) for at, total in np.ndenumerate(totals) for digit in _digits(int(total))]
        yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names)

    names = ["part", "entry", "position", "place", "digit"]
    found = map_batches(blocks.select("trees"), sums, ", ".join(f"{c} long" for c in names))
    totals = np.zeros((parts, entries, each + 1), object)
    for *at, place, digit in found.groupBy(*names[:4]).agg(F.sum("digit")).collect():  # a few rows per component
        totals[tuple(at)] += digit * 2 ** (DIGIT * place)
    n = totals[..., -1:]
    return np.where(n > 0, totals[..., :-1] // np.maximum(n, 1), books)


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096, block: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``table`` with ``code`` and ``error`` in place of the vector, and the codebooks (parts, entries, part width).

    Codebooks start as the parts of the ``entries`` vectors with the least keys
    (equal keys by vector) and are improved ``rounds`` times.  ``code`` has two
    hexadecimal digits a part, so ``entries`` is at most 256.  ``error`` is the
    squared distance to the coded vector, ``2**63 - 1`` if it is greater.

    Rows without a vector, or with a null, infinite or undefined component, are
    left out, and so are vectors of another width than the first.  Repeated rows
    count as often.  A table without vectors gives no rows and no codebooks.
    """
    table = whole_vectors(table, vector).drop("code", "error")
    others = [c for c in table.columns if c != vector]
    schema = StructType([table.schema[c] for c in others] + [StructField("code", StringType()), StructField("error", LongType())])
    first = [r[0] for r in table.orderBy(key, vector).select(F.col(vector).cast(ArrayType(DoubleType()))).limit(entries).collect()]
    if not first:
        return table.sparkSession.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64)
    width = len(first[0])
    start = np.array([v for v in first if len(v) == width])
    books = whole_numbers(start, width, parts, scale).transpose(1, 0, 2)
    books = whole(books)
    blocks = _stored_trees(table.where(F.size(vector) == width), vector, width, parts, scale, block)
    for _ in range(rounds):
        books = _improved(blocks, books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(0).slice(i, 1).flatten()
                numbers, errors = [], 0
                for points, book in zip(_trees(batch.column(1)[i].as_py(), books.shape[2]), books):
                    points, rivals, own = _rivals(points, book)
                    nearest, error = points.nearest(own)
                    numbers.append(rivals[nearest])
                    errors += error.astype(object)
                code = [n.tobytes().hex() for n in np.stack(numbers, 1).astype(np.uint8)]
                yield pa.record_batch([*rows.flatten(), pa.array(code), pa.array([min(e, MOST) for e in errors], pa.int64())], schema.names)

    return map_batches(blocks, codes, schema), books


def codebooks_sha256(books: np.ndarray) -> str:
    """Digest of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(table: DataFrame) -> DataFrame:
    """Code and error of each vector (``vec_id, embedding, label``), the error of all vectors of its label, and the codebooks' digest."""
    found, books = compress(table.select("vec_id", "label", "embedding"))
    found = stored(found, "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("long")
    labels = found.groupBy("label").agg(total.alias("label_error")).withColumnRenamed("label", "of")
    return (found.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(books)).alias("codebooks_sha256")))
