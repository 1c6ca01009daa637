"""Pack tokenized documents into as few fixed-length sequences as best fit can.

Only the number of pieces of each length matters for a packing, so the plan is
made from a histogram with at most ``capacity`` entries and covers all pieces at
once.  Pieces above a third of the capacity fit at most twice into a sequence:
they are matched greedily, the longest with the longest that still fits.  The
smaller ones then go, longest first, where the least room is left.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.llm.common import map_batches, slices, small_batches, stored
from zonewatch.llm.tokens import piece_tokenizer

END = b"\0\0\0\0"
PLAN = "length long, first long, pieces long, each long, sequence long, begin long"


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, first, pieces, each, sequence, begin)`` from the number of pieces of each length.

    The pieces ``first...`` of a length go ``each`` at a time into consecutive
    sequences from ``sequence`` on, behind the first ``begin`` tokens.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    taken: Counter[int] = Counter()
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences
    plan, opened = [], 0

    def put(length: int, pieces: int, each: int, sequence: int, begin: int) -> None:
        plan.append((length, taken[length], pieces, each, sequence, begin))
        taken[length] += pieces
        left[length] -= pieces

    def leave(free: int, sequence: int, n: int) -> None:
        if free and n:
            room.setdefault(free, []).append((sequence, n))

    large = [n for n in range(capacity, capacity // 3, -1) if left[n]]
    for length in large:
        while left[length]:
            other = next((n for n in large if n <= min(length, capacity - length) and left[n] > (n == length)), None)
            n = left[length] if other is None else left[length] // 2 if other == length else min(left[length], left[other])
            put(length, n, 1, opened, 0)
            if other:
                put(other, n, 1, opened, length)
            leave(capacity - length - (other or 0), opened, n)
            opened += n
    for length in range(capacity // 3, 0, -1):
        while left[length]:
            free = min((f for f in room if f >= length), default=0)
            if not free:
                free, n = capacity, -(-left[length] // (capacity // length))
                leave(free, opened, n)
                opened += n
            sequence, n = room[free].pop()
            if not room[free]:
                del room[free]
            each = free // length
            full = min(n, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - free)
                leave(free - each * length, sequence, full)
            rest = min(left[length], each - 1) if full < n else 0
            if rest:
                put(length, rest, rest, sequence + full, capacity - free)
                leave(free - rest * length, sequence + full, 1)
            leave(free, sequence + full + bool(rest), n - full - bool(rest))
    return plan


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Each document's ids with the end id 0, cut every ``capacity`` ids.

    ``task`` and ``place`` number the pieces of one length within a task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file, spaces=False)
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in slices(batches):
            out = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                data += END
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    length = len(part) // 4
                    out.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            if out:
                yield pa.record_batch([pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(zip(*out))],
                                      ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                       "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document, with its sequence and place in it.

    Null and empty texts are the end id alone.  Only documents longer than
    ``capacity`` are cut.  Rows that repeat are packed as often.
    """
    spark = docs.sparkSession
    with small_batches(spark):
        pieces = stored(token_pieces(docs, tokenizer_file, capacity), "packing-pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "packing-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    plan = spark.createDataFrame(packing_plan(lengths, capacity), PLAN)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = stored(counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")),
                   "packing-shifts")
    ranked = pieces.join(shift, ["length", "task"]).withColumn("rank", F.col("place") + F.col("shift")).alias("p")
    plan = F.broadcast(plan).alias("plan")  # a few rows per length
    at = F.col("rank") - F.col("first")
    fits = (F.col("p.length") == F.col("plan.length")) & (at >= 0) & (at < F.col("pieces"))
    return ranked.join(plan, fits).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("begin") + at % F.col("each") * F.col("p.length")).cast("long").alias("offset"))
