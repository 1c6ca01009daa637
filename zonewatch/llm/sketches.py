"""Bottom-k sketches of documents: mergeable fingerprints that estimate resemblance, containment and size."""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonewatch.llm.common import map_batches, order_bounds, part_number, parts_of, slices

SPACE = 2.0 ** 64


def sketch(text: str | None, size: int = 128, shingle: int = 5) -> np.ndarray:
    """The ``size`` least hashes of the text's distinct word shingles, ascending.

    Words are split at ASCII white space, with A-Z in lower case; a text of
    fewer words is one shingle, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < shingle:
        return np.array([xxh64_intdigest(b" ".join(words))], np.uint64)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(words) - shingle + 1)
    for room in (4 * size, len(hashes)):  # repeated shingles may hide among the least ones
        least = np.unique(np.partition(hashes, room)[:room] if room < len(hashes) else hashes)
        if len(least) >= size or room >= len(hashes):
            return least[:size]


def merged(a: np.ndarray, b: np.ndarray, size: int = 128) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:size]


def distinct_shingles(a: np.ndarray, size: int = 128) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * SPACE / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = 128) -> float:
    """Estimated share of common shingles among all of both texts; two texts without words are alike."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    twice = np.flatnonzero(both[1:] == both[:-1])
    new = np.ones(len(both), bool)
    new[twice + 1] = False
    rank = np.cumsum(new)  # of each hash among the distinct ones
    return float((rank[twice] <= size).sum() / min(size, rank[-1]))


def containment(a: np.ndarray, b: np.ndarray, size: int = 128) -> float:
    """Estimated share of the first text's shingles that the second holds."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


def written(a: np.ndarray) -> str:
    return b64encode(a.astype("<u8").tobytes()).decode()


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def compare_with_next(docs: DataFrame, size: int = 128, shingle: int = 5) -> DataFrame:
    """Fingerprint each text, its edited text, and compare both with the text that follows.

    Texts follow each other by ascending ``doc_id`` (null first, equal ids by
    text), the first after the last; null texts are empty.  Rows are dealt out
    in ranges of ids, each with the first text of the next range behind it.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    bounds = order_bounds(rows, "key", parts_of(docs))
    first = rows.agg(F.min("key")).first()[0]
    last = len(bounds)
    part = part_number("key", bounds)
    behind = [F.struct((F.lit(0) + part).alias("part"), F.lit(0).alias("behind"))]
    begins = F.array(F.struct((part - 1).alias("part"), F.lit(1).alias("behind")))
    wraps = F.array(F.struct(F.lit(last).alias("part"), F.lit(2).alias("behind")))
    none = F.array().cast("array<struct<part:int,behind:int>>")
    places = F.concat(F.array(*behind), F.when(F.col("key").isin(bounds) & (part > 0), begins).otherwise(none),
                      F.when(F.col("key") == F.lit(first), wraps).otherwise(none))
    dealt = rows.select("*", F.explode(places).alias("place")).select("doc_id", "text", "key", "place.part", "place.behind")
    dealt = dealt.repartitionById(last + 1, F.col("part")).sortWithinPartitions("part", "behind", "key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in slices(batches):
            out = []
            for doc_id, text, part, behind in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "behind"))):
                if behind and (before is None or before[3] != part):
                    continue  # the range's last text has its follower already
                own = sketch(text, size, shingle)
                if before is not None and before[3] == part:
                    changed = edited(before[1], text)
                    other = sketch(changed, size, shingle)
                    out.append((before[0], len(before[1]), hashlib.sha256(changed.encode()).hexdigest(), written(before[2]),
                                written(other), resemblance(before[2], other, size), resemblance(before[2], own, size)))
                before = None if behind else (doc_id, text, own, part)
            if out:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return map_batches(dealt, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")
