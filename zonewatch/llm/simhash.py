"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: 64 of them stand side by side in 64 bit
planes, so that one XOR tells for all 64 whether they differ from a query
fingerprint in one bit.  Carry-save counters add the differences up, and a
block of 64 is abandoned once all of its fingerprints lie beyond the radius.

Only fingerprints that can be close meet: of ``radius + shared`` bit blocks, two
fingerprints within the radius agree in at least ``shared``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonewatch.llm.common import map_batches, slices, stored
from zonewatch.llm.components import connected_components, forest

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows, "doc_id long, fp long")


def _add(total: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bits in each lane: sum and carry."""
    half = total ^ x
    return half ^ y, (total & x) | (half & y)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, words): bit ``i`` of word ``w`` in plane ``b`` is bit ``b`` of value ``64 w + i``."""
    words = -(-len(values) // 64)
    padded = np.zeros(words * 64, "<u8")
    padded[:len(values)] = values
    planes = np.empty((64, words), "<u8")
    for start in range(0, words, 4096):
        block = padded[start * 64:(start + 4096) * 64]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
        lanes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
        planes[:, start:start + 4096] = np.ascontiguousarray(lanes).view("<u8")[..., 0]
    return planes


def near_lanes(planes: np.ndarray, query: np.ndarray, word: np.ndarray, radius: int) -> np.ndarray:
    """For each (query, word) the word's lanes whose values differ from the query in at most ``radius`` bits."""
    result = np.zeros(len(query), np.uint64)
    alive = np.arange(len(query))
    ones, twos, fours, far = (np.zeros(len(query), np.uint64) for _ in range(4))
    for first in range(0, 64, 8):
        d = [planes[b][word] ^ (np.uint64(0) - ((query >> np.uint64(b)) & np.uint64(1))) for b in range(first, first + 8)]
        ones, a = _add(ones, d[0], d[1])
        ones, b = _add(ones, d[2], d[3])
        twos, c = _add(twos, a, b)
        ones, a = _add(ones, d[4], d[5])
        ones, b = _add(ones, d[6], d[7])
        twos, e = _add(twos, a, b)
        fours, eights = _add(fours, c, e)
        more, equal = np.zeros_like(ones), np.full_like(ones, ALL)
        for k, counter in ((2, fours), (1, twos), (0, ones)):
            if radius >> k & 1:
                equal = equal & counter
            else:
                more |= equal & counter
                equal = equal & ~counter
        far = far | eights | more
        keep = far != ALL
        if not keep.all():  # the other blocks lie beyond the radius as a whole
            alive, query, word, ones, twos, fours, far = (
                x[keep] for x in (alive, query, word, ones, twos, fours, far))
    result[alive] = ~far
    return result


def links(group: np.ndarray, values: np.ndarray, radius: int, batch: int = 1 << 14) -> np.ndarray:
    """Root of each row after linking rows of the same group within the radius; ``group`` is sorted."""
    n = len(values)
    planes = bit_planes(values)
    ends = np.searchsorted(group, group, side="right")
    row = np.arange(n)
    row = row[ends - row > 1]  # the last of a group has no later partner
    count = (ends[row] - 1) // 64 - row // 64 + 1
    parent = np.arange(n)
    stops = np.cumsum(count)
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(stops, (stops[first - 1] if first else 0) + batch, side="right")))
        r = np.repeat(row[first:last], count[first:last])
        offset = np.arange(len(r)) - np.repeat(stops[first:last] - count[first:last] - (stops[first - 1] if first else 0),
                                               count[first:last])
        word = r // 64 + offset
        near = near_lanes(planes, values[r], word, radius)
        hit = np.flatnonzero(near)
        for start in range(0, len(hit), batch):
            some = hit[start:start + batch]
            bits = np.unpackbits(near[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            i, lane = np.nonzero(bits)
            left, right = r[some][i], word[some][i] * 64 + lane
            fit = (right > left) & (right < ends[left])
            parent = forest(n, left[fit], right[fit], parent)
        first = last
    return parent


def _block_keys(radius: int, shared: int) -> Column:
    """One key for each choice of ``shared`` of the bit blocks, as an array of longs."""
    blocks = radius + shared
    edges = [64 * i // blocks for i in range(blocks + 1)]
    value = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
             for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), *(value[b] for b in chosen))
                     for i, chosen in enumerate(combinations(range(blocks), shared))))


def _near_edges(nodes: DataFrame, radius: int, shared: int, tile: int) -> DataFrame:
    """``a, b``: links that join all fingerprints within the radius; ``nodes`` has ``node, fp``.

    Buckets over ``tile`` fingerprints are split: each pair of their slices
    meets in a task of its own.
    """
    rows = nodes.select("node", "fp", F.explode(_block_keys(radius, shared)).alias("key"))
    sizes = stored(rows.groupBy("key").count().where("count > 1")
                   .select("key", F.ceil(F.col("count") / tile).cast("int").alias("slices")), "simhash-buckets")
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("slices")).cast("int")
    tiles = F.when(F.col("slices") == 1, F.array(F.col("key"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                    lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))))
    rows = rows.join(sizes, "key").select("node", "fp", F.explode(tiles).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            new = None if batch is None else [batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "fp", "node")]
            data = new if rest is None else rest if new is None else [np.concatenate(x) for x in zip(rest, new)]
            if data is None or not len(data[0]):
                continue
            cut = len(data[0]) if new is None else int(np.searchsorted(data[0], data[0][-1]))
            rest = [x[cut:] for x in data]
            group, fp, node = (x[:cut] for x in data)
            if cut:
                root = links(group, fp.view(np.uint64), radius)
                linked = np.flatnonzero(root != np.arange(cut))
                yield pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return map_batches(rows.repartition("tile").sortWithinPartitions("tile"), compare, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, shared: int = 2,
                    tile: int = 2048) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits
    (7 at most); ``component_id`` is the least ``doc_id`` reachable by links.
    ``shared`` sets how selective the candidate buckets are: raise it for
    corpora of billions of texts.  Null and empty texts have fingerprint zero
    and link like any other.  A null ``doc_id`` links nothing and takes the id
    of its fingerprint's group.  Repeated rows come back as often.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be between 0 and 7")
    prints = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    component = connected_components(_near_edges(nodes, radius, shared, tile))
    groups = stored(nodes.join(component, "node", "left")
                    .select("fp", F.coalesce("component", "node").alias("component_id")), "simhash-groups")
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group.

    The document with the least ``doc_id`` stays; of rows that repeat that id,
    one stays.  Rows with a null ``doc_id`` can't be told apart and all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle, radius)
    surplus = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(surplus, "doc_id", "left_anti").select(*docs.columns)
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
