"""Language identification with a Bloom filter whose slots are language bitmasks.

Each slot of the filter holds one bit per language, in as many 64-bit words as
the languages need.  The slots of an n-gram,
combined by AND, name all languages that contain it at once.  A text's count
for a language is the number of its n-grams with the language's bit, less those
expected from false positives; the largest count decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from zonewatch.llm.common import map_batches, slices, stored

GRAM = 4
LEAST_BITS = 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
#: ASCII characters other than letters become spaces; bytes beyond ASCII belong to letters.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 4-byte grams of several texts, which of them lie within one text, and each text's first."""
    joined = np.frombuffer(b"".join(t + b"\0\0\0" for t in texts), np.uint8)
    code = joined[:-3].astype(np.uint32)
    inside = joined[:-3] > 0
    for i in (1, 2, 3):
        byte = joined[i:len(joined) - 3 + i]
        code |= byte.astype(np.uint32) << np.uint32(8 * i)
        inside &= byte > 0
    starts = np.cumsum([0] + [len(t) + 3 for t in texts[:-1]])
    return code, inside, starts


def _folded(text: str | None) -> bytes:
    return b" " + " ".join((text or "").lower().encode().translate(FOLD).decode(errors="ignore").split()).encode() + b" "


def _pieces(texts: list[str | None], room: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Folded texts in groups of at most ``room`` bytes; a longer text comes in several overlapping pieces."""
    which, group, used = [], [], 0
    for i, text in enumerate(texts):
        data = _folded(text)
        for start in range(0, max(1, len(data) - GRAM + 1), room):
            piece = data[start:start + room + GRAM - 1]
            if used + len(piece) > room and group:
                yield which, group
                which, group, used = [], [], 0
            which.append(i)
            group.append(piece)
            used += len(piece)
    if group:
        yield which, group


def _slots(code: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram in a filter of ``size`` slots, a power of two."""
    for factor in HASHES:
        yield (code.astype(np.uint64) * np.uint64(factor)) >> np.uint64(65 - size.bit_length())


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # one row for each 64 languages
    false_rate: np.ndarray  # of each language

    @classmethod
    def build(cls, grams: list[tuple[str, int]]) -> LanguageFilter:
        """From pairs of a language and the code of an n-gram that it contains."""
        own = defaultdict(list)
        for lang, gram in grams:
            own[lang].append(gram)
        languages = sorted(own)
        size = 1 << max(LEAST_BITS, (16 * max(map(len, own.values()), default=1)).bit_length())
        slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
        filled = []
        for i, lang in enumerate(languages):
            row, bit = slots[i // 64], np.uint64(1 << i % 64)
            for slot in _slots(np.array(own[lang], np.uint32), size):
                row[slot] |= bit
            filled.append(np.count_nonzero(row & bit) / size)
        return cls(languages, slots, np.array(filled) ** len(HASHES))

    def predict(self, texts: list[str | None], room: int = 1 << 19) -> tuple[list[str], list[float]]:
        """The language of each text, and the share of its n-grams that this language contains."""
        total = np.zeros(len(texts))
        found = np.zeros((len(self.languages), len(texts)))
        for which, group in _pieces(texts, room):
            code, inside, starts = _grams(group)
            np.add.at(total, which, np.add.reduceat(inside, starts, dtype=np.int64))
            places = list(_slots(code, self.slots.shape[1]))
            for first, row in zip(range(0, len(self.languages), 64), self.slots):
                mask = np.where(inside, ~np.uint64(0), np.uint64(0))
                for slot in places:
                    mask &= row[slot]
                for i in range(first, min(first + 64, len(self.languages))):
                    bit = (mask >> np.uint64(i - first)).astype(np.uint8) & 1
                    np.add.at(found[i], which, np.add.reduceat(bit, starts, dtype=np.int64))
        rate = self.false_rate[:, None]
        share = np.clip((found - total * rate) / (1 - rate) / np.maximum(total, 1), 0, 1)
        langs, scores = [], []
        for i, text in enumerate(texts):
            if not self.languages or not text or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN)
                scores.append(0.0)
            else:
                best = int(np.argmax(share[:, i]))
                langs.append(self.languages[best])
                scores.append(float(share[best, i]))
        return langs, scores


def learn_languages(labelled: DataFrame, docs_per_language: int = 1000, least: int = 3) -> LanguageFilter:
    """Learn the n-grams of each language from ``doc_id, text, lang``.

    The fit reads about ``docs_per_language`` documents a language, chosen by a
    hash of their ids; rows with a null in any of the three columns teach
    nothing.  A language contains an n-gram that it uses at least ``least``
    times and at least a third as often as the language that uses it most; the
    filter grows with the n-grams.  Of equally likely languages the first in
    the alphabet is taken.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build([])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * docs_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < F.element_at(share, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                for _, group in _pieces([t for t, x in zip(texts, langs) if x == lang], 1 << 21):
                    code, inside, _ = _grams(group)
                    gram, n = np.unique(code[inside], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                                           pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counts = stored(map_batches(chosen.select("lang", "text"), count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    top = F.max("rate").over(Window.partitionBy("gram"))
    grams = (counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
             .withColumn("top", top).where((F.col("n") >= least) & (3 * F.col("rate") >= F.col("top"))))
    return LanguageFilter.build([(r["lang"], r["gram"]) for r in grams.select("lang", "gram").toLocalIterator()])


def with_language(docs: DataFrame, model: LanguageFilter, least_score: float | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replaced if they exist), read from ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0.  With
    ``least_score``, rows that are ``und`` or score lower are left out.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)  # grows with the number of languages only

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, scores = sent.value.predict(batch.column("text").to_pylist())
            out = pa.record_batch([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], schema.names)
            if least_score is not None:
                out = out.filter(pa.array([x != UNKNOWN and s >= least_score for x, s in zip(langs, scores)], pa.bool_()))
            yield out

    return map_batches(docs, rows, schema)
