"""Toxicity scores from a weighted lexicon that is matched after undoing disguises.

Text is folded to plain letters first: accents, look-alike letters of other
alphabets and digits or signs that stand for letters.  An Aho-Corasick automaton
then finds all lexicon stems in one pass.  Phrases in which a stem is harmless
are in the automaton too and take its weight back.  The sum of the weights is
divided by the square root of the text's words, so long texts need more hits.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.common import kept_in_stage, map_batches, slices, stored

#: Cyrillic and Greek letters that look like a Latin one.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝьвкмнтгпαβεικνορτυχωη", "aeopcyxijsdqwbbkmhtrnabeiknoptuxwn"))
#: Digits and signs written in place of letters, where a letter or digit follows.
STAND_INS = dict(zip("0134578@$!", "oieastbasi"))
#: Everyday phrases that hold an insult's stem without insulting anyone.
HARMLESS = ("trash can", "trash bin", "trash bag", "trash collection", "class clown", "clown fish", "sore loser rule",
            "pathetic fallacy")
STEM = range(4, 11)  # letters


@kept_in_stage(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its folded byte (0: dropped, 32: a gap), and the byte it stands in for or 0."""
    fold, stand_in = np.full(0x110000, 32, np.uint8), np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if not char.isalpha():
            if unicodedata.category(char) in ("Mn", "Cf"):
                fold[code] = 0
            continue
        base = unicodedata.normalize("NFKD", char)[0].lower()[0]
        base = LOOKALIKES.get(base, base)
        fold[code] = ord(base) if base.isascii() and base.isalpha() else 128 + ord(base) % 127
    for char, letter in STAND_INS.items():
        stand_in[ord(char)] = ord(letter)
    return fold, stand_in


def folded(text: str | None) -> str:
    """Plain letters with gaps for everything else, starting and ending with a gap."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    fold, stand_in = _tables()
    out, instead = fold[codes], stand_in[codes]
    if instead.any():
        follows = np.append((out[1:] > 32) | ((codes[1:] >= 48) & (codes[1:] < 58)), False)[:len(codes)]
        out = np.where((instead > 0) & follows, instead, out)
    return " " + out[out > 0].tobytes().decode("latin-1") + " "


def _stems(text: str | None) -> set[str]:
    return {w[:n] for w in set(folded(text).split()) for n in STEM if len(w) >= n}


@dataclass
class Lexicon:
    weights: dict[str, float]  # of stems, matched at the start of words
    harmless: tuple[str, ...] = HARMLESS
    middle: float = 1.0  # the weight per root of words that scores one half

    def _automaton(self):
        from ahocorasick import Automaton

        found = Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, weight)
        found.make_automaton()
        back = {}
        for phrase in self.harmless if self.weights else ():
            key = folded(phrase).rstrip()
            if weight := sum(w for _, w in found.iter(key)):
                back[key + " "] = -weight
        for key, weight in back.items():
            found.add_word(key, weight)
        found.make_automaton()
        return found

    def weigh(self, texts: list[str | None]) -> Iterator[float]:
        """Weight of each text's hits over the root of its words."""
        automaton = self._automaton()
        for text in texts:
            plain = folded(text)
            hits = sum(w for _, w in automaton.iter(plain)) if self.weights else 0.0
            yield max(0.0, hits) / math.sqrt(max(1, len(plain.split()))) if hits > 0 else 0.0

    def scores(self, texts: list[str | None]) -> list[float]:
        return [v / (v + self.middle) for v in self.weigh(texts)]


def _stem_counts(sample: DataFrame, toxic: int) -> DataFrame:
    """``stem, n``: documents of one class that hold each stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(_stems(text))
            if len(seen) > 500_000:
                yield _counted(seen)
                seen.clear()
        yield _counted(seen)

    rows = map_batches(sample.where(F.col("toxic") == toxic).select("text"), count, "stem string, n long")
    return rows.groupBy("stem").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["stem", "n"])


def _without_variants(toxic: dict[str, int], weight: dict[str, float]) -> list[str]:
    """Stems less those that a longer one with nearly as many texts, or a shorter one, makes needless."""
    full = weight.keys() - {x[:-1] for x in weight if x[:-1] in weight and toxic[x] >= 0.95 * toxic[x[:-1]]}
    return sorted(s for s in full if not any(s[:n] in full for n in range(STEM.start, len(s))))


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, depth: int = 3) -> Lexicon:
    """Learn stems and weights from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    The fit reads at most ``per_class`` labelled documents of each class, chosen
    by a hash of their ids.  A stem's weight is the logarithm of how much more
    often toxic texts hold it.  Stems are taken by the toxic texts they explain
    until each has ``depth`` of them, so that words which merely occur in
    copies of one toxic text stay out.  Without toxic labels all scores are 0.
    """
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    rows = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = rows.where("toxic = 1").orderBy(order).limit(per_class).unionByName(
        rows.where("toxic = 0").orderBy(order).limit(per_class))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size.get(1):
        return Lexicon({})
    least = max(2, size[1] // 200)
    clean = F.coalesce("clean", F.lit(0))
    weight = F.log((F.col("n") + 0.5) / (size[1] + 1)) - F.log((clean + 0.5) / (size.get(0, 0) + 1))
    found = (_stem_counts(sample, 1).where(F.col("n") >= least)
             .join(_stem_counts(sample, 0).withColumnRenamed("n", "clean"), "stem", "left")
             .withColumn("weight", weight).where((F.col("weight") >= 2) & (clean * 50 <= size.get(0, 0)))).collect()
    toxic, strong = {r["stem"]: r["n"] for r in found}, {r["stem"]: r["weight"] for r in found}
    stems = _by_texts_explained(sample, _without_variants(toxic, strong), depth)
    lexicon = Lexicon({s: strong[s] for s in stems})
    lexicon.middle = _middle(sample, lexicon)
    return lexicon


def _by_texts_explained(sample: DataFrame, stems: list[str], depth: int) -> list[str]:
    """Greedy choice of stems until each toxic text holds ``depth`` of them or has no more."""
    wanted = set(stems)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(_stems(t) & wanted) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.string()))], ["stems"])

    texts = [r["stems"] for r in map_batches(sample.where("toxic = 1").select("text"), hold, "stems array<string>").collect()]
    open_, chosen = [(depth, set(t)) for t in texts if t], []
    while open_:
        counts = Counter(s for _, t in open_ for s in t)
        best, n = max(counts.items(), key=lambda x: (x[1], x[0]))
        if n < 2:
            break
        chosen.append(best)
        open_ = [(left - (best in t), t - {best}) for left, t in open_]
        open_ = [(left, t) for left, t in open_ if left and t]
    return chosen


def _middle(sample: DataFrame, lexicon: Lexicon) -> float:
    """The weight that best separates the two classes, midway between the nearest texts."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(lexicon.weigh(batch.column("text").to_pylist()))
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.float64())], ["toxic", "weight"])

    rows = map_batches(sample.select("toxic", "text"), weigh, "toxic int, weight double").collect()
    value = np.array([r["weight"] for r in rows])
    label = np.array([r["toxic"] for r in rows])
    order = np.argsort(-value, kind="stable")
    value, label = value[order], label[order]
    gain = np.cumsum(np.where(label == 1, 1 / max(1, (label == 1).sum()), -1 / max(1, (label == 0).sum())))
    last = np.append(value[1:] < value[:-1], True) & (value > 0)  # ties fall on one side
    if not last.any():
        return 1.0
    best = int(np.argmax(np.where(last, gain, -np.inf)))
    return float((value[best] + (value[best + 1] if best + 1 < len(value) else 0)) / 2)


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, predicted`` for every row; the score reads ``text`` alone, null and empty texts score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the sample of the fit

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            scores = np.array(sent.value.scores(batch.column("text").to_pylist()), np.float64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                       "doc_id long, score double, predicted int")
