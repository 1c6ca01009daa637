"""Find credentials in texts: three fixed patterns, and a random field that learns from them what secrets look like.

The field tags every word as begin, inside or outside of a secret, by the
word's shape, the words and marks around it, and how much the whole text looks
like code.  It is fitted on passages of the corpus, labelled by the patterns,
and on made-up lines with kinds of secrets that the patterns don't know.
"""

from __future__ import annotations

import heapq
import random
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonewatch.llm import chain_field
from zonewatch.llm.common import map_batches, slices, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
#: Kinds of spans, in the order of spans with the same start.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

WORD = re.compile(r"([\w+/.\-]+)")
RUN = re.compile(r"[^\W\d_A-Z]+|[A-Z]+|\d+|[\W_]+")
SIZES = (3, 7, 11, 15, 23, 31, 39)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, start of the secret)`` of all pattern matches."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]


def shape(word: str) -> tuple[str, int, int]:
    """Kinds of characters in a word, its size, and how often they change."""
    core = word.strip(".-_/+")
    size = bisect_left(SIZES, len(core))
    if core.isalpha():
        if core.islower():
            return "l", size, 0
        if core[1:].islower():
            return "Ul", size, 0
    runs = RUN.findall(core[:200])
    kinds = "".join(sorted({"d" if r[0].isdigit() else "u" if "A" <= r[0] <= "Z" else "l" if r[0].isalpha() else "s" for r in runs}))
    return kinds, size, min(4, 8 * (len(runs) - 1) // (len(core) or 1))


def shape_features(kinds: str, size: int, mixed: int) -> tuple[list[str], list[str], list[str]]:
    """Features of a word's shape for itself, for the word behind it and for the one before it."""
    own = [f"kinds {kinds}", f"kinds {kinds} {size}", f"mixed {mixed} {size}", f"mixed {mixed} {kinds}"]
    return own, [f"after kinds {kinds}"], [f"before kinds {kinds}"]


def outer_parts(word: str) -> tuple[str, str]:
    """Last and first part of a word like ``client_secret``, as its neighbours see them."""
    core = word[-40:].lower()
    if core.isalpha():
        return f"after {core}", f"before {core}"
    parts = re.split("[^a-z]+", core.strip(string.digits + ".-_/+"))
    return f"after {parts[-1]}", f"before {parts[0]}"


def word_features(word: str) -> tuple[list[str], list[str], list[str]]:
    own, behind, before = shape_features(*shape(word))
    last, first = outer_parts(word)
    return own, [*behind, last], [*before, first]


def gap_features(gap: str) -> tuple[list[str], list[str]]:
    """Features of the marks between two words for the word behind them and for the one before."""
    marks = "".join("\n" if c in "\r\n" else " " if c.isspace() else c for c in gap[:20])
    marks = re.sub(" +", " ", marks)[:4]
    return ([f"gap> {marks}", *(f"gap>> {c}" for c in set(marks))], [f"gap< {marks}", *(f"gap<< {c}" for c in set(marks))])


def file_feature(text: str) -> str:
    """How many marks of code and settings the whole text has."""
    marks = sum(map(text.count, '={};"'))
    return f"file {min(3, 40 * marks // (len(text) or 1))}"


def chain(text: str) -> tuple[list[list[str]], list[tuple[int, int]]]:
    """All features of each word, and its place."""
    pieces = WORD.split(text)
    gaps, words = [gap_features(g) for g in pieces[::2]], [word_features(w) for w in pieces[1::2]]
    whole, out, places, at = file_feature(text), [], [], len(pieces[0])
    for i, (own, _, _) in enumerate(words):
        before = words[i - 1][1] if i else []
        behind = words[i + 1][2] if i + 1 < len(words) else []
        out.append([*own, whole, *gaps[i][0], *gaps[i + 1][1], *before, *behind])
        places.append((at, at + len(pieces[2 * i + 1])))
        at += len(pieces[2 * i + 1]) + len(pieces[2 * i + 2])
    return out, places


def labelled(text: str, secrets: Iterable[tuple[int, int]]) -> tuple[list[list[str]], list[int]]:
    """A text's features and tags: 1 begins a secret, 2 goes on, 0 is outside."""
    features, places = chain(text)
    tags = [0] * len(places)
    for start, end in secrets:
        inside = [i for i, (a, b) in enumerate(places) if a < end and b > start]
        for i in inside:
            tags[i] = 1 if i == inside[0] else 2
    return features, tags


#: Parts of the made-up lines the field also learns from.
SECRET_NAMES = ("password", "passwd", "pwd", "passphrase", "secret", "client_secret", "token", "auth_token", "api_key", "apikey",
                "access_key", "private_key", "credential", "bearer")
PLAIN_NAMES = ("name", "title", "version", "color", "id", "date", "path", "url", "count", "user", "email", "host", "port", "lang",
               "phone", "order", "size", "file", "invoice", "model")
TEMPLATES = ('{} = "{}"', "{}: {}", "{}={}", '"{}": "{}"', "the {} is {}", "set {} to {} now", "{} '{}'", "{}\n{}\n", "use {1} here", "{1}")
PREFIXES = ("", "", "", "", "ghp_", "sk-", "xoxb-", "eyJ", "key-")


def made_up_lines(n: int, seed: int = 0) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """``n`` invented lines with a secret and ``n`` without one, each with the secret's place."""
    rng = random.Random(seed)
    letters, digits = string.ascii_letters, string.digits
    words = ("river", "window", "required", "none", "true", "garden", "Table", "economy", "important", "unknown", "optional")

    def text(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    secrets = (lambda: text(letters + digits, 16, 44), lambda: text(letters + digits + "+/", 24, 64), lambda: text("0123456789abcdef", 24, 64),
               lambda: text(string.ascii_uppercase + digits, 16, 32), lambda: rng.choice(words).title() + text(digits, 2, 4) + text("!#$%&*", 1, 2)
               + text(letters + digits, 4, 8), lambda: "".join(rng.choice(words).lower() + text(digits, 1, 2) for _ in range(2)))
    plain = (lambda: rng.choice(words), lambda: text(digits, 1, 16), lambda: f"20{text(digits, 2, 2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}",
             lambda: f"{rng.choice(words)}.{text(digits, 1, 2)}@{rng.choice(words)}{text(digits, 1, 1)}.example.com",
             lambda: f"{rng.randint(0, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}", lambda: "/".join(rng.choices(words, k=4)),
             lambda: f"https://{rng.choice(words)}.example.org/{rng.choice(words)}/{text(digits, 1, 6)}", lambda: "_".join(rng.choices(words, k=3)),
             lambda: "-".join(rng.choices(words, k=3)), lambda: f"{rng.choice(words)}{text(digits, 1, 4)}", lambda: f"+{text(digits, 2, 2)} {text(digits, 8, 9)}",
             lambda: "-".join(text("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)))
    for i in range(2 * n):
        hidden = i % 2 == 0
        value = rng.choice(PREFIXES) + rng.choice(secrets)() if hidden else rng.choice(plain)()
        name = rng.choice(SECRET_NAMES if hidden or i % 8 == 1 else PLAIN_NAMES)
        line = rng.choice(TEMPLATES).format(name.upper() if rng.random() < 0.2 else name, "\0")
        before, behind = (" ".join(rng.choices(words, k=rng.randrange(4))) for _ in range(2))
        at = len(before) + 1 + line.index("\0")
        yield f"{before} {line} {behind}".replace("\0", value), [(at, at + len(value))] if hidden else []


def passages(docs: DataFrame, most: int, reach: int = 60) -> list[str]:
    """Up to ``most`` short passages around pattern matches, and as many from texts without any.

    The choice depends on the texts alone; equal texts count once.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bool, dict[int, str]] = {True: {}, False: {}}
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found = pattern_spans(text)
                rank = xxh64_intdigest(text) >> 1
                place = found[rank % len(found)][3] if found else rank % (len(text) or 1)
                least[bool(found)][rank] = text[max(0, place - reach):place + reach]
            for side, own in least.items():
                if len(own) > 4 * most:
                    least[side] = {r: own[r] for r in heapq.nsmallest(most, own)}
        out = [(side, r, own[r]) for side, own in least.items() for r in heapq.nsmallest(most, own)]
        if out:
            yield pa.record_batch([pa.array(x) for x in zip(*out)], ["secret", "rank", "passage"])

    found = map_batches(docs.select("text").where("text is not null"), rows, "secret boolean, rank long, passage string")
    found = stored(found.dropDuplicates(["rank"]), "secret-passages")
    parts = [found.where(side).orderBy("rank").limit(most).collect() for side in ("secret", "not secret")]
    return [r["passage"] for part in parts for r in part]


class SecretTagger:
    """Fitted weights; ``spans`` finds what looks like a secret."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray, least: int = 8):
        self.weights = {name: tuple(w) for name, w in weights.items()}
        self.names = {name for name in weights if name.startswith(("after ", "before "))}
        self.moves = moves
        self.least = least
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.shapes: dict[tuple, int] = {}
        self.sums = array("d")

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "names": self.names, "moves": self.moves, "least": self.least}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _sum(self, features: Iterable[str]) -> list[float]:
        known = [self.weights[f] for f in features if f in self.weights]
        return [sum(x) for x in zip(*known)] if known else [0.0, 0.0, 0.0]

    def _row(self, own: Iterable[str], behind: Iterable[str], before: Iterable[str]) -> int:
        self.sums.extend([*self._sum(own), *self._sum(behind), *self._sum(before)])
        return len(self.sums) // 9 - 1

    def _learn_word(self, word: str) -> int:
        """Row of a word's scores; words that no neighbour minds share the row of their shape."""
        kind = ("l", bisect_left(SIZES, len(word)), 0) if word.isalpha() and word.islower() else shape(word)
        if not self.names.isdisjoint(outer_parts(word)):
            return self._row(*word_features(word))
        if kind not in self.shapes:
            self.shapes[kind] = self._row(*shape_features(*kind))
        return self.shapes[kind]

    def _scores(self, pieces: list[str]) -> np.ndarray:
        """For each piece its own scores, those it lends to the word behind and to the word before."""
        number = self.number
        for word in set(pieces[1::2]).difference(number):
            number[word] = self._learn_word(word)
        for gap in set(pieces[::2]).difference(number):
            number[gap] = self._row([], *gap_features(gap))
        return np.frombuffer(self.sums).reshape(-1, 3, 3)[list(map(number.__getitem__, pieces))]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each tagged secret of at least ``least`` characters."""
        pieces = WORD.split(text)
        if len(pieces) < 3:
            return []
        if len(self.number) > 100_000:
            self._forget()
        scores = self._scores(pieces)
        own = scores[1::2, 0] + scores[:-1:2, 1] + scores[2::2, 2] + self._sum(["", file_feature(text)])
        own[1:] += scores[1:-2:2, 1]
        own[:-1] += scores[3::2, 2]
        tags = chain_field.best_tags(own, self.moves)
        inside = np.flatnonzero(tags)
        if not len(inside):
            return []
        ends = np.cumsum(list(map(len, pieces)))
        out: list[list[int]] = []
        last = -2
        for i in inside.tolist():
            start, end = int(ends[2 * i]), int(ends[2 * i + 1])
            if tags[i] == 2 and last == i - 1:
                out[-1][1] = end
            else:
                out.append([start, end])
            last = i
        trimmed = ((start, start + len(text[start:end].rstrip(".-"))) for start, end in out)
        return [(start, end) for start, end in trimmed if end - start >= self.least]


def learn_secrets(docs: DataFrame, most: int = 1000) -> SecretTagger:
    """A tagger fitted on up to ``2 * most`` passages of the corpus and ``2 * most`` made-up lines."""
    examples = [labelled(p, [(start, end) for _, _, end, start in pattern_spans(p)]) for p in passages(docs, most)]
    examples += [labelled(*line) for line in made_up_lines(most)]
    examples = [e for e in examples if e[0]]
    return SecretTagger(*chain_field.fit(*map(list, zip(*examples))))


def all_spans(text: str, tagger: SecretTagger) -> list[Span]:
    """Pattern matches and tagged secrets that touch none of them, by start and then by kind."""
    found = [(kind, start, end) for kind, start, end, _ in pattern_spans(text)]
    known = list(found)
    found += [("tagged", a, b) for a, b in tagger.spans(text) if not any(start < b and a < end for _, start, end in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``docs`` with ``secrets`` (replaced if it exists): ``kind, start, end`` of each span, in characters, end exclusive.

    Null and empty texts have none.  All rows and columns stay.
    """
    docs = docs.drop("secrets")
    place = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", tagger)]
                     for t in batch.column(place).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], schema.names)

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    schema = docs.select("*", none.alias("secrets")).schema
    return map_batches(docs, rows, schema)


def secret_report(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Matches of each pattern per document, a digest of these spans, and all spans as ``kind:start:end``."""
    found = find_secrets(docs.select("doc_id", "text"), tagger)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
