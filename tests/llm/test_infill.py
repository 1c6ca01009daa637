"""Fill-in-the-middle texts against plain string work. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
import zstandard

from zonewatch.llm import frames, infill


def plain_form(doc_id, text):
    """What the operator should return, from the whole text."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = ["a line\n", "\n", "é中\n", "𝄞 no feed", "x" * 300 + "\n", "< P>", "\r\n", " ", "\x85"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(150)]
    long = ["word é " * 40_000, "line\n" * 60_000, "é" * 200_000 + "\n<" + "z\n" * 50_000 + "P"]
    return [*made, *long, *long, None, "", "\n", "\n\n", "one", "has <M> in it\nx", "<P", "<\n", "x<S", made[0]]


def test_equals_plain_string_work(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = infill.fill_in_middle(table)
    got = {r["doc_id"]: tuple(r)[1:] for r in infill.as_text(found).collect()}
    want = {i: plain_form(i, t) for i, t in enumerate(texts)}
    assert got == want
    assert {f for _, f, *_ in got.values()} == {"plain", "psm", "spm"}
    for r in infill.with_digests(found).collect():
        assert r["output_sha256"] == hashlib.sha256(want[r["doc_id"]][4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_frames_can_be_entered_anywhere():
    text = "".join(f"{'é' * (i % 9)}{i}\n" for i in range(500)) + "end"
    data = text.encode()
    for size in (1, 7, 100, 1 << 20):
        own = frames.frames(data, size)
        assert frames.lines(own) == 501 and sum(f.chars for f in own) == len(text)
        for line in (0, 1, 250, 500, 501, 900):
            a, b = frames.split(own, line)
            lines = text.splitlines(keepends=True)
            assert b"".join(frames.content(a)).decode() == "".join(lines[:line])
            assert b"".join(frames.content(b)).decode() == "".join(lines[line:])
        assert frames.find(own, b"499\nend") == data.find(b"499\nend") and frames.find(own, b"nowhere") == -1
        assert b"".join(frames.content(frames.cut(own, 5, 777))) == data[5:777]
        stream = zstandard.ZstdDecompressor().stream_reader(b"".join(f.data for f in own), read_across_frames=True)
        assert stream.read() == data


def test_untouched_frames_move_as_they_are():
    text = b"one line of many\n" * 50_000
    own = frames.frames(text)
    _, form, _, _, new = infill.rearranged(text, "12")
    assert form != "plain" and len({f.data for f in new} - {f.data for f in own}) <= 7  # three marks, two cut frames


def test_shares_and_odd_tables(spark):
    schema = "doc_id string, text string, frames int, form int"
    assert infill.with_digests(infill.fill_in_middle(spark.createDataFrame([], schema))).count() == 0
    rows = [(None, "a\nb\n", 1, 2), (None, "a\nb\n", 1, 2), ("k", None, None, None)]
    table = spark.createDataFrame(rows, schema)
    assert [r["form"] for r in infill.fill_in_middle(table, share=0).collect()] == ["plain"] * 3
    out = infill.as_text(infill.fill_in_middle(table, suffix_first=0, marks=("[pre]", "[suf]", "[mid]"))).collect()
    assert out[0] == out[1] and out[0]["form"] == "psm" and out[0]["text"].startswith("[pre]") and out[2]["text"] == ""
