"""Corpus operators against brute force on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from array import array
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from zonewatch.llm import (decontamination, language_id, licences, line_runs, packing, simhash, sketches, token_files,
                           toxicity, url_trust)
from zonewatch.llm.components import connected_components
from zonewatch.llm.fm_index import FMIndex
from zonewatch.llm.tokens import PieceTokenizer

SCHEMA = "doc_id long, text string, hits string, node int"  # the last two clash with internal names
RNG = random.Random(7)
WORDS = ["river", "stone", "Cloud", "paper", "green", "lamp", "north", "éclair", "seven", "boat", "3rd", "moss"]


def prose(n, rng=RNG):
    return " ".join(rng.choice(WORDS) + (". " if rng.random() < 0.1 else "") for _ in range(n)).replace("  ", " ")


@pytest.fixture(scope="module")
def texts():
    base = prose(300)
    near = base.split(" ")
    near[40] = "changed"
    return [base, " ".join(near), base, None, "", "   \n\t", "one", "Two words", prose(40), prose(12_000), "!!! ... 123",
            "a\n\nb\n\n\nc  d ", "x\x1cy z\x85q", prose(60) + " " + base[:800]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_fingerprints_and_groups(docs, texts, empty):
    prints = {}
    for i, t in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", lower(t))
        grams = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[i * 3] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows if r["doc_id"] is not None} == {
        i: (format(p, "016x"), group[i]) for i, p in prints.items()}
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_sliced_links_equal_all_pairs():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 20, dtype=np.uint64)[rng.integers(0, 20, 900)]
    for _ in range(3):
        centre = centre ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    group = np.sort(rng.integers(0, 6, 900))
    for radius in (0, 3, 4, 7):
        near = (np.bitwise_count(centre[:, None] ^ centre) <= radius) & (group[:, None] == group)
        root = np.arange(900)
        for _ in range(900):
            new = np.array([root[n].min() for n in near])
            if (new == root).all():
                break
            root = new
        assert (simhash.links(group, centre, radius, batch=64) == root).all()


def test_split_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    values = sorted({int(7 ^ (1 << a) ^ (1 << b)) for a, b in rng.integers(0, 62, (400, 2))})
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "node long, fp long")
    found = connected_components(simhash._near_edges(nodes, 4, 2, tile=16)).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(len(values))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_url_rules_and_trust(spark):
    urls = ["https://A.example.net/en/x?q=1", "http://a.example.net/de/", "https://m.example.com/de/1#x", "https://m.example.com/fr",
            "no scheme", None, "https://good.org/fr/a", "http://bad.net", "https://fan.io/x", "https://other.io/"]
    html = {8: '<a href="https://BAD.net/page">x</a>', 6: "<a href='//other.io/y'>"}
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
                                   ("org/fr/", "allow")], "rule string, verdict string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_trust.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("a.example.net", "/de/", "net/", "block")
    assert got[2] == ("m.example.com", "/de/1", "example.com/de/", "block")
    assert got[3] == ("m.example.com", "/fr", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == ("org/fr/", "allow")
    assert got[7] == ("bad.net", "", None, "allow")  # the rule's path starts with a slash, the URL has none
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_distrust_runs_against_links(spark):
    seeds = spark.createDataFrame([("bad", 0.0, 1.0), ("good", 1.0, 0.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("fan", "bad", 2), ("good", "friend", 1), ("bad", "victim", 1)], "source string, target string, n long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.spread(seeds, links).collect()}
    assert got["fan"] == pytest.approx((0, 0.15 * 0.85)) and got["friend"] == pytest.approx((0.15 * 0.85, 0))
    assert "victim" not in got


def test_every_linker_of_a_blocked_host_is_blocked(spark):
    pages = [(0, "http://bad.net/", None), (1, "http://busy.io/", "".join(f"<a href='//{h}/'>" for h in ("bad.net", "a.io", "b.io", "c.io")))]
    pages += [(i, f"http://fan{i}.io/", "<a href='http://bad.net/'>") for i in range(2, 42)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    got = {r["page_id"]: r["verdict"] for r in url_trust.judge_urls(table, rules).collect()}
    assert got == {i: "allow" if i == 1 else "block" for i in range(42)}


def test_language(spark, docs, empty):
    made = {"aa": ["kato", "miru", "sen", "tolak"], "bb": ["wüst", "grön", "fjel", "odd"]}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(made[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (None, "x", "aa"), (900, None, "aa"), (901, "y", None)],
                                                              "doc_id long, text string, lang string"))
    assert model.predict(["kato sen miru", "grön fjel odd", "12 !?", None, "", "½ ²"])[0] == ["aa", "bb"] + ["und"] * 4
    same = language_id.LanguageFilter.build([("bb", 1), ("aa", 1)])
    assert same.predict(["kato"])[0] == ["aa"]  # ties go to the first in the alphabet
    long = "odd fjel " * 200_000
    assert model.predict([long, "sen"])[0] == ["bb", "aa"]
    found = language_id.with_language(docs, model)
    assert found.count() == docs.count() and found.where("score not between 0 and 1").count() == 0
    assert language_id.with_language(docs, model, 0.5).columns == found.columns
    nothing = language_id.learn_languages(empty.selectExpr("doc_id", "text", "text as lang"))
    assert nothing.predict(["kato"]) == (["und"], [0.0])


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(3)
    made = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)] for i in range(140)}
    rows = [(i, " ".join(rng.choices(words, k=40)), lang) for i, (lang, words) in enumerate([*made.items()] * 3)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([" ".join(words) for words in made.values()])[0] == list(made)


def test_toxicity_learns_stems_and_sees_through_disguises(spark, docs):
    rng = random.Random(2)
    rows = [(i, prose(50, rng) + (" you grumpface snotling" if i % 4 == 0 else "")) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table, labels)
    assert {"grumpface", "snotling"} <= set(lexicon.weights)
    scores = lexicon.scores(["what a grumpface", "GRUMPF4CE", "grumpfаce", "snötling!", "a calm river", "", None])
    assert [s >= 0.5 for s in scores] == [True] * 4 + [False] * 3
    mild = toxicity.Lexicon({"trash": 3.0})
    assert mild.scores(["the trash can is full", "you trash"])[0] == 0
    assert toxicity.with_toxicity(docs, lexicon).count() == docs.count()
    assert toxicity.learn_lexicon(table, labels.limit(0)).scores(["grumpface"]) == [0.0]


@pytest.fixture(scope="module")
def tokenizers():
    return {k: os.path.join(os.environ["TOKENIZER_DIR"], f) for k, f in
            ((True, "byte_bpe_50k.json"), (False, "word_bpe_49k.json"))}


def test_pieces_encode_like_whole_texts(texts, tokenizers):
    odd = [t or "" for t in texts] + ["  a  b ", "x \ny", "\nfoo", "don't. it's", "tab\tx", "a\xa0b", "İ ΣΑΣ <|endoftext|> á", "a <|endoftext|> b", "x<|startoftext|>", "\0 q"]
    for spaces, path in tokenizers.items():
        own = PieceTokenizer(path, spaces, limit=50)
        plain = [array("I", e.ids).tobytes() for e in Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
        assert list(own.encode(odd)) == plain


def test_token_files_round_trip(docs, texts, empty, tokenizers):
    plain = PieceTokenizer(tokenizers[True], True)
    rows = sorted([(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (-1, "no id")], key=lambda r: r[0])
    start, want = 0, []
    for i, t in rows:
        data = plain.plain([t or ""])[0] + b"\0\0\0\0"
        want.append((None if i < 0 else i, start, len(data) // 4, zlib.crc32(data)))
        start += len(data) // 4
    got = token_files.token_file_round_trip(docs, tokenizers[True]).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_files.token_file_round_trip(empty, tokenizers[True]).count() == 0


def test_block_coding_keeps_extreme_ids(tmp_path):
    rng = np.random.default_rng(0)
    ids = np.where(rng.random(5000) < 0.05, 2**32 - 1, rng.integers(0, 40, 5000)).astype("<u4")
    ids[:600] = 9
    writer = token_files.TokenWriter(str(tmp_path / "a.pfor"))
    writer.add(1, ids[:4000].tobytes())
    writer.add(None, ids[4000:].tobytes())
    writer.close()
    file = token_files.TokenFile(str(tmp_path / "a.pfor"))
    assert (file.ids(0, 5000) == ids).all() and (file.ids(777, 3001) == ids[777:3001]).all()
    assert os.path.getsize(tmp_path / "a.pfor") < ids.nbytes / 2


def test_sketches(docs, texts, empty):
    a, b = [str(i) for i in range(3000)], [str(i) for i in range(1500, 4500)]
    one, two = sketches.sketch(" ".join(a)), sketches.sketch(" ".join(b))
    assert sketches.resemblance(one, two) == pytest.approx(1 / 3, abs=0.15)
    assert sketches.containment(one, two) == pytest.approx(0.5, abs=0.2)
    assert sketches.distinct_shingles(one) == pytest.approx(2996, rel=0.3)
    assert (sketches.merged(one, two) == sketches.sketch(" ".join(str(i) for i in range(4500)))).all()
    rows = {r["doc_id"]: r for r in sketches.compare_with_next(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    for i, t in enumerate(texts):
        changed = sketches.edited(t or "", texts[(i + 1) % len(texts)] or "")
        assert rows[i * 3]["n_chars"] == len(t or "")
        assert rows[i * 3]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
    assert rows[0]["fingerprint"] == rows[6]["fingerprint"] and rows[0]["near_next"] > 0.9
    assert sketches.compare_with_next(docs).count() == docs.count()
    assert sketches.compare_with_next(empty).count() == 0


@pytest.mark.parametrize("capacity", [7, 50, 2048])
def test_packing_plan_is_dense(capacity):
    rng = random.Random(capacity)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(capacity, int(rng.paretovariate(0.7) * capacity / 60) + 1)] += 1
    filled, placed = defaultdict(list), defaultdict(int)
    for length, _, pieces, each, sequence, begin in packing.packing_plan(counts, capacity):
        for i in range(pieces):
            filled[sequence + i // each].append((begin + i % each * length, length))
            placed[length] += 1
    assert placed == counts
    for spans in filled.values():
        end = 0
        for at, length in sorted(spans):
            assert at == end
            end += length
        assert end <= capacity
    assert len(filled) <= 1.01 * sum(n * c for n, c in counts.items()) / capacity + 1


def test_packed_documents(docs, texts, empty, tokenizers):
    plain = PieceTokenizer(tokenizers[False], False)
    want = []
    for i, t in [*((i * 3, t) for i, t in enumerate(texts)), (0, texts[0]), (None, "no id")]:
        data = plain.plain([t or ""])[0] + b"\0\0\0\0"
        want += [(i, n, at // 4, len(data[at:at + 400]) // 4, zlib.crc32(data[at:at + 400])) for n, at in enumerate(range(0, len(data), 400))]
    got = packing.pack(docs, tokenizers[False], 100).collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, want))
    spans = defaultdict(list)
    for r in got:
        spans[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(sum(n for _, n in s) <= 100 and all(a + n == b for (a, n), (b, _) in zip(sorted(s), sorted(s)[1:])) for s in spans.values())
    assert packing.pack(empty, tokenizers[False]).count() == 0


def test_licences(spark, empty):
    mit = licences.LICENCE_TEXTS["MIT"]
    rows = [(1, "Some words.\n" + "\n".join(mit)), (2, "\n".join(reversed(mit))), (3, "Fine. Released under the MIT License."), (4, None),
            (5, ""), (6, "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.")]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: ["MIT"], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "GPL-3.0"]}
    assert licences.find_licences(empty).count() == 0


def test_short_licence_notices(spark):
    notices = {"SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "MIT licensed": "MIT",
               "License: Apache 2.0": "Apache-2.0", '"license": "BSD-3-Clause",': "BSD-3-Clause", "The licence is ISC.": "ISC",
               "It is released under the Apache 2.0 license": "Apache-2.0", "Distributed under GNU GPL v3.": "GPL-3.0",
               "under the terms of the GNU General Public License v3": "GPL-3.0", "Licensed under LGPL 2.1": "LGPL-2.1",
               "Available under the GNU Affero General Public License, version 3": "AGPL-3.0", "License: MIT-0": "MIT-0"}
    mentions = ["The MIT License is short.", "Compare GPLv3 with Apache 2.0.", "She left MIT, licensed to teach.", "the license MIT students wrote",
                "Their driving license: none", "released under MIT supervision", "The terms of the licence are long."]
    rows = [(i, text + tail, "x", i) for i, text in enumerate([*notices, *mentions]) for tail in ("", " word" * 50_000)]
    got = licences.find_licences(spark.createDataFrame(rows + rows[:1], "doc_id long, text string, licences string, sentence_ids long")).collect()
    assert len(got) == len(rows) + 1
    expected = [[name] for name in notices.values()] + [[]] * len(mentions)
    assert {(r["doc_id"], *r["licences"]) for r in got} == {(i, *names) for i, names in enumerate(expected)}


def test_licences_in_wrapped_comments(spark):
    known = licences.LICENCE_TEXTS
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    bsd3 = [*known["BSD-2-Clause"], "Neither the name of Example Works nor the names of its contributors " + licences.ENDORSEMENT]
    texts = {"MIT": " ".join(known["MIT"]), "ISC": known["ISC"][0], "BSD-2-Clause": " ".join(known["BSD-2-Clause"]),
             "BSD-3-Clause": " ".join(f"{i}. {s}" for i, s in enumerate(bsd3)), "Apache-2.0": " ".join(known["Apache-2.0"]),
             "GPL-3.0": gnu.format("program", ":", "General", ",", 3), "GPL-2.0": gnu.format("program", ";", "General", ";", 2),
             "LGPL-2.1": gnu.format("library", ";", "Lesser General", ";", 2.1), "AGPL-3.0": gnu.format("program", ":", "Affero General", ",", 3),
             "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed",
             "Unlicense": "This is free and unencumbered software released into the public domain.",
             "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."}
    rows = [(name + mark, f"/* Copyright Example Works\n{mark}" + f"\n{mark}".join(textwrap.wrap(text, 72)) + "\n*/ int x;")
            for name, text in texts.items() for mark in ("", " * ", "# ", "// ")]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {name + mark: [name] for name in texts for mark in ("", " * ", "# ", "// ")}
    both = spark.createDataFrame([(1, texts["BSD-3-Clause"] + "\n\n" + texts["BSD-2-Clause"])], "doc_id long, text string")
    assert licences.find_licences(both).first()["licences"] == ["BSD-2-Clause", "BSD-3-Clause"]


def test_repeated_runs_go_and_the_rest_stays(spark, docs, empty):
    passage = " ".join(f"Word{i} and word{i + 1} went to place{i}." for i in range(10))
    rows = [(5, f"First text here. {passage} The end."), (9, f"Other text, no stop {passage}\nLast line."), (7, passage), (8, None),
            (11, "Short line.\n" * 3), (12, "Short line.\nUnique words stay."), (None, "Nothing repeated here.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(table).collect()}
    assert got == {**dict(rows), 7: "", 9: "Other text, no stop Last line."}
    again = line_runs.remove_repeated_runs(docs, count_column="hits")
    assert again.count() == docs.count() and set(again.columns) == set(docs.columns)
    assert line_runs.remove_repeated_runs(empty).count() == 0


def test_every_repeated_passage_goes_wherever_it_starts(spark):
    rng = random.Random(4)
    pool = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (49, 50, 51, 64, 99, 300)]
    rows = [(1, "alone " + pool[1] + " é\u2003end"), (2, "\n".join(pool)), (3, None), (4, ""), (5, pool[3]), (5, pool[3] + " tail"), (6, "so " * 120)]
    for i in range(7, 60):
        parts = [f"own{i}x{k} " * rng.randrange(3) + " ".join(rng.choice(pool).split()[rng.randrange(30):]) for k in range(4)]
        rows.append((i, rng.choice([" ", "\n", ". ", "\xa0"]).join(parts)))
    owners = defaultdict(set)
    for i, t in rows:
        words = (t or "").split()
        for k in range(len(words) - 49):
            owners[tuple(words[k:k + 50])].add(i)
    want = []
    for i, t in rows:
        words, gone, seen = (t or "").split(), set(), set()
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            if window in seen or min(owners[window]) < i:
                gone.update(range(k, k + 50))
            seen.add(window)
        want.append((i, [w for k, w in enumerate(words) if k not in gone]))
    got = line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], (r["text"] or "").split()) for r in got) == sorted(want)
    assert all(r["text"] == "" for r in got if r["lines_deleted"] and not (r["text"] or "").split())


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for symbols in (1, 3, 40):
        text = rng.integers(0, symbols + 1, 400)
        text[50:90] = text[300:340]
        index = FMIndex(text)
        patterns, lengths = rng.integers(1, symbols + 3, (60, 4)), rng.integers(1, 5, 60)
        patterns[:30] = np.array([text[i:i + 4] for i in rng.integers(0, 396, 30)])
        low, high = index.search(patterns, lengths)
        for p, n, a, b in zip(patterns, lengths, low, high):
            want = {i for i in range(400 - n + 1) if (text[i:i + n] == p[:n]).all()}
            assert set(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("block_bytes", [8 << 20, 150])
def test_benchmark_passages(spark, docs, texts, empty, block_bytes):
    base = texts[0].split(" ")
    items = [(1, " ".join(base[5:30])), (2, " ".join(base[100:112]).upper()), (3, "Two words"), (10, ""), (11, None), (12, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for i, t in items:
        words = word.findall(lower(t))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(i))
    want = {}
    for i, t in enumerate(texts):
        words, hit, found = word.findall(lower(t)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        want[i * 3] = (len(words), len(hit), sorted(found))
    got = decontamination.find_benchmark_words(docs, benchmark, block_bytes=block_bytes, room=500).collect()
    assert {r["doc_id"]: (r["n_words"], sum(r["hits"][1::2]) - sum(r["hits"][::2]), r["items"]) for r in got
            if r["doc_id"] is not None} == want
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_words(docs, benchmark).collect()}
    assert cut[21] == "" and cut[18] == "one" and cut[9] is None and len(cut[0]) < len(texts[0])
    assert decontamination.contamination_report(empty, benchmark).count() == 0
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_new_words_are_encoded_together(tokenizers):
    text = " ".join("".join(random.Random(i).choices("abdeéioİrst", k=7)) for i in range(2000))  # words made up for the test
    for spaces, path in tokenizers.items():
        own, calls = PieceTokenizer(path, spaces), []
        plain = own.plain
        own.plain = lambda texts: calls.extend(texts) or plain(texts)
        assert list(own.encode([text.replace("İ", "i")])) == plain([text.replace("İ", "i")])
        assert len(calls) < 20
        assert list(own.encode([text])) == plain([text])


def test_long_batches_are_compared_in_small_parts():
    batch = pa.record_batch([pa.array(["word " * 400] * 1000)], ["text"])
    parts = list(line_runs._by_size([batch]))
    assert sum(p.num_rows for p in parts) == 1000
    assert max(p.num_rows for p in parts) * 2000 <= 300_000
