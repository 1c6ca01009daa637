"""All steps of the corpus pipeline on a small folder with odd rows. All texts are made up for the tests."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zonewatch.session import checkpoint_root

WORDS = ["river", "stone", "cloud", "paper", "green", "lamp", "north", "seven", "boat", "moss", "table", "glass"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    prose = [" ".join(rng.choices([w + rng.choice("aeiou") for w in WORDS], k=120)) for _ in range(40)]
    test_item = " ".join(rng.choices(WORDS, k=30))
    extra = [prose[0], None, "", "12345 ½", f"{prose[1][:300]} {test_item} {prose[2][:300]}", prose[3] + " " + prose[4]]
    rows = [(i, t, "en", "web", len(t or ""), i, [str(i)], 0.5, i, "x", "dot") for i, t in enumerate(prose + extra)]
    path = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, hits int, items array<string>, score double, n_words long, lang_pred string, `a.b` string"
    spark.createDataFrame([*rows, rows[5]], columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", test_item), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_step_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).persist()
        assert docs.columns == before.columns
        assert docs.where("n_chars <> length(text) or hits <> doc_id or items[0] <> hits or score <> 0.5 or lang_pred <> 'x'").count() == 0
        counts.append(docs.count())
    assert counts[:3] == [47, 44, 44] and 40 <= counts[3] <= 43  # without text or letters; copies and what they leave
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {1, 2, 3, 4} <= set(left) and all(len(left[i]) > 400 for i in (1, 2, 3, 4))


def test_runs_in_one_go_and_leaves_only_its_result(spark, folder):
    work = Path(checkpoint_root(spark).removeprefix("file:")) / "zonewatch-work"
    before = set(work.glob("*")) if work.exists() else set()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("length > 2048 or length < 1").count() == 0 < packed.count()
    assert [p.name[:14] for p in set(work.glob("*")) - before] == ["corpus-packing"]


def test_empty_documents(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
