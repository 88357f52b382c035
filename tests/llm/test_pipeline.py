"""Stages of the corpus pipeline; all texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .rows import documents

#: Names that stages use themselves.
CLASHING = ["score", "row_key", "_key", "text_key", "shared_id", "kept_key", "_copies", "_copy", "linked_key", "component_id", "low", "high",
            "start", "other_columns", "n_hit", "size", "copies", "a.b"]


def test_different_texts_under_one_id_stay(spark):
    """Invented texts; the first one stands under two ids, and id 5 has another text and a copy of that."""
    a, b, c = (" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "green", "blue"))
    rows = [(3, a), (5, a), (5, b), (5, b), (7, c), (8, c), (None, a)]
    got = corpus_pipeline.keep_one_of_similar(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, a), (3, a), (5, b), (7, c)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, one of them with a near copy and one with a benchmark passage, bad texts, and odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    sentence = lambda: " ".join(rng.choice(words) for _ in range(12)).capitalize() + "."
    good = {i: "\n".join(sentence() for _ in range(8)) for i in range(60)}
    good[61] = good[1] + " again"
    item = " ".join(rng.choice(words) for _ in range(14))
    good[62] = good[2][:100] + " " + item + " " + " ".join(sentence() for _ in range(5))
    bad = {i: "BUY!! NOW$$ " * 20 + "\n" + "again " * 30 for i in range(100, 160)}
    rows = [*good.items(), *bad.items(), (200, None), (201, ""), (5, good[5]), (5, good[5])]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, rows).select("doc_id", "text", "source").select("*", *(F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 100), 0) for i in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_and_all_columns(spark, corpus):
    """Every stage drops what it should, leaves other documents alone, and gives back the columns it was given."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, sizes = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING), name
        sizes.append([r.doc_id for r in rows])
    good, single, clean, mixed = sizes
    assert set(range(63)) - {60} <= set(good) and not set(good) & set(range(100, 160)) and good.count(5) == 3
    assert set(good) - set(single) == {61} and single.count(5) == 1
    assert set(single) - set(clean) == {62}
    assert mixed and set(mixed) <= set(clean) - {200, 201}
    tokens = corpus_pipeline.tokenize(spark, docs, corpus).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(mixed)
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()) == sorted(mixed)


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
