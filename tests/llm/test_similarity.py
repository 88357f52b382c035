"""Near duplicates, benchmark passages and mixing, against brute force."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamereach.llm import decontamination, mixing, near_duplicates
from gamereach.llm.components import components
from gamereach.llm.gram_trie import link_sets

from .rows import documents, texts
from .test_text_removal import lower


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, n, percent):
    sets = {}
    for i, text in enumerate(texts(120)):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = near_duplicates.link_documents(documents(spark, list(enumerate(texts(120)))), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert sum(want[i] != i for i in want) > 20


def test_large_groups_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_GRAMS", 300)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(40)]
    got = near_duplicates.link_documents(documents(spark, rows), 3, 80).collect()
    assert {r.component_id for r in got} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901)], "a long, b long"))
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900}


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_passages(spark, short):
    corpus = texts(80)
    items = [(1, " ".join((corpus[30] or "").split()[:14])), (10, corpus[40]), (2, None), (3, "..."), (4, "Never SEEN words of nobody at all in any of these texts")]
    items += [(5, "no")] if short else []
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, text in items:
        own = word.findall(lower(text))
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add(str(i))
    want = {}
    for i, text in enumerate(corpus):
        own, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= ids
        want[i] = (len(own), len(hit), sorted(found))
    got = decontamination.find_passages(documents(spark, list(enumerate(corpus))), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got.collect()} == want


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50)) for i in range(3000)]
    docs = documents(spark, rows)
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    taken, source = Counter(), {r.doc_id: r.source for r in docs.collect()}
    for r in got:
        taken[source[r.doc_id]] += r.copies * r.size
    targets = {source[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - targets[s]) <= 25 for s in targets) and max(r.copies for r in got) <= 3
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    assert mixing.take_mix(docs, mixing.mix_sources(docs)).count() == sum(r.copies for r in got)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates.link_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.find_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_joining_sets_takes_memory_for_the_sets_not_for_all_grams():
    sets = [np.arange(i, 2_000_000, 40_000) for i in range(200)] + [np.arange(7, 1_960_000, 40_000)]
    tracemalloc.start()
    labels = link_sets(sets, 2_000_000, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert labels.tolist() == [*range(200), 7]
    assert peak < 100e6
