"""The draw of documents that resemble a target, against a plain version, and the sort behind it."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from gamereach.llm import resampling
from gamereach.llm.radix_sort import rank_rows

from .rows import documents, texts

TARGET = ["One word and another word.", None, "", "abc éa 12"]


def features(text, longest):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, buckets, percent, least, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus, wanted = (Counter(bucket(f) for t in x for f in features(t, longest)[1]) for x in ([t for _, t in rows], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out = {}
    for i, text in rows:
        words, own = features(text, longest)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in own)
        out[i] = [words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i, r in out.items() if r[0] >= least), key=lambda i: (-out[i][3], i))
    rank = {i: n + 1 for n, i in enumerate(able[: len(able) * percent // 100])}
    return {i: (*r[1:], rank.get(i)) for i, r in out.items()}


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 60)])
def test_draw(spark, longest, percent, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE", 50)
    rows = list(enumerate(texts(300)))
    target = documents(spark, list(enumerate(TARGET)))
    got = resampling.resample(documents(spark, rows), target, longest, 97, percent, 20, 7).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, TARGET, longest, 97, percent, 20, 7)
    assert sum(r.rank is not None for r in got) > 10


def test_features_of_sliced_texts(monkeypatch):
    text = " ".join(random.Random(1).choice(["a", "bb", "ccc"]) for _ in range(500)).encode()
    whole = [sorted(resampling.features(text, 3, resampling.Buckets(1000)).__next__()[1])]
    monkeypatch.setattr(resampling, "SLICE", 7)
    assert [sorted(b for _, found in resampling.features(text, 3, resampling.Buckets(1000)) for b in found)] == whole


def test_rows_without_id_text_or_company(spark):
    long = "the same words again and again " * 5
    got = resampling.resample(documents(spark, [(None, long), (None, None), (3, long), (3, long), (4, None)]),
                              documents(spark, []), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in got) == [(0, 0, 0), (0, 30, 0), (3, 30, 1), (3, 30, 2), (4, 0, 0)]
    assert resampling.resample(documents(spark, []), documents(spark, [])).count() == 0


@pytest.mark.parametrize("scores, ids", [
    ((-3, 3), (0, 10**6)), ((7, 7), (5, 5)), ((-(2**63), 2**63 - 1), (-(2**63), 2**63 - 1)), ((0, 2**40), (-(2**40), 0))])
def test_ranks(spark, scores, ids, monkeypatch):
    """Few and many different scores, all rows alike, and the whole range of 64-bit numbers, over many blocks."""
    monkeypatch.setattr("gamereach.llm.radix_sort.LEAST_ROWS", 10)
    rng = random.Random(4)
    rows = [(rng.randint(*ids), rng.randint(*scores)) for _ in range(1000)] + [(ids[0], scores[0]), (ids[1], scores[1])]
    got = rank_rows(spark.createDataFrame(rows, "doc_id long, score long").repartition(5), "score", "doc_id").collect()
    assert [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(r.rank for r in got) == list(range(1, len(rows) + 1))
