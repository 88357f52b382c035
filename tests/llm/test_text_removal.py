"""Removal of repeated texts, lines, chunks and passages, against plain versions of the same rules."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from gamereach.llm import chunk_dedup, exact_dedup, line_dedup, substring_dedup
from gamereach.llm.line_index import LineIndex, merged
from gamereach.llm.shared_keys import to_documents

from .rows import documents, texts

SPACE = " \t\n\r\x0b\x0c"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_lines_stay_in_their_first_document(spark):
    rows, first = list(enumerate(texts())), {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(lower(line.strip(SPACE)), i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(SPACE))) < 10 or first[k] == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept), digest("\n".join(kept).encode()))
    got = line_dedup.drop_repeated_lines(documents(spark)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text, r.kept_sha256) for r in got} == want
    assert sum(w[1] for w in want.values()) > 20


def test_stored_line_index_knows_all_holders():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 3000, np.uint64)[rng.integers(0, 3000, 20000)]
    docs = rng.integers(-50, 5000, 20000)
    holders, first = Counter(keys.tolist()), {}
    for key, doc in zip(keys.tolist(), docs.tolist(), strict=True):
        first[key] = min(doc, first.get(key, doc))
    halves = [merged(keys[part], np.ones(10000, np.uint32), docs[part]) for part in (slice(10000), slice(10000, None))]
    index = LineIndex(LineIndex.of(*merged(*map(np.concatenate, zip(*halves, strict=True)))).record())
    assert sorted(index.places(np.array(list(first), np.uint64), len(first))) == list(range(len(first)))
    want = [holders[key] > 1 and first[key] < doc for key, doc in zip(keys.tolist(), docs.tolist(), strict=True)]
    assert index.held_earlier(docs, keys).tolist() == want and any(want)


def test_ids_with_a_common_factor_are_spread():
    doc = np.arange(-4000, 4000, 8)
    rows = [b.num_rows for b in to_documents(doc, np.zeros((len(doc), 8), np.uint8), 8)]
    assert rows == [8]


def test_passages_of_earlier_documents_go(spark):
    rows, first, want = list(enumerate(texts())), {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = {b for at in range(len(data) - 49) if first[data[at : at + 50]] < i for b in range(at, at + 50)}
        spans = sum(b - 1 not in gone for b in gone)
        want[i] = (len(data), len(gone), spans, digest(bytes(c for b, c in enumerate(data) if b not in gone)))
    got = substring_dedup.drop_repeated_passages(documents(spark)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_blocks_with_nearly_equal_hashes_stay(spark):
    """Texts made up so that the hashes of each pair agree in their last 48 bits."""
    a, b = "....o.......v.......l.......h.......w.......d.....", "....u.......m.......b.......4.......t.......o....."
    c, d = "....6.......3.......g.......s.......d.......b.....", "....g.......5.......y.......g.......a.......j....."
    rows = [(1, a), (2, b), (3, c), (4, c), (4, d)]
    got = substring_dedup.drop_repeated_passages(documents(spark, rows).coalesce(1)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, a), (2, b), (3, c), (4, ""), (4, d)]


def test_common_gram_over_many_buckets(spark):
    """Blocks around one phrase that every document has, dealt over more buckets than one."""
    phrase = "the very same phrase stands in each of them, word for word"
    rows = [(i, f"{i * 7919 % 1000:04d} {i:05d} {phrase} {i * 31 % 997:04d} {i:05d}") for i in range(400)]
    got = substring_dedup.drop_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: r.n_removed >= len(phrase) for r in got} == {i: i > 0 for i, _ in rows}


def test_chunks_find_shifted_passages(spark):
    long = " ".join(f"word{i * i % 977}" for i in range(120))
    other = " ".join(f"term{i * i % 883}" for i in range(120))
    got = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(
        documents(spark, [(1, long), (2, "An insertion. " + long + " An end."), (3, other), (4, None), (5, "")])).collect()}
    assert got[1].text == long and got[3].text == other and got[4].text == "" and got[5].n_bytes == 0
    assert got[2].n_removed > 0.6 * len(long) and "An insertion." in got[2].text


def test_chunks_find_short_and_repetitive_passages(spark):
    """Invented passages between texts of their own: all but their ends go, and nothing else."""
    rng = random.Random(5)

    def words(count):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(count))

    passages = [words(51) for _ in range(200)] + [words(n) * (300 // n) for n in (1, 2, 3, 5)] + ["x" * 200]
    rows = [(copy * 1000 + i, f"{words(20)} {p} {words(20)}") for copy in (0, 1) for i, p in enumerate(passages)]
    got = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(documents(spark, rows)).collect()}
    assert all(got[i].n_removed == 0 for i in range(len(passages)))
    for i, passage in enumerate(passages):
        assert len(passage) - 71 <= got[1000 + i].n_removed <= len(passage) + 2


def test_chunks_in_another_order_stay(spark):
    """Short pieces that an earlier document holds, but never next to each other."""
    pieces = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(200)]
    mixed = random.Random(3).sample(pieces, len(pieces))
    got = chunk_dedup.drop_repeated_chunks(documents(spark, [(1, "".join(pieces)), (2, "".join(mixed))])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0}


def test_index_keeps_the_largest_of_equal_texts(spark, scratch):
    exact_dedup.open_index(spark, "text_index", f"{scratch}/index", 4)
    rows, groups = list(enumerate(texts())), defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    got = exact_dedup.deduplicate(documents(spark), "text_index", 4).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        i: (max(groups[t or ""]), len(groups[t or ""]), max(groups[t or ""]) == i) for i, t in rows}
    again = exact_dedup.deduplicate(documents(spark, [(1000, rows[-1][1]), (1001, "A new text."), (1002, "A new text.")]), "text_index", 4)
    assert {r.doc_id: r.kept for r in again.collect()} == {1000: False, 1001: False, 1002: True}
    assert spark.table("text_index").count() == len(groups) + 1


def test_empty_tables_and_null_ids(spark, scratch):
    exact_dedup.open_index(spark, "empty_index", f"{scratch}/empty", 2)
    jobs = [line_dedup.drop_repeated_lines, chunk_dedup.drop_repeated_chunks, substring_dedup.drop_repeated_passages]
    for job in jobs:
        assert job(documents(spark, [])).count() == 0
        assert Counter(r.doc_id for r in job(documents(spark, [(None, "x" * 99), (None, "x" * 99), (3, "x" * 99)])).collect()) == {None: 2, 3: 1}
    assert exact_dedup.deduplicate(documents(spark, []), "empty_index", 2).count() == 0
