"""Token counts and files against the tokenizer library; quality on texts of two plain kinds."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamereach.llm import piece_encoder, quality, token_counts, token_files
from gamereach.llm.packed_blocks import pack, unpack

from .rows import documents, texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_counts(spark, ids):
    got = token_counts.count_tokens(documents(spark), TOKENIZER).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == {i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(texts())}


def test_files(spark, ids, scratch):
    token_files.write_token_files(documents(spark), f"{scratch}/files", TOKENIZER)
    start, want = 0, {}
    for i, own in enumerate(ids):
        want[i] = (start, len(own) + 1, zlib.crc32(np.array([*own, 0], "<u4").tobytes()))
        start += len(own) + 1
    got = token_files.read_token_files(spark, f"{scratch}/files").collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want


def test_long_texts_are_cut_without_changing_tokens(ids):
    import pyarrow as pa

    encoder = piece_encoder.PieceEncoder(TOKENIZER)
    column = pa.array(texts())
    whole = encoder.parts
    encoder.parts = lambda column: whole(column, 300)
    assert encoder.count_tokens(column).tolist() == [len(x) for x in ids]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=600))
def test_packing_round_trip(values):
    assert unpack(pack(np.array(values, np.uint32))).tolist() == values


def test_quality_tells_plain_kinds_apart(spark):
    # Made-up texts: sentences, and lines of shouted or repeated words.
    good = ["\n".join(f"The {w} of a {w}er town, and it was {i} then." for w in ("bak", "riv", "lak")) for i in range(60)]
    bad = [f"BUY{i}!! NOW!! " * 9 + "\n" + "again " * 12 for i in range(60)]
    docs = documents(spark, list(enumerate(good + bad + [None, ""])))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.columns == docs.columns
    score = {r.doc_id: r.score for r in scored.collect()}
    assert all((score[i] >= 0.5) == (i < 60) for i in range(0, 120, 3)) and 0 <= score[120] == score[121] <= 1
    assert quality.score_quality(documents(spark, []), quality.fit_quality(docs, labels.where("false"))).count() == 0
