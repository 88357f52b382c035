"""Different texts of two letters in a pattern that hashes of one base can't tell apart; they are made up."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gamereach.llm import line_dedup, near_duplicates, piece_encoder, token_counts

from .rows import documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair():
    """The parity of the ones in each number from 0 to 4095, written with two letters, and the opposite."""
    return ["".join(letters[i.bit_count() % 2] for i in range(4096)) for letters in ("ab", "ba")]


def test_lines_stay(spark, pair):
    got = line_dedup.drop_repeated_lines(documents(spark, list(enumerate(pair)))).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(pair))


def test_tokens(spark, pair):
    library = Tokenizer.from_file(TOKENIZER)
    want = [library.encode(" " + t, add_special_tokens=False).ids for t in pair]
    got = token_counts.count_tokens(documents(spark, [(i, " " + t) for i, t in enumerate(pair)]).coalesce(1), TOKENIZER).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(x) for i, x in enumerate(want)}
    ids = [i for _, own, _ in piece_encoder.PieceEncoder(TOKENIZER).token_ids(pa.array([" " + t for t in pair])) for i in own.tolist()]
    assert ids == want[0] + want[1]


def test_words_are_not_similar(spark, pair):
    got = near_duplicates.link_documents(documents(spark, list(enumerate(pair))), n=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1}
