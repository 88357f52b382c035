"""Columns that the ready-made corpus jobs derive, on a small folder of made-up documents."""

import hashlib

from gamereach.llm import queries

from .rows import documents


def test_personal_data_columns(spark, scratch):
    text = "é 1.2.3.4 a@b.c 5.6.7.8"
    documents(spark, [(1, text), (2, None)]).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, scratch).collect()}
    spans = "email:10:15,ip:2:9,ip:16:23"
    assert tuple(got[1])[1:] == (1, 2, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(got[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
