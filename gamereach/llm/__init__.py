"""Preparation of text corpora for language-model training.

Operators take and return DataFrames of documents (``doc_id``, ``text`` and any
other columns): exact, line, chunk, substring and near-duplicate removal,
benchmark decontamination, quality scoring, token counts, token files, mixing
of sources, draws that resemble a target and the search for personal data.
Conversations are arranged in a tree of shared beginnings.  ``gamereach.llm.queries`` applies each to a folder of tables.
"""
