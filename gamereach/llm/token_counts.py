"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.piece_encoder import encoder
from gamereach.llm.text_bytes import column_bytes


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` of each row's whole text.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Batches are cut by bytes, long texts where no token changes, and
    only lengths leave the Python workers.  A null text is empty; repeated
    rows are counted each; an empty table gives no rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(column_bytes(text)[1])), pa.array(encoder(tokenizer).count_tokens(text))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
