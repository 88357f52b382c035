"""Score the quality of documents by their lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.line_chain import LineChain
from gamereach.llm.text_bytes import column_bytes, mix, row_slices, word_hashes

#: Labelled documents of each kind that the model is fitted on, at most.
SAMPLE = 1500
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"()-", b"!*#%&$@^~=<>|{}[]\\/_+", b" "]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, each row's first line (and the number of lines), and the size of each line.

    A line is described by its length, its shares of kinds of characters, the
    length of its words and how often they repeat, and by the same values of the
    lines before and after it.  An empty row has one empty line.
    """
    data = np.insert(data, offsets[1:], 10)
    offsets = offsets + np.arange(len(offsets))
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = (ends - starts).astype(float)
    columns = [np.log1p(size)]
    for kind in KINDS:
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        columns.append(np.add.reduceat(table[data], starts) / (size + 1))
    words, first = word_hashes(data, np.append(starts, len(data)))
    count = np.diff(first)
    line = np.repeat(np.arange(len(starts)), count)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    distinct = np.unique(mix(words + line.astype(np.uint64)), return_index=True)[1]
    columns.append(size / (count + 1))
    columns.append(np.bincount(line[again], minlength=len(starts)) / (count + 1))
    columns.append(np.bincount(line[distinct], minlength=len(starts)) / (count + 1))
    own = np.column_stack(columns)
    at = np.searchsorted(starts, offsets)
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    before[at[:-1]], after[at[1:] - 1] = own[at[:-1]], own[at[1:] - 1]
    return np.column_stack([own, before, after]), at, size + 1


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> LineChain:
    """Fit the model on at most ``sample`` labelled documents of each kind, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and the label, 1 for good.  Only the text is used
    of ``docs``, and only line features reach the driver.  Without documents
    of both kinds every text scores one half.
    """
    drawn = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label")).distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = some if drawn is None else drawn.unionByName(some)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                x, first, size = line_features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                rows = [(x[a:b].tobytes(), size[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("label").slice(low, high - low),
                     *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], ["doc_id", "label", "x", "size"])

    # At most 2 * sample ids, so the broadcast is bounded.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        described, "doc_id long, label int, x binary, size binary").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.x)))
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    model = LineChain(width)
    if len({r.label for r in rows}) < 2:
        return model
    sizes = [np.frombuffer(r.size) for r in rows]
    x = np.concatenate([np.frombuffer(r.x).reshape(-1, width) for r in rows])
    return model.fit(x, np.concatenate([[0], np.cumsum([len(s) for s in sizes])]), np.concatenate(sizes), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: LineChain) -> DataFrame:
    """Add ``score`` to the rows: the share of a text, by length, in lines that the model takes for good.

    A null text is scored as an empty one.  All columns stay as they are; an
    older ``score`` is replaced.
    """
    columns = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            out = [model.score(*line_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in row_slices(offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(out) if out else np.zeros(0))], [*columns, "score"])

    rows = docs.select(*columns)
    return rows.mapInArrow(scored, rows.withColumn("score", F.lit(0.0)).schema)
