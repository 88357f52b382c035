"""Draw documents that resemble a target corpus by importance resampling.

Words (or runs of words) are hashed into buckets.  A bucket's gain says how
much commoner it is in the target than in the corpus; the gains of a document's
features add up to its weight.  Random Gumbel noise on top makes the highest
scores a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamereach.llm.radix_sort import rank_rows
from gamereach.llm.text_bytes import column_bytes
from gamereach.session import cut_lineage

#: Lower-cases A-Z and turns all other ASCII characters that are neither letters nor digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text that are taken apart at once.
SLICE = 1 << 20
#: Features whose buckets a task remembers.
REMEMBERED = 500_000


class Buckets(dict):
    """The bucket of each feature, remembered for the common ones."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.count
        return bucket


def features(text: bytes, longest: int, buckets: Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Words, and the buckets of all runs of up to ``longest`` words, for one slice of a text after the other."""
    text, at, last = text.translate(PLAIN), 0, []
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = end if end >= 0 else len(text)
        own, at = text[at:end].split(), end
        found = [np.fromiter(map(buckets.__getitem__, own), np.int64, len(own))]
        words = last + own
        for n in range(2, longest + 1):
            # Runs that end in this slice; the words before it come from the last one.
            ends = range(max(n, len(last) + 1), len(words) + 1)
            found.append(np.fromiter((buckets[b" ".join(words[e - n : e])] for e in ends), np.int64, len(ends)))
        last = words[len(words) - longest + 1 :] if longest > 1 else []
        yield len(own), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; as many numbers as there are buckets reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                for _, found in features(data[a:b].tobytes(), longest, known):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, rounded down."""
    buckets = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def noise(seed: int, doc_id: str = "doc_id") -> Column:
    """A thousand times a standard Gumbel number that depends on the seed and the id only, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the texts of ``target``.

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    with A-Z in lower case.  Only documents with ``least_words`` words can be
    drawn.  Returns one row for each row of ``docs``: ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 on by score,
    equal scores by the smaller id; null if not drawn).  A null text has no
    words.  A row without an id has no noise: its ``score`` and ``rank`` are
    null and it takes no part in the draw.  Rows that repeat an id are drawn
    each on its own.  An empty target makes rare features count most.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(buckets)
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            out = np.zeros((3, len(offsets) - 1), np.int64)
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                for words, found in features(data[a:b].tobytes(), longest, known):
                    out[:, row] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out)], ["doc_id", "n_words", "n_features", "weight"])

    weights = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")
    columns = ["doc_id", "n_features", "weight", "score"]
    scored = cut_lineage(weights.withColumn("score", F.col("weight") + noise(seed)), "resampling-scores")
    open_to_draw = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    able = scored.where(open_to_draw)
    drawn = able.count() * percent // 100
    ranked = rank_rows(able.select(*columns), "score", "doc_id")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~open_to_draw).select(*columns, F.lit(None).cast("long").alias("rank")))
