"""Ready-to-run corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.llm import chunk_dedup, decontamination, exact_dedup, line_dedup, mixing, near_duplicates, personal_data, quality, resampling
from gamereach.llm import substring_dedup
from gamereach.llm import token_counts as counts
from gamereach.llm import token_files as files
from gamereach.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files, each ended by id 0, and read them back."""
    path = work_path(spark, "token-files")
    files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer())
    return files.read_token_files(spark, path)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical documents through a new digest index; the largest id of a group stays."""
    name, buckets = f"digests_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    exact_dedup.open_index(spark, name, work_path(spark, "digests"), buckets)
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), name, buckets).withColumn(
        "text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of all documents and mark those over 512 tokens."""
    return counts.count_tokens(_table(spark, folder, "documents"), _tokenizer()).withColumn("over_limit", F.col("n_tokens") > 512)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by the weights 5, 2, 1 in turn to as many words as there are, with at most 3 copies of each."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop from all documents the lines of ten and more characters that an earlier one holds."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Drop from all documents the passages that an earlier one holds, found by content-defined chunks."""
    return chunk_dedup.drop_repeated_chunks(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents every 50-byte string that an earlier one holds."""
    return substring_dedup.drop_repeated_passages(_table(spark, folder, "documents")).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles overlap by nine tenths."""
    return near_duplicates.link_documents(_table(spark, folder, "documents"), n=3, percent=90)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model learns from: a fifth, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted on the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all documents by their likeness to the benchmark, word by word."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find mail and network addresses, card and phone numbers in all documents, by form and by context.

    Counts and ``base_sha256`` are of identifiers of a fixed form; ``spans`` has all.
    """
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(F.sort_array(F.concat("base", "found"))).alias("spans"))
