"""Turn a folder of documents into training data: clean, without repeats and test passages, mixed and tokenized.

Each stage takes (spark, documents, folder of tables) and returns the documents
that it keeps, with all their columns; the last one returns where each document
lies in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.llm import decontamination, mixing, near_duplicates, quality, token_files
from gamereach.llm.queries import held_out
from gamereach.session import cut_lineage, sized_broadcast, work_path


#: The columns that stages work on.
OWN_COLUMNS = ["doc_id", "text", "source"]


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage works on in one, so that none of them can clash with a stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN_COLUMNS]
    return docs.select(*OWN_COLUMNS, F.struct(F.lit(True), *others).alias("other_columns"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo :func:`packed`: exactly the given columns, in their order."""
    return docs.select(*(c if c in OWN_COLUMNS else F.col("other_columns").getField(c).alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents of which at least three tenths are good lines.

    A null text is judged as an empty one; repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return unpacked(quality.score_quality(packed(docs), quality.fit_quality(docs, labels)).where("score >= 0.3"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share four fifths of their five-word shingles.

    Different texts under one id are documents of their own.  Of rows that share
    an id and a text one stays; all rows without an id stay.
    """
    columns, docs = docs.columns, packed(docs)
    text_key = F.xxhash64("text")
    shared = cut_lineage(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared_id")).agg(
        F.min(text_key).alias("low"), F.max(text_key).alias("high")).where("low < high").select("shared_id"), "shared-ids")
    keyed = docs.where("doc_id is not null").join(
        sized_broadcast(shared, 1_000_000), F.col("doc_id") == F.col("shared_id"), "left").withColumn(
        "row_key", F.when(F.col("shared_id").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text")))
    links = near_duplicates.link_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), n=5, percent=80).select(
        F.col("doc_id").alias("linked_key"), "component_id")
    kept = keyed.select("doc_id", "row_key").join(links.distinct().hint("shuffle_hash"), F.col("row_key") == F.col("linked_key")).groupBy(
        "component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select(F.col("first.row_key").alias("kept_key"))
    first = keyed.join(kept.hint("shuffle_hash"), F.col("row_key") == F.col("kept_key")).dropDuplicates(["row_key"]).select(*docs.columns)
    return unpacked(first.unionByName(docs.where("doc_id is null")), columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Documents without text and repeated rows stay as they are.
    """
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = cut_lineage(found.where("n_hit > 0").select("text_key").distinct(), "contaminated")
    return unpacked(packed(docs).join(
        sized_broadcast(hit, 1_000_000), F.xxhash64("doc_id", "text") == F.col("text_key"), "left_anti"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2 and 1 in turn.

    Documents without words are left out.
    """
    return unpacked(mixing.take_mix(packed(docs), mixing.mix_sources(docs)), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as packed token files, and return where each of them lies.

    A document without text has its end sign alone; each repeated row is written.
    """
    path = work_path(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the folder's documents through all stages; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
