"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a delivery of new
documents is compared with it by a merge join that moves only the delivery's
digests, never the index or a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.session import cut_lineage

INDEX = "digest binary, keep_id long"


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """Open the digest index at ``path`` under a table name, and create it where there is none.

    The number of buckets is part of the files' layout: give the same one each
    time.  It should let one bucket's digests fit in a task.
    """
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({INDEX}) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
    return spark.table(name)


def digest_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text's UTF-8 bytes; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def deduplicate(docs: DataFrame, name: str, buckets: int) -> DataFrame:
    """Judge a delivery against the open index ``name`` and add its new texts to the index.

    Of equal texts within the delivery the row with the largest ``doc_id``
    stays, unless an earlier delivery held the text already: then that one
    stays and none of these.  Returns ``doc_id``, ``keep_id`` (of the row that
    stays), ``group_size`` (rows of the delivery with this text), ``kept`` and
    ``digest``, one row per distinct id and text; rows repeated in full count
    in ``group_size``.  An id of null stays only where no copy has an id.

    Running a delivery again after a stop is safe: its digests are added in
    one commit, and rows whose own id is the indexed one count as kept.
    """
    spark = docs.sparkSession
    rows = cut_lineage(digest_rows(docs).groupBy("digest", "doc_id").agg(F.count("*").alias("n")), "digest-rows")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("largest_id"), F.sum("n").alias("group_size"))
    new = groups.join(spark.table(name).hint("merge"), "digest", "left_anti")
    (new.select("digest", F.col("largest_id").alias("keep_id")).repartition(buckets, "digest")
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(name))
    known = groups.join(spark.table(name).hint("merge"), "digest")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
