"""Find benchmark passages in documents.

An item's windows are its runs of consecutive words.  Each window is looked up
by its rarest shingle only: a document that holds the whole window holds that
one too, and the rarer it is, the fewer places have to be compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamereach.session import cut_lineage, sized_broadcast

#: ASCII characters that are neither letters nor digits; all others form words.
WORD_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows that are sent to every executor, about 200 bytes each; more are joined by shuffling.
BROADCAST_WINDOWS = 500_000


def words(text: str = "text") -> Column:
    """The words of a text in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), "")


def shingle(words: Column, place: Column, length: int) -> Column:
    """A hash of the ``length`` words from ``place`` (from 0) on, in any case."""
    return F.xxhash64(*(F.lower(F.get(words, place + i)) for i in range(length)))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """All windows of the items: ``item_id``, ``length`` and the words in ``passage``."""
    items = benchmark.select(F.col("item_id").cast("string"), words().alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    return items.select("item_id", length.alias("length"), "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at")).select(
        "item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("passage"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle_words: int = 3) -> DataFrame:
    """Say for each document which of its words lie in a passage of the benchmark.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  Returns, for each row of ``docs``, ``doc_id``, ``text_key`` (hash of
    id and text), ``n_words``, ``n_hit`` (words inside any passage) and
    ``items`` (ids of the items with a passage in the document, as sorted
    strings).  Texts and items of null or without words match nothing; items
    that share an id count as one, those with a null id only in ``n_hit``.
    """
    windows = cut_lineage(item_windows(benchmark, window), "benchmark-windows")
    shortest = windows.agg(F.min("length")).first()[0] or shingle_words
    length = min(shingle_words, shortest)
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("text_key"), words().alias("words"))
    spread = own.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word")).select(
        "doc_id", "text_key", "words", "place", shingle(F.col("words"), F.col("place"), length).alias("shingle"))

    # How often documents hold each shingle of the benchmark, and with it each window's rarest.
    parts = windows.select("item_id", "length", "passage", F.explode(
        F.sequence(F.lit(0), F.col("length") - length)).alias("offset")).withColumn(
        "shingle", shingle(F.col("passage"), F.col("offset"), length))
    wanted = parts.select("shingle").distinct()
    seen = spread.select("shingle").join(sized_broadcast(wanted, 10 * BROADCAST_WINDOWS), "shingle").groupBy("shingle").count()
    first = F.min(F.struct("count", "shingle", "offset"))
    text = lower_ascii(F.concat_ws(" ", "passage"))
    rarest = parts.withColumn("passage", text).join(seen, "shingle").groupBy("item_id", "length", "passage").agg(
        first.alias("first"), F.count_distinct("offset").alias("found"))
    # A window with a shingle that no document holds can't occur.
    keys = cut_lineage(rarest.where(F.col("found") == F.col("length") - length + 1).select(
        "item_id", "length", "passage", "first.shingle", "first.offset"), "benchmark-keys")

    start = F.col("place") - F.col("offset")
    around = F.slice("words", F.greatest(F.col("place") - window + 2, F.lit(1)), 2 * window)
    before = F.least(F.col("place"), F.lit(window - 1))
    placed = spread.select("doc_id", "text_key", "place", "shingle", F.size("words").alias("n_words"),
                           around.alias("around"), before.alias("before"))
    found = placed.join(sized_broadcast(keys, BROADCAST_WINDOWS), "shingle").where(
        (start >= 0) & (start + F.col("length") <= F.col("n_words"))).where(lower_ascii(F.concat_ws(
            " ", F.slice("around", F.col("before") - F.col("offset") + 1, F.col("length")))) == F.col("passage"))
    spans = found.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("n")), lambda s: s["n"])
    hits = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), covered.cast("long").alias("hit"), "items")
    return own.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words")).join(
        hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
