"""Mix sources to target weights by repeating or leaving out whole documents.

Every document of a source gets the same expected number of copies.  Its
whole part is certain; the fractions are rounded by the pivotal method: two
documents trade words until one of them has a whole number of copies, and the
other goes on to meet the next.  Trades keep the words of a source unchanged,
so what the mix takes misses a target by half a document at most.  Documents
meet in small blocks, and what each block leaves meets in blocks of the next
level, so no task ever sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamereach.session import cut_lineage, sized_broadcast

WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Documents that meet in one block.
BLOCK = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``docs``, ``source_size`` and ``target``.

    Sources in code-point order (null last) take ``weights`` in turn.  They
    divide ``share`` of all words by weight, but none takes over ``most`` times
    its own; what is left over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
    # Sources reach their limits in order of limit / weight; each is judged by the level that those before it leave.
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    judged = sources.withColumn("limit", limit).withColumn("level", level).withColumn(
        "limited", F.col("limit") / F.col("weight") <= F.col("level"))
    shared = F.max(F.when(~F.col("limited"), F.col("level"))).over(everything)
    return judged.select("source", "docs", "source_size", F.when(
        F.col("limited"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * shared)).alias("target"))


def draw(*values: Column | int) -> Column:
    """A repeatable number from 0 up to 1 that depends on the values."""
    bits = F.xxhash64(*(F.lit(v) if isinstance(v, int) else v for v in values))
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def meet(state: Column, other: Column, seed: int) -> Column:
    """Let the open document of a block trade words with the next; one gets settled."""
    p, q = state["p"], other["p"]
    a, b = state["item"]["size"], other["item"]["size"]
    gain, loss = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
    gains = draw(state["item"]["key"], other["item"]["key"], seed) * (gain + loss) < loss
    first_settled = F.when(gains, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
    left = F.when(gains, F.when(first_settled, q - gain / b).otherwise(p + gain / a)).otherwise(
        F.when(first_settled, q + loss / b).otherwise(p - loss / a))
    settled = F.struct(F.when(first_settled, state["item"]).otherwise(other["item"]).alias("item"),
                       F.when(gains == first_settled, 1).otherwise(0).alias("extra"))
    return F.struct(F.when(first_settled, other["item"]).otherwise(state["item"]).alias("item"),
                    F.least(F.greatest(left, F.lit(0.0)), F.lit(1.0)).alias("p"),
                    F.concat(state["settled"], F.array(settled)).alias("settled"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.0, most: float = 3.0,
                seed: int = 42) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns ``doc_id``, ``text_key`` (hash of id and text, to join by), ``size``
    (words between ASCII white space; null: 0), ``source_size``, ``target`` and
    ``copies``, one row per row of ``docs``.  A document without words gets no
    copy; ``copies`` never exceeds ``most`` rounded up.  Reruns agree, in any
    order of rows.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_size(F.array_remove(F.split(text, WORD_GAPS), ""))
    sizes = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("doc_id", "text").alias("text_key"),
        words.cast("long").alias("size")), "mix-sizes")
    targets = cut_lineage(source_targets(sizes, weights, share, most), "mix-targets")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sizes.alias("d").join(sized_broadcast(targets, 100_000).alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "text_key", "size", "source_size", "target", "d.source", "docs", F.floor(factor).alias("whole"),
        (factor - F.floor(factor)).alias("p"))
    columns = ["doc_id", "text_key", "size", "source_size", "target"]
    is_open = (F.col("size") > 0) & (F.col("p") > 0)
    parts = [known.where(~is_open).select(*columns, F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("copies"))]
    # Parts of an item that every level carries along, so that no level has to be joined with another.
    item = F.struct("size", F.xxhash64("text_key", F.lit(seed)).alias("key"), "doc_id", "text_key", "source_size", "target", "whole")
    level = known.where(is_open).select("source", "docs", item.alias("item"), "p")
    most_docs, depth = targets.agg(F.max("docs")).first()[0] or 0, 0
    while most_docs:
        blocks = F.ceil(F.col("docs") / BLOCK)
        block = F.pmod(F.xxhash64("item.key", F.lit(depth)), blocks).alias("block")
        met = F.sort_array(F.collect_list(F.struct("item", "p")), asc=False)
        start = F.struct(F.col("met")[0]["item"].alias("item"), F.col("met")[0]["p"].alias("p"),
                         F.expr("slice(transform(met, x -> struct(x.item as item, 1 as extra)), 1, 0)").alias("settled"))
        ended = F.aggregate(F.slice("met", 2, F.greatest(F.array_size("met"), F.lit(1))), start, lambda s, x: meet(s, x, seed))
        level = cut_lineage(level.groupBy("source", blocks.alias("docs"), block).agg(met.alias("met")).select(
            "source", "docs", ended.alias("end")), "mix-level")
        parts.append(level.select(F.explode("end.settled").alias("s")).select(
            *(F.col(f"s.item.{c}") for c in columns), (F.col("s.item.whole") + F.col("s.extra")).alias("copies")))
        level = level.select("source", "docs", "end.item", "end.p")
        most_docs, depth = (-(-most_docs // BLOCK) if most_docs > BLOCK else 0), depth + 1
    # The last open document of a source goes where it leaves the source nearest to its target.
    parts.append(level.select(*(F.col(f"item.{c}") for c in columns), (F.col("item.whole") + F.when(
        F.col("p") >= 0.5, 1).otherwise(0)).alias("copies")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def take_mix(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``decisions`` say, with its own columns.

    Rows repeated in full each come as often as the luckiest of them.
    """
    copies = decisions.where("copies > 0").groupBy("text_key").agg(F.max("copies").cast("int").alias("_copies"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return keyed.join(copies.hint("shuffle_hash"), F.col("_key") == F.col("text_key")).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
