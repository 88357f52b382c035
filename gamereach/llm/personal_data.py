"""Find personal data in texts: by fixed forms, and by the words around what those find.

Mail and network addresses, card and phone numbers of a standard form are found
by regular expressions.  They are the seeds: the words next to them become
patterns, and patterns that mostly stand next to one kind say what the other
numbers and addresses beside them are.  Finds make patterns surer and surer
patterns find more, for a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamereach.session import cut_lineage

#: The form of each kind, in the order of results.  Quantifiers never give back what they took, and matches start
#: where a run of their characters starts, so that texts of any length take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
#: What may be an identifier beside a known pattern: addresses (also with the sign spelled out), and seven digits or more.
LOOSE_FORMS = {
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?+(?:@|\(at\)|\[at\])\x20?+[A-Za-z0-9-]++(?:[._][A-Za-z0-9-]++)*+",
    "number": r"[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
#: A number of 0 to 255 in each place.
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
#: Characters on each side of a match that are searched for its neighbouring words.
CONTEXT = 80


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(value(i) > 9, value(i) - 9).otherwise(value(i))) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """Whether a match of a form is an identifier of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(kind == "email", True).when(kind == "ip", match.rlike(IP_PARTS))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def matches(text: Column, kind: str, form: str) -> Column:
    """All matches of a form, each with the length of the text since the last one and the words around it."""

    def described(gaps: Column, match: Column, i: Column) -> Column:
        gap = F.get(gaps, i)
        before = F.regexp_extract(F.lower(F.right(gap, F.lit(CONTEXT))), r"(?:(\p{L}+)[^\p{L}]+)?(\p{L}+)[^\p{L}]*$", 0)
        after = F.regexp_extract(F.lower(F.left(F.get(gaps, i + 1), F.lit(CONTEXT))), r"\p{L}+", 0)
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(gap).alias("gap"), match.alias("match"),
                        F.regexp_extract_all(before, F.lit(r"\p{L}+"), F.lit(0)).alias("before"), after.alias("after"))

    worth = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(r"@|[(\[]at[)\]]") if kind == "address" else text.rlike("[0-9]")
    # The outer function names both arrays, so that they are made once and not again for each match.
    both = F.struct(F.split(text, form, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("matches"))
    return F.when(worth, F.flatten(F.transform(F.array(both), lambda b: F.transform(b["matches"], lambda m, i: described(b["gaps"], m, i)))))


def occurrences(docs: DataFrame) -> DataFrame:
    """Everything that fits a form, with its place; documents without a match have one row without a kind.

    ``row`` numbers the rows of ``docs``.  ``known`` marks valid matches of the
    fixed forms, ``open`` the loose ones that touch none of those.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    forms = [matches(F.col("text"), kind, form) for kind, form in (FORMS | LOOSE_FORMS).items()]
    found = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text")).select("row", "doc_id", F.explode_outer(F.flatten(F.filter(F.array(*forms), lambda x: x.isNotNull()))).alias(
            "m")).select("row", "doc_id", "m.*"), "identifier-matches")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    placed = found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far)).withColumn(
        "start", F.col("end") - F.length("match")).withColumn("known", F.coalesce(is_valid(F.col("kind"), F.col("match")), F.lit(False)))
    # Both are running values: Spark works out a frame that starts at each row anew for every row.
    earlier = F.max(F.when(F.col("known"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    later = F.min(F.when(F.col("known"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return cut_lineage(placed.withColumn("open", F.coalesce(F.col("kind").isin(*LOOSE_FORMS) & free, F.lit(False))), "identifiers")


def value_name(match: Column) -> Column:
    """What an identifier is known by, however it is punctuated."""
    return F.regexp_replace(F.lower(match), "[^0-9a-z@]", "")


def pattern_links(found: DataFrame) -> DataFrame:
    """Which identifiers stand in which patterns: ``pattern``, ``value`` and ``kind`` (null if unknown), each once.

    A pattern is the two words before an identifier, or one word on each side,
    and whether an address or a number stands there.
    """
    shape = F.when(F.col("kind").isin("email", "address"), "address").otherwise("number")
    last, around = F.element_at("before", -1), F.size("before") > 0
    patterns = F.array(F.when(F.size("before") > 1, F.concat_ws(" ", shape, F.get("before", F.lit(0)), last, F.lit("_"))),
                       F.when(around & (F.col("after") != ""), F.concat_ws(" ", shape, last, F.lit("_"), "after")))
    return found.where("known or open").select(
        F.explode(patterns).alias("pattern"), value_name(F.col("match")).alias("value"), F.when(F.col("known"), F.col("kind")).alias("kind")).where(
        "pattern is not null").distinct()


def believed_values(links: DataFrame, confidence: float, rounds: int) -> DataFrame:
    """Judge unknown identifiers by the patterns they stand in: ``value``, ``kind`` and ``score``.

    A pattern's confidence in a kind is the share of its identifiers that are
    of this kind, counted with one more of another.  An unknown one scores the
    chance that not all confident patterns around it are wrong.
    """
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if(F.col("kind").isNull()).alias("unknown"))
    links = cut_lineage(links.join(sizes.where("unknown > 0 and n / (n + 1) >= " + str(confidence)), "pattern").select(
        "pattern", "value", "kind", "n"), "pattern-links")
    seeds = links.where("kind is not null").select("pattern", "n", "kind", F.lit(1.0).alias("score"))
    unknown = links.where("kind is null").select("pattern", "n", "value")
    scores = None
    for _ in range(rounds):
        belief = seeds if scores is None else seeds.unionByName(unknown.join(scores, "value").select("pattern", "n", "kind", "score"))
        sure = belief.groupBy("pattern", "kind").agg((F.sum("score") / (F.first("n") + 1)).alias("trust")).where(F.col("trust") >= confidence)
        scores = cut_lineage(unknown.join(sure, "pattern").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")), "identifier-scores")
    return scores.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", "best.score")


def find_personal_data(docs: DataFrame, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """Find identifiers of four kinds: ``email``, ``ip``, ``card`` and ``phone``.

    Returns one row for each row of ``docs``: ``doc_id``, ``base`` and
    ``found``, sorted arrays of ``kind`` (its place in ``KINDS``), ``start``
    and ``end`` in characters.  ``base`` has those of a fixed form, ``found``
    those that only patterns with at least ``confidence`` gave away; they never
    overlap the others.  An identifier given away in one document is found in
    all.  Null and empty texts have none.
    """
    found = occurrences(docs)
    values = believed_values(pattern_links(found), confidence, rounds).withColumnRenamed("kind", "told")
    new = found.where("open").select("row", "start", "end", value_name(F.col("match")).alias("value")).join(values, "value").select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.col("told").alias("kind"), "start", "end", F.lit(False).alias("known"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(number.alias("kind"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    told = F.lit(False).alias("told")
    spans = found.select("row", "doc_id", "kind", "start", "end", "known", told).unionByName(new.withColumn("told", F.lit(True)))
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("known"), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("told"), span))).alias("found")).drop("row")
