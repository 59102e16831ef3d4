"""Mixing sources to target weights, cut at each source's exact budget.

Every document gets a random-looking key from a hash. Within each source the documents are
ranged and sorted by it, running sums of their sizes are formed, and the source is cut where its
budget ends. A budget above the source's size first takes all of it, as often as it fits.

The running sums are distributed: the key's leading bits deal a source into ranges, the ranges'
totals give each its start, and only then are documents summed within their range. So a source
with most of all rows is spread over many tasks.

Defined cases: a null text has size 0; a null source is a source of its own, last in order;
documents of size 0 take nothing; rows that are alike in id, source and size are
interchangeable, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.staging import staged

WORD = "[^\\x20\\x09-\\x0D]+"
SPACES = "[\\x20\\x09-\\x0D]+"
RANGE_BITS = 12


def targets(sizes: Sequence[int], weights: Sequence[int], most_epochs: int = 3) -> list[Fraction]:
    """Shares the sum of all sizes by weight, none above ``most_epochs`` times its own size.

    What a capped source can't take is shared among the others by their weights.
    """
    out = [Fraction(0)] * len(sizes)
    left, rest = Fraction(sum(sizes)), list(range(len(sizes)))
    while rest:
        each = left / sum(weights[i] for i in rest)
        over = [i for i in rest if weights[i] * each > most_epochs * sizes[i]]
        for i in over or rest:
            out[i] = Fraction(most_epochs * sizes[i]) if over else weights[i] * each
            left -= out[i]
        rest = [i for i in rest if i not in over] if over else []
    return out


def _in_turn(sizes: DataFrame, weights: int) -> DataFrame:
    """Sources with ``_turn``, the index of their weight: their place in code-point order, modulo the weights."""
    order = [F.col("_source").isNull(), F.col("_source")]
    dealt = staged(sizes.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "mixing-sources")
    before, at = [F.lit(-1), F.lit(0)], 0
    for part, n in sorted(map(tuple, dealt.groupBy("_part").count().collect())):  # one for each range
        before += [F.lit(part), F.lit(at % weights)]
        at += n
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1 + F.create_map(*before)[F.col("_part")]
    return dealt.withColumn("_turn", (place % weights).cast("int")).drop("_part")


def _planned(sources: DataFrame, weights: Sequence[int], most_epochs: int) -> DataFrame:
    """Sources with their ``targets``, as whole copies (``epochs``) and words of one more (``rest``).

    A round sums the sources that are capped at the share so far; the others then share what is
    left, which can cap more of them. The sums of each weight are all that leaves the table.
    """
    size = F.col("source_size")
    of_turn = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])[F.col("_turn")]
    limits, shares = None, [Fraction(0)] * len(weights)
    new = [0] * len(weights)  # sources of a smaller size are capped
    while new != limits:
        limits = new
        capped = size < of_turn(limits, "long")
        sums = sources.groupBy("_turn").agg(F.sum(size), F.sum(F.when(capped, size).otherwise(0)), F.sum(F.when(capped, 0).otherwise(1))).collect()
        open_weight = sum(weights[turn] * n for turn, _, _, n in sums)
        if not open_weight:
            break
        each = Fraction(sum(r[1] for r in sums) - most_epochs * sum(r[2] for r in sums), open_weight)
        shares = [w * each for w in weights]
        new = [ceil(t / most_epochs) for t in shares]
    share = of_turn([int(t) for t in shares], "long")
    return sources.select(
        "_source", "source_size",
        F.when(capped, (most_epochs * size).cast("double")).otherwise(of_turn(map(float, shares), "double")).alias("target"),
        F.when(size == 0, 0).when(capped, most_epochs).otherwise(F.call_function("div", share, size)).cast("long").alias("epochs"),
        F.when((size == 0) | capped, 0).otherwise(share % size).cast("long").alias("rest"),
    )


def mix_sources(docs: DataFrame, keep: list[str], weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The kept columns of every document with its share in the mix.

    Sources in code-point order (null last) weigh ``weights``, repeating. New columns: ``size``
    (words), ``source_size``, ``target`` (its source's), ``copies`` (times the whole document is
    taken), ``cut_words`` (words of one more, partial copy at the cut) and ``taken`` (words in all).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    own = docs.select(*keep, F.col("doc_id").alias("_id"), F.col("source").alias("_source"), size.alias("size"))
    keyed = own.withColumn("_key", F.xxhash64(F.lit(7), "_id", "_source", "size"))
    sized = staged(keyed.withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS)), "mixing")
    ranges = sized.groupBy("_source", "_range").agg(F.sum("size").alias("n"))
    planned = _planned(_in_turn(ranges.groupBy("_source").agg(F.sum("n").alias("source_size")), len(weights)), weights, most_epochs)

    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_source", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    starts = starts.join(planned.withColumnRenamed("_source", "_planned"), F.col("_source").eqNullSafe(F.col("_planned"))).drop("_planned")
    starts = starts.withColumnsRenamed({"_source": "_from", "_range": "_part"})
    within = Window.partitionBy("_source", "_range").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    summed = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    own = summed.join(starts, F.col("_source").eqNullSafe(F.col("_from")) & (F.col("_range") == F.col("_part")), "left")
    room = F.least(F.greatest(F.col("rest") - F.col("_before") - F.col("_within"), F.lit(0)), F.col("size"))
    whole = (room == F.col("size")) & (room > 0)
    return (own.withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + whole.cast("long")).otherwise(0))
            .withColumn("cut_words", F.when(whole, 0).otherwise(room))
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("cut_words"))
            .select(*keep, "size", "source_size", "target", "copies", "cut_words", "taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    behind = F.element_at(F.split(F.regexp_replace(text, "^" + SPACES, ""), SPACES, (n + 1).cast("int")), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(behind)))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, and the one at a cut up to its last taken word."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_document")
    whole = docs.select("doc_id", "source", "text", row)
    own = mix_sources(whole, ["_document"], weights, most_epochs)
    parts = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("copies").cast("int")), F.when(F.col("cut_words") > 0, F.array("cut_words")).otherwise(F.array().cast("array<long>")))
    taken = own.select("_document", F.explode(parts).alias("_part"))
    text = F.when(F.col("_part") < 0, F.col("_document.text")).otherwise(first_words(F.col("_document.text"), F.col("_part")))
    return taken.select(*[text.alias(c) if c == "text" else F.col("_document")[c].alias(c) for c in docs.columns])
