"""Finding the most similarly worded title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_words(title: str) -> Column:
    """The distinct words of a title, in order: runs of letters and digits of any script, lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))))


def nearest_labels(titles: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each word list of ``titles`` (``words``) the ``meta_label`` of the most similar one in
    ``labelled`` (``words``, ``meta_label``), and its ``likeness``: words in both by words in either.
    The smallest label wins a tie; word lists that share no word with any have no row.

    Titles meet by single words, and common words would bring nearly all titles together. So each
    title first meets those with its rarest shared word. The best likeness found there tells
    how many words any better title must share, and so how many of its rarest words suffice to
    find them all; the common ones are never joined."""
    known = labelled.where(F.size("words") > 0).groupBy(F.col("words").alias("others")).agg(F.min("meta_label").alias("meta_label"))
    by_word = known.select("*", F.explode("others").alias("word"))
    shared = titles.where(F.size("words") > 0).select("words").distinct().select("words", F.explode("words").alias("word"))
    ranked = (shared.join(by_word.groupBy("word").agg(F.count("*").alias("n")), "word")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("rare")))
    common = F.size(F.array_intersect("words", "others"))
    likeness = common / (F.size("words") + F.size("others") - common)

    first = ranked.select("words", "rare", F.col("rare")[0]["word"].alias("word")).join(by_word, "word")
    bounded = first.groupBy("words", "rare").agg(F.max(likeness).alias("least"))
    # Sharing fewer words than this can't reach the bound; the small number guards against rounding.
    needed = F.ceil(F.col("least") * F.size("words") - 1e-9).cast("int")
    enough = F.slice("rare", 1, F.size("rare") - needed + 1)
    met = bounded.select("words", F.explode(enough).alias("one")).select("words", F.col("one.word").alias("word")).join(by_word, "word")
    # First the best of each label, by hashing: the choice among labels sorts its rows, and there are far fewer labels than titles that meet.
    of_label = met.groupBy("words", "meta_label").agg(F.max(likeness).alias("likeness"))
    best = of_label.groupBy("words").agg(F.min(F.struct((-F.col("likeness")).alias("less"), "meta_label")).alias("best"))
    return best.select("words", F.col("best.meta_label").alias("meta_label"), (-F.col("best.less")).alias("likeness"))


def suggest_labels(questions: DataFrame) -> DataFrame:
    """A meta label for every question (``surveyid``, ``qlabel``) without one, from the most similarly
    worded question that has one. ``questions`` has a row for each title (``qtitle``) and ``meta_label``
    of a question, NULL where there is none."""
    named = questions.where(F.col("qlabel").isNotNull()).withColumn("words", title_words("qtitle"))
    per_question = named.groupBy("surveyid", "qlabel").agg(F.min("meta_label").alias("own"), F.collect_set("words").alias("titles"))
    titles = per_question.select("surveyid", "qlabel", "own", F.explode_outer("titles").alias("words"))
    open_ones = titles.where(F.col("own").isNull())
    labelled = titles.where(F.col("own").isNotNull() & F.col("words").isNotNull()).select("words", F.col("own").alias("meta_label"))
    best = open_ones.join(nearest_labels(open_ones.where(F.col("words").isNotNull()), labelled), "words", "left")
    return (best.groupBy("surveyid", "qlabel")
            .agg(F.min(F.when(F.col("likeness").isNotNull(), F.struct((-F.col("likeness")).alias("less"), "meta_label"))).alias("best"))
            .select("surveyid", "qlabel", F.col("best.meta_label").alias("meta_label"), (-F.col("best.less")).alias("likeness")))
