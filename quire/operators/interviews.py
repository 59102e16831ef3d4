"""Closed answers of interviews, how strongly they go together, and how to publish them safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.decode import key_label, key_value, option_key

# Personal details in the order in which they are given up, most telling first.
DETAILS = ["network", "vbrowser", "vos", "source", "vmobiledevice"]
# Interviews whose pairs of answers one task counts.
TASK_INTERVIEWS = 20_000


def closed_answers(interviews: DataFrame, codebook: DataFrame, *keep: str) -> DataFrame:
    """One row per interview (``surveyid``, ``version``, ``line_id``, ``uuid``) with ``keep`` and
    ``closed``, its closed answers as (label, value) by label: answers that are an option of
    the version's codebook, and checkboxes with any value. Interviews without one have none.

    An interview meets its version's options as a whole, in one row, and the answers that are among
    them are found by hashing; answers are never taken apart from their interview."""
    options = codebook.where(F.col("label").isNotNull()).groupBy("surveyid", "version").agg(
        F.collect_set(option_key(F.col("label"), F.col("values_value"))).alias("codes"),
        F.collect_set(F.when(F.col("type") == "checkbox", F.col("label"))).alias("boxes"))
    given = F.map_filter("answers", lambda label, value: value.isNotNull())
    known = interviews.withColumn("answers", given).join(F.broadcast(options), ["surveyid", "version"], "left")
    pairs = F.transform(F.map_entries("answers"), lambda e: option_key(e["key"], e["value"]))
    coded = F.transform(F.array_intersect(pairs, "codes"), lambda key: F.struct(key_label(key).alias("label"), key_value(key).alias("value")))
    ticked = F.transform(F.array_intersect(F.map_keys("answers"), "boxes"),
                         lambda label: F.struct(label.alias("label"), F.try_element_at("answers", label).alias("value")))
    none = F.array().cast("array<struct<label:string,value:string>>")
    closed = F.array_union(F.coalesce(coded, none), F.coalesce(F.filter(ticked, lambda e: e["value"] != ""), none))
    return known.select("surveyid", "version", "line_id", "uuid", *keep, F.array_sort(closed).alias("closed"))


def associations(closed: DataFrame) -> DataFrame:
    """Cramér's V of every two variables of a survey version that an interview answers both.

    Interviews are dealt out by survey version, so that a task counts the pairs of few questionnaires,
    and of ``TASK_INTERVIEWS`` interviews at most or so. They are counted by pair of values, and the rest works on
    these tables, whose size depends on the questionnaires alone. ``closed`` is read more than once."""
    tasks = closed.count() // TASK_INTERVIEWS + 1
    closed = closed.select("surveyid", "version", "line_id", "closed").repartitionByRange(tasks, "surveyid", "version", "line_id")
    later = lambda one, i: F.transform(F.slice("closed", i + 2, F.size("closed")), lambda other: F.struct(one.alias("a"), other.alias("b")))
    pairs = closed.select("surveyid", "version", F.explode(F.flatten(F.transform("closed", later))).alias("pair"))
    cells = pairs.groupBy("surveyid", "version", F.col("pair.a.label").alias("label_a"), F.col("pair.b.label").alias("label_b"),
                          F.col("pair.a.value").alias("value_a"), F.col("pair.b.value").alias("value_b")).agg(F.count("*").alias("n"))
    pair = ["surveyid", "version", "label_a", "label_b"]
    by_a, by_b = Window.partitionBy(*pair, "value_a"), Window.partitionBy(*pair, "value_b")
    totals = cells.repartition(tasks, *pair).select(
        "*", F.sum("n").over(by_a).alias("n_a"), F.sum("n").over(by_b).alias("n_b"),
        (F.col("value_b") == F.min("value_b").over(by_a)).cast("long").alias("new_a"),
        (F.col("value_a") == F.min("value_a").over(by_b)).cast("long").alias("new_b"))
    n, m = F.sum("n"), F.least(F.sum("new_a"), F.sum("new_b"))
    share = F.sum(F.col("n").cast("double") * F.col("n") / F.col("n_a") / F.col("n_b")) - 1
    strength = F.sqrt(F.greatest(share, F.lit(0.0)) / (m - 1))
    return (totals.groupBy(*pair).agg(n.alias("n_respondents"), F.when(m > 1, strength).alias("v"))
            .select(*pair, "n_respondents", F.when(F.col("v") < 1e-6, 0.0).otherwise(F.col("v")).alias("cramers_v")))


def network(address: str) -> Column:
    """An IP address without its last part; NULL without a dot."""
    return F.when(F.col(address).contains("."), F.regexp_replace(address, r"\.[^.]*\z", ""))


def details_given_up(groups: DataFrame, k: int) -> DataFrame:
    """Adds ``lost``, how many of ``DETAILS`` the ``n`` interviews of each group of equal details
    have to give up so that at least ``k`` look alike; NULL where all are too few.

    Groups below ``k`` are merged step by step without their next detail, each step by one
    aggregate over what the step before left."""
    level, lost = groups, F.when(F.col("n") >= k, 0)
    found = groups
    for step in range(1, len(DETAILS) + 1):
        shared = ["surveyid", "version", *DETAILS[step:]]
        size = "n" if step == 1 else f"n{step - 1}"
        level = level.where(F.col(size) < k).groupBy(*shared).agg(F.sum(size).alias(f"n{step}"))
        found = _left_join(found, level, shared)
        lost = lost.when(F.col(f"n{step}") >= k, step)
    return found.select("surveyid", "version", *DETAILS, lost.alias("lost"))


def anonymised(interviews: DataFrame, groups: DataFrame) -> DataFrame:
    """Interviews without the details that ``groups`` (``details_given_up``) takes from them;
    those for which giving up all is not enough are left out."""
    rows = _left_join(interviews, groups.where(F.col("lost").isNotNull()), ["surveyid", "version", *DETAILS]).where(F.col("lost").isNotNull())
    return rows.select("surveyid", "version", *[F.when(F.col("lost") <= i, F.col(d)).alias(d) for i, d in enumerate(DETAILS)],
                       F.map_from_entries("closed").alias("answers"))


def _left_join(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which NULL equals NULL."""
    named = others.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in others.columns if c not in keys])
    same = [rows[k].eqNullSafe(named[f"_{k}"]) for k in keys]
    return rows.join(named, same, "left").drop(*[f"_{k}" for k in keys])
