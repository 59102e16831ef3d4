"""Whether interviews followed the questionnaire's conditions.

A condition is a list of terms joined by ``and`` and ``or``, each optionally after ``not``; ``and`` binds
first. A term is ``1`` (true), ``0`` (false) or an option such as ``Q1.r2``, true when it was chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.decode import normalised_label

TERM = r"(not\s+)?(1|0|[^\s.]+\.\S+)"
CONDITION = rf"^\s*{TERM}(\s+(and|or)\s+{TERM})*\s*\z"
VERSION = ["surveyid", "version"]
COMPLETE = "3"


def _alternatives(condition: str) -> Column:
    """The condition as alternatives of terms (``negated``, ``name``) that must all hold."""
    term = lambda text: F.struct(text.rlike(r"^not\s").alias("negated"), F.regexp_replace(text, r"^not\s+", "").alias("name"))
    return F.transform(F.split(F.regexp_replace(condition, r"^\s+|\s+\z", ""), r"\s+or\s+"), lambda part: F.transform(F.split(part, r"\s+and\s+"), term))


def _option_answers(codebook: DataFrame, names: DataFrame) -> DataFrame:
    """The answers (``key``, ``value``) that make each option in ``names`` chosen."""
    parts = names.select(*VERSION, "name", F.substring_index("name", ".", 1).alias("qlabel"), F.expr("substr(name, instr(name, '.') + 1)").alias("option"))
    records = codebook.select(*VERSION, "qlabel", "label", "type", "row", "col", "values_label", "values_value").distinct().join(parts, [*VERSION, "qlabel"])
    coded = records.where((F.col("values_label") == F.col("option")) & F.col("values_value").isNotNull())
    ticked = records.where((F.col("type") == "checkbox") & (F.coalesce(F.col("row") == F.col("option"), F.lit(False)) | (F.col("col") == F.col("option"))))
    key = normalised_label("label").alias("key")
    return coded.select(*VERSION, "name", key, F.col("values_value").alias("value")).union(ticked.select(*VERSION, "name", key, F.lit("1"))).distinct()


def routing_report(interviews: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per question and condition: whether it is ``readable``, how many interviews answered the
    question though the condition rules it out, and how many complete ones skipped it though they
    should have been asked. ``interviews`` has ``surveyid``, ``version``, ``line_id``, ``uuid``, ``status``, ``answers``.

    An interview is brought to one row with the options it chose and the questions it
    answered; only broken conditions leave that row, so the conditions never multiply the interviews."""
    conditions = codebook.where(F.col("qcond").isNotNull()).select(*VERSION, "qlabel", "qcond").distinct()
    parsed = conditions.where(F.col("qcond").rlike(CONDITION)).withColumn("terms", _alternatives("qcond"))
    names = parsed.select("*", F.explode(F.transform(F.flatten("terms"), lambda t: t["name"])).alias("name"))
    chosen_by = _option_answers(codebook, names.select(*VERSION, "name").where("name LIKE '%.%'").distinct())
    found = chosen_by.select(*VERSION, "name").distinct().withColumn("found", F.lit(True))
    readable = (names.join(found, [*VERSION, "name"], "left").groupBy(*VERSION, "qlabel", "qcond", "terms")
                .agg(F.bool_and(F.col("name").isin("0", "1") | F.col("found").isNotNull()).alias("readable")).where("readable"))
    per_version = readable.groupBy(*VERSION).agg(F.collect_list(F.struct("qlabel", "qcond", "terms")).alias("conditions"))

    entries = interviews.select(*VERSION, "line_id", "uuid", "status", F.explode_outer(F.map_filter("answers", lambda _, v: v != "")).alias("key", "value"))
    entries = entries.withColumn("key", normalised_label("key"))
    questions = codebook.groupBy(*VERSION, normalised_label("label").alias("key")).agg(F.collect_set("qlabel").alias("questions"))
    options = chosen_by.groupBy(*VERSION, "key", "value").agg(F.collect_set("name").alias("names"))
    told = (entries.join(questions, [*VERSION, "key"], "left").join(options, [*VERSION, "key", "value"], "left")
            .groupBy(*VERSION, "line_id", "uuid", "status")
            .agg(F.flatten(F.collect_list("questions")).alias("answered"), F.flatten(F.collect_list("names")).alias("chosen")))

    holds = lambda terms: F.exists(terms, lambda part: F.forall(part, lambda t: t["negated"] != ((t["name"] == "1") | F.array_contains("chosen", t["name"]))))
    judged = F.transform("conditions", lambda c: F.struct(
        c["qlabel"].alias("qlabel"), c["qcond"].alias("qcond"), holds(c["terms"]).alias("asked"),
        F.coalesce(F.array_contains("answered", c["qlabel"]), F.lit(False)).alias("answered")))
    complete = F.coalesce(F.col("status") == COMPLETE, F.lit(False))
    broken = F.filter(judged, lambda c: (c["asked"] != c["answered"]) & (c["answered"] | complete))
    counts = (told.join(per_version, VERSION).select(*VERSION, F.explode(broken).alias("c"))
              .groupBy(*VERSION, F.col("c.qlabel").alias("qlabel"), F.col("c.qcond").alias("qcond"))
              .agg(F.count_if("c.answered").alias("n_ruled_out"), F.count_if(~F.col("c.answered")).alias("n_skipped")))
    # Conditions and counts meet by grouping, which takes NULL as equal to NULL.
    nothing = lambda rows, known, count: rows.select(*VERSION, "qlabel", "qcond", F.lit(known).alias("readable"), F.lit(count).cast("long").alias("n_ruled_out"), F.lit(count).cast("long").alias("n_skipped"))
    every = nothing(conditions, False, None).union(nothing(readable, True, 0)).union(counts.select(*VERSION, "qlabel", "qcond", F.lit(True), "n_ruled_out", "n_skipped"))
    return every.groupBy(*VERSION, "qlabel", "qcond").agg(F.bool_or("readable").alias("readable"), F.sum("n_ruled_out").alias("n_ruled_out"), F.sum("n_skipped").alias("n_skipped"))
