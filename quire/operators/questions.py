"""Questions and answer items of the chosen definitions.

A survey version may arrive more than once (re-deliveries, re-exports); the copy that
arrived first (then the smallest receipt id) is the one used. The choice is a window over
the parsed documents, before questions are exploded. Each task drops later copies before the
shuffle, which moves the remaining documents with all their questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.markers import version_number
from quire.functions.text import clean_text
from quire.functions.visibility import hidden, hidden_strict

EXCLUDED = "notdp"


def _kept(where: Column) -> Column:
    return where.isNull() | ~where.contains(EXCLUDED)


def chosen_definitions(parsed: DataFrame) -> DataFrame:
    """Well-formed definitions, one per (surveyid, version): the earliest arrival."""
    ok = parsed.where(F.col("status") == "ok")
    w = Window.partitionBy("surveyid", "version").orderBy("arrived_at", "doc_id")
    return ok.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def rejected_definitions(parsed: DataFrame) -> DataFrame:
    """Documents that cannot be used, with their reason."""
    return parsed.where(F.col("status") != "ok").select("doc_id", "surveyid", "path", "reason")


def question_rows(chosen: DataFrame) -> DataFrame:
    """One row per question element of the chosen definitions (excluded ones included),
    with its raw attributes, raw titles, the item array and loop iterations. ``loop_start`` is
    the index of the first question inside the question's loop."""
    carried = [c for c in ("surveyname",) if c in chosen.columns]
    q = chosen.select("doc_id", "surveyid", "version", "remerged", *carried,
                      F.explode("questions").alias("q"))
    return q.select(
        "doc_id", "surveyid", "version", "remerged", *carried,
        F.col("q.q_index").alias("q_index"), F.col("q.loop_start").alias("loop_start"), F.col("q.type").alias("type"),
        F.col("q.label").alias("qlabel"),
        F.col("q.title_raw").alias("qtitle_raw"), F.col("q.alt_raw").alias("qalttitle_raw"),
        F.col("q.cond").alias("qcond"), F.col("q.rowCond").alias("qrowcond"),
        F.col("q.colCond").alias("qcolcond"), F.col("q.choiceCond").alias("qchoicecond"),
        F.col("q.where").alias("qwhere"), F.col("q.grouping").alias("qgroupby"),
        F.col("q.in_loop").alias("in_loop"), F.col("q.items").alias("items"),
        F.col("q.iterations").alias("iterations"))


def kept_questions(questions: DataFrame) -> DataFrame:
    """Questions not excluded by ``notdp``, with kept items split by axis and numbered
    1-based in document order after exclusion (``rows``, ``cols``, ``choices``). Each item
    carries ``position``, ``title_text`` (alt replaces the text of rows and columns) and
    ``code`` (trimmed value, else the position)."""
    kept = questions.where(_kept(F.col("qwhere")))
    kept_items = F.filter("items", lambda i: _kept(i["where"]))

    def axis(name: str, alt_replaces: bool):
        arr = F.filter(kept_items, lambda i: i["axis"] == name)

        def shape(i, pos):
            position = pos + 1
            value_trimmed = F.regexp_replace(i["value"], r"^\s+|\s+$", "")
            code = F.when(value_trimmed != "", value_trimmed).otherwise(position.cast("string"))
            text = F.when(i["alt"].isNotNull(), i["alt"]).otherwise(i["text"]) if alt_replaces else i["text"]
            return F.struct(
                i["axis"].alias("axis"), position.alias("position"), i["label"].alias("label"),
                i["alt"].alias("alt"), i["value"].alias("value"), code.alias("code"),
                i["cond"].alias("cond"), i["where"].alias("where"), i["open"].alias("open"),
                i["looprows"].alias("looprows"), i["text"].alias("text"), text.alias("title_text"))
        return F.transform(arr, shape)

    return (kept.withColumn("rows", axis("row", True))
                .withColumn("cols", axis("col", True))
                .withColumn("choices", axis("choice", False))
                .drop("items"))


def extract_questions(questions: DataFrame) -> DataFrame:
    """The question table: attributes, raw titles, loop flag and item counts."""
    def count(axis):
        return F.size(F.filter("items", lambda i: i["axis"] == axis)).cast("int")
    return questions.select(
        "doc_id", "surveyid", "version", "remerged", "type", "qlabel", "qtitle_raw", "qalttitle_raw",
        "qcond", "qrowcond", "qcolcond", "qchoicecond", "qwhere", "qgroupby", "in_loop",
        count("row").alias("n_rows"), count("col").alias("n_cols"), count("choice").alias("n_choices"))


def axis_items(kept: DataFrame) -> DataFrame:
    """One row per kept row, col and choice of every kept question."""
    items = F.concat("rows", "cols", "choices")
    x = kept.select("doc_id", "surveyid", "version", "qlabel", F.explode(items).alias("i"))
    return x.select(
        "doc_id", "surveyid", "version", "qlabel", F.col("i.axis").alias("axis"),
        F.col("i.position").alias("position"), F.col("i.label").alias("label"),
        F.col("i.title_text").alias("text"), F.col("i.value").alias("value"), F.col("i.code").alias("code"),
        F.col("i.cond").alias("cond"), F.col("i.where").alias("where"), F.col("i.open").alias("open"),
        F.col("i.looprows").alias("looprows"))


def excluded_elements(questions: DataFrame) -> DataFrame:
    """Questions and items a definition excludes with ``notdp``; items of an excluded
    question are not listed separately."""
    qx = questions.where(~_kept(F.col("qwhere"))).select(
        "doc_id", "surveyid", "version", "qlabel", F.lit("question").alias("axis"),
        F.col("qlabel").alias("label"), F.col("qwhere").alias("where"))
    ix = (questions.where(_kept(F.col("qwhere")))
          .select("doc_id", "surveyid", "version", "qlabel",
                  F.explode(F.filter("items", lambda i: ~_kept(i["where"]))).alias("i"))
          .select("doc_id", "surveyid", "version", "qlabel", F.col("i.axis").alias("axis"),
                  F.col("i.label").alias("label"), F.col("i.where").alias("where")))
    return qx.unionByName(ix)


def visibility_flags(kept: DataFrame) -> DataFrame:
    """Lenient and strict hidden flags of each kept question, row and column. For
    columns the lenient rule tests ``where`` in place of ``cond`` for the ``0``."""
    q = kept.select("doc_id", "surveyid", "version", "qlabel", F.lit("question").alias("axis"),
                    F.col("qlabel").alias("label"),
                    hidden("qwhere", "qcond").alias("hidden"),
                    hidden_strict("qwhere", "qcond").alias("hidden_strict"))
    items = (kept.select("doc_id", "surveyid", "version", "qlabel", F.explode(F.concat("rows", "cols")).alias("i"))
             .select("doc_id", "surveyid", "version", "qlabel", F.col("i.axis").alias("axis"),
                     F.col("i.label").alias("label"),
                     F.when(F.col("i.axis") == "col", hidden(F.col("i.where"), F.col("i.where")))
                      .otherwise(hidden(F.col("i.where"), F.col("i.cond"))).alias("hidden"),
                     hidden_strict(F.col("i.where"), F.col("i.cond")).alias("hidden_strict")))
    return q.unionByName(items)


def cleaned_titles(questions: DataFrame) -> DataFrame:
    """Question titles and alternative titles cleaned for publication."""
    return questions.select("doc_id", "surveyid", "version", "qlabel",
                            clean_text("qtitle_raw").alias("qtitle"),
                            clean_text("qalttitle_raw").alias("qalttitle"))


def latest_versions(chosen: DataFrame) -> DataFrame:
    """Each survey's numerically newest version among its chosen definitions."""
    v = chosen.select("surveyid", "version", "doc_id", version_number("version").alias("version_no"))
    w = Window.partitionBy("surveyid")
    ranked = (v.withColumn("n_versions", F.count("*").over(w))
               .withColumn("_top", F.max("version_no").over(w)))
    return ranked.where(F.col("version_no") == F.col("_top")).select(
        "surveyid", "version", "version_no", "doc_id", "n_versions")
