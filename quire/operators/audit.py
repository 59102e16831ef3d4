"""Change audit between consecutive questionnaire versions of every survey.

All surveys and all version pairs are audited in one plan. Codebook records are joined to
the pairs they belong to (each version is the old side of one pair and the new side of
another), then each grain (question, row, column, option) is aggregated once per side
and the two sides meet in a single full outer join per grain. Every change type of that
grain is read off the joined row, so the 21 change types cost four joins in total,
whatever the number of surveys and versions. Per-key sets are bounded by one question's
distinct titles and codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import new_run_folder
from quire.sources.sinks import stage
from quire.functions.audit_text import change_message, option_message
from quire.functions.markers import version_number
from quire.functions.visibility import hidden, hidden_strict
from quire.schemas import CHANGE_TYPES

PAIR = ["surveyid", "old_version", "new_version"]
QUESTION = PAIR + ["qlabel"]
OPEN_END_SUFFIX = "oe"


def version_pairs(codebook: DataFrame) -> DataFrame:
    """Each survey version with its numeric predecessor; gaps allowed."""
    v = (codebook.select("surveyid", version_number("version").alias("new_version"))
         .where(F.col("new_version").isNotNull()).distinct())
    w = Window.partitionBy("surveyid").orderBy("new_version")
    return (v.withColumn("old_version", F.lag("new_version").over(w))
             .where(F.col("old_version").isNotNull()).select("surveyid", "old_version", "new_version"))


def audit_scope(codebook: DataFrame, strict: bool = False) -> DataFrame:
    """Records the audit compares: free-text ``oe`` variables are left out (in strict mode
    only those of type ``text``)."""
    oe = F.coalesce(F.col("label").endswith(OPEN_END_SUFFIX), F.lit(False))
    if strict:
        oe = oe & (F.col("type") == "text")
    return codebook.where(~oe)


def _sides(scoped: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    v = scoped.withColumn("_v", version_number("version"))
    old = v.join(pairs.withColumnRenamed("old_version", "_v"), ["surveyid", "_v"]).withColumn(
        "old_version", F.col("_v")).drop("_v")
    new = v.join(pairs.withColumnRenamed("new_version", "_v"), ["surveyid", "_v"]).withColumn(
        "new_version", F.col("_v")).drop("_v")
    return old, new


def _titles(c: str) -> Column:
    """Distinct values of a text column, NULL kept (as a one-field struct)."""
    return F.collect_set(F.struct(F.col(c).alias("t")))


def _joined(old: DataFrame, new: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Both versions of each question, row, column or option side by side. The result is staged,
    because every change type of the grain reads it: one join for all of them."""
    o = old.groupBy(*keys).agg(F.lit(True).alias("exists"), *[e.alias(n) for n, e in aggs.items()])
    n = new.groupBy(*keys).agg(F.lit(True).alias("exists"), *[e.alias(n) for n, e in aggs.items()])
    names = [c for c in o.columns if c not in keys]
    o, n = o.toDF(*[f"o_{c}" for c in o.columns]), n.toDF(*[f"n_{c}" for c in n.columns])
    both = o.join(n, _same("o_", "n_", keys), "full_outer").select(
        *[F.coalesce(f"o_{k}", f"n_{k}").alias(k) for k in keys],
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("o_exists", "n_exists")],
        *[f"{side}_{c}" for side in ("o", "n") for c in names if c != "exists"])
    return stage(both, new_run_folder(old.sparkSession, "audit-grain"))


def _same(a: str, b: str, keys: list[str]) -> Column:
    """Equal keys under two prefixes; missing labels are equal to each other."""
    return reduce(Column.__and__, [F.col(a + k).eqNullSafe(F.col(b + k)) for k in keys])


def _without(changes: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    return changes.join(gone.toDF(*[f"gone_{k}" for k in keys]), _same("", "gone_", keys), "left_anti")


def _concat_details(details: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.filter(details, lambda d: d != ""))), "")


def _rows(df: DataFrame, change: str, item: Column, detail: Column) -> DataFrame:
    return df.select(*PAIR, "qlabel", item.cast("string").alias("item"), detail.cast("string").alias("detail"),
                     F.lit(CHANGE_TYPES[change]).alias("change_type"))


def _exploded(df: DataFrame, change: str, condition: Column, array: Column, item: Column,
              detail_of) -> DataFrame:
    x = df.where(condition).withColumn("_x", F.explode(array))
    return _rows(x, change, item, detail_of(F.col("_x")))


def _visibility(flag_where, flag_cond, strict: bool) -> Column:
    return F.bool_or(hidden_strict(flag_where, flag_cond) if strict else hidden(flag_where, flag_cond))


def _hidden_changes(j: DataFrame, hidden_change: str, reinstated_change: str, titles: str, item: Column,
                    strict: bool) -> list[DataFrame]:
    o_hid = F.coalesce(F.col("o_hid"), F.lit(False))
    n_hid = F.coalesce(F.col("n_hid"), F.lit(False))
    became_hidden = n_hid & ~o_hid
    became_visible = o_hid & ~n_hid
    if strict:
        both = F.col("o_exists") & F.col("n_exists")
        became_hidden, became_visible = became_hidden & both, became_visible & both
    return [
        _exploded(j, hidden_change, became_hidden, F.col(f"n_{titles}"), item, lambda x: x["t"]),
        _exploded(j, reinstated_change, became_visible, F.col(f"o_{titles}"), item, lambda x: x["t"]),
    ]


def _of_kept_questions(changes: list[DataFrame], gone: DataFrame | None) -> list[DataFrame]:
    """Items added or deleted, but for those of questions that were added or deleted as a whole."""
    return [] if gone is None else [_without(c, gone, QUESTION) for c in changes]


def _question_changes(old: DataFrame, new: DataFrame, strict: bool) -> tuple[list[DataFrame], DataFrame]:
    """Changes of questions, and the questions that only one version has."""
    out: list[DataFrame] = []
    q = _joined(old, new, QUESTION, {
        "titles": _titles("qtitle"),
        "titles_e": F.collect_set(F.coalesce("qtitle", F.lit(""))),
        "types": F.collect_set("type"),
        "hid": _visibility(F.col("qwhere"), F.col("qcond"), strict),
    })
    added_q = q.where(~F.col("o_exists"))
    deleted_q = q.where(~F.col("n_exists"))
    title_texts = lambda side: F.transform(F.col(f"{side}_titles"), lambda t: F.coalesce(t["t"], F.lit("")))
    out.append(_rows(added_q, "question_added", F.lit(None), _concat_details(title_texts("n"))))
    out.append(_rows(deleted_q, "question_deleted", F.lit(None), _concat_details(title_texts("o"))))
    both_q = q.where(F.col("o_exists") & F.col("n_exists"))
    type_details = F.flatten(F.transform("o_types", lambda ot: F.transform(
        F.filter("n_types", lambda nt: (nt != ot) & (nt != "text")),
        lambda nt: change_message("Question Type", ot, nt))))
    title_details = F.flatten(F.transform("o_titles_e", lambda ot: F.transform(
        F.filter("n_titles_e", lambda nt: nt != ot), lambda nt: change_message("Title", ot, nt))))
    for change, details in (("question_type_changed", type_details), ("question_text_changed", title_details)):
        d = both_q.withColumn("_d", _concat_details(details)).where(F.col("_d") != "")
        out.append(_rows(d, change, F.lit(None), F.col("_d")))
    out += _hidden_changes(q, "question_hidden", "question_reinstated", "titles", F.lit(None), strict)
    return out, added_q.select(*QUESTION).unionByName(deleted_q.select(*QUESTION))


def _axis_changes(old: DataFrame, new: DataFrame, strict: bool, gone: DataFrame | None, axis: str, title: str,
                  change_prefix: str, label: str) -> list[DataFrame]:
    """Changes of rows or columns."""
    keys = QUESTION + [axis]
    where_col, cond_col = f"{axis}where", f"{axis}cond"
    lenient_cond = "colwhere" if axis == "col" else cond_col
    hid = _visibility(F.col(where_col), F.col(cond_col if strict else lenient_cond), strict)
    j = _joined(old.where(F.col(axis).isNotNull()), new.where(F.col(axis).isNotNull()), keys, {
        "titles": _titles(title),
        "titles_e": F.collect_set(F.coalesce(title, F.lit(""))),
        "hid": hid,
    })
    item = F.col(axis)
    added = _exploded(j, f"{change_prefix}_added", ~F.col("o_exists"), F.col("n_titles"), item, lambda x: x["t"])
    deleted = _exploded(j, f"{change_prefix}_deleted", ~F.col("n_exists"), F.col("o_titles"), item, lambda x: x["t"])
    out = _of_kept_questions([added, deleted], gone)
    out += _hidden_changes(j, f"{change_prefix}_hidden", f"{change_prefix}_reinstated", "titles", item, strict)
    text_pairs = F.flatten(F.transform("o_titles_e", lambda ot: F.transform(
        F.filter("n_titles_e", lambda nt: nt != ot), lambda nt: change_message(label, ot, nt))))
    out.append(_exploded(j, f"{change_prefix}_text_changed", F.col("o_exists") & F.col("n_exists"),
                         text_pairs, item, lambda x: x))
    return out


def _option_changes(old: DataFrame, new: DataFrame, strict: bool, gone: DataFrame | None) -> list[DataFrame]:
    keys = QUESTION + ["values_label"]
    own_cond = (F.when(F.col("row").isNotNull(), F.col("colcond")).when(F.col("col").isNotNull(), F.col("rowcond"))
                 .when(F.col("colcond").isNotNull() | F.col("colwhere").isNotNull(), F.col("colcond"))
                 .otherwise(F.col("rowcond")))
    own_where = (F.when(F.col("row").isNotNull(), F.col("colwhere")).when(F.col("col").isNotNull(), F.col("rowwhere"))
                  .when(F.col("colcond").isNotNull() | F.col("colwhere").isNotNull(), F.col("colwhere"))
                  .otherwise(F.col("rowwhere")))
    j = _joined(old.where(F.col("values_label").isNotNull()), new.where(F.col("values_label").isNotNull()), keys, {
        "codes": _titles("values_value"),
        "titles": _titles("values_title"),
        "hid": _visibility(own_where, own_cond, strict),
    })
    item = F.col("values_label")
    added = _exploded(j, "option_added", ~F.col("o_exists"), F.col("n_codes"), item,
                      lambda x: option_message(F.lit(None), x["t"]))
    deleted = _exploded(j, "option_deleted", ~F.col("n_exists"), F.col("o_codes"), item,
                        lambda x: option_message(x["t"], F.lit(None)))
    out = _of_kept_questions([added, deleted], gone)
    recoded = F.flatten(F.transform("o_codes", lambda oc: F.transform(
        F.filter("n_codes", lambda nc: oc["t"].isNotNull() & nc["t"].isNotNull() & (nc["t"] != oc["t"])),
        lambda nc: option_message(oc["t"], nc["t"]))))
    out.append(_exploded(j, "option_recoded", F.col("o_exists") & F.col("n_exists"), recoded, item, lambda x: x))
    out += _hidden_changes(j, "option_hidden", "option_reinstated", "titles", item, strict)
    return out


def change_records(codebook: DataFrame, strict: bool = False, pairs: DataFrame | None = None,
                   only: str | None = None) -> DataFrame:
    """Every change of every consecutive version pair of every survey, typed; with
    ``pairs`` (``surveyid``, ``old_version``, ``new_version``) only those pairs, and with ``only``
    (a key of ``CHANGE_TYPES``) only that change. Questions, rows, columns and options are joined
    apart, and only those that a change needs.

    ``strict`` tightens three rules: only ``text`` variables ending in ``oe`` are left
    out, the hiding condition needs ``cond`` to be ``0`` or to contain ``and 0`` (and uses
    ``colcond`` for columns), and hidden or reinstated items must exist in both versions."""
    scoped = audit_scope(codebook, strict).distinct()
    pairs = version_pairs(codebook) if pairs is None else pairs.select(*PAIR)
    old, new = _sides(scoped, pairs)
    asked = lambda grain: only is None or only.startswith(grain)
    out: list[DataFrame] = []
    gone = None
    if asked("question") or only.endswith(("_added", "_deleted")):
        out, gone = _question_changes(old, new, strict)
    if asked("row"):
        out += _axis_changes(old, new, strict, gone, "row", "rowTitle", "row", "Row Title")
    if asked("column"):
        out += _axis_changes(old, new, strict, gone, "col", "colTitle", "column", "Column Title")
    if asked("option"):
        out += _option_changes(old, new, strict, gone)
    result = reduce(DataFrame.unionByName, out)
    return (result if only is None else result.where(F.col("change_type") == CHANGE_TYPES[only])).distinct()


def change_summary(changes: DataFrame) -> DataFrame:
    """Change records (``change_records`` output) counted per survey, version pair and
    change type, with the number of distinct questions they touch. Counted per question
    first, then per type: both are grouped counts with partial aggregation before the
    shuffle, so a survey with very many changes is not gathered into one task."""
    per_question = changes.groupBy(*PAIR, "change_type", "qlabel").agg(F.count("*").alias("_n"))
    return per_question.groupBy(*PAIR, "change_type").agg(
        F.sum("_n").alias("n_changes"), F.count("qlabel").alias("n_questions"))


def audit_high_water(ledger: DataFrame) -> DataFrame:
    """Ledger entries carrying each survey's highest audited new version (ties kept)."""
    top = ledger.groupBy("surveyid").agg(F.max("new_version").alias("_top"))
    return (ledger.join(top, (ledger["surveyid"] == top["surveyid"]) & (ledger["new_version"] == top["_top"]),
                        "left_semi")
                  .select("surveyid", "logged_at", "report_path", "old_version", "new_version"))


def pending_pairs(pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Version pairs above their survey's highest audited new version; every pair of a
    survey without ledger entries is pending."""
    mark = ledger.groupBy("surveyid").agg(F.max("new_version").alias("_mark"))
    return (pairs.join(mark, "surveyid", "left")
                 .where(F.col("_mark").isNull() | (F.col("new_version") > F.col("_mark"))).drop("_mark"))
