"""Codebook: one record per variable and answer option of a questionnaire version.

Each kept question gets a *shape* from its control and which axes it has. The shape says
which items define variables (rows, columns) and which are the options; records are the
product of the three, built with three generators over one question table, so every
document is parsed once and all shapes share one plan:

=============  =========================  ============  ==========  ========
shape          control and axes           variable rows var. cols   options
=============  =========================  ============  ==========  ========
plain          any, no kept items         -             -           -
select         select, choices, no rows   -             -           choices
select_grid    select, rows and choices   rows          -           choices
number         number, rows only          rows          -           -
number_grid    number, rows and cols      rows          cols        -
checkbox       checkbox, rows only        rows          -           -
checkbox_grid  checkbox, rows and cols    rows          cols        -
radio_cols     radio, cols only           -             -           cols
radio_rows     radio, rows only           -             -           rows
grid_by_row    radio, rows and cols       rows          -           cols
grid_by_col    radio, grouping ``cols``   -             cols        rows
=============  =========================  ============  ==========  ========

Other combinations give no records, except the free-text ``oe`` variables that every kept
row or column with an ``open`` attribute adds (shape ``open_end``). Looped questions are
first repeated per loop iteration (``expand_loops``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import (clean_text, collapse_and_trim, collapse_whitespace, compose_label,
                                  compose_title, null_if_empty, strip_tags_and_controls)
from quire.schemas import CODEBOOK_COLUMNS, FLATTEN_COLUMNS

LOOP_LABEL = "[loopvar: label]"
OPEN_END_TYPE = "text"
OPEN_END_SUFFIX = "oe"


def _trim_edges(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def fill_loop_variables(text: Column, variables: Column) -> Column:
    """Replaces each ``[loopvar: NAME]`` by the iteration's variable NAME; unknown names
    stay as written."""
    entries = F.map_entries(F.coalesce(variables, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, text,
                       lambda acc, e: F.replace(acc, F.concat(F.lit("[loopvar: "), e["key"], F.lit("]")), e["value"]))


def expand_loops(kept: DataFrame) -> DataFrame:
    """Kept questions with one row per loop iteration for looped questions: the iteration
    label replaces ``[loopvar: label]`` in the label, loop variables are filled into the
    title and row texts, and rows listing ``looprows`` stay only in those iterations.
    Questions outside loops pass through with a NULL ``iteration``. ``asked_at`` orders a
    version's questions as they are asked: a loop's questions follow each other within an
    iteration, and the iterations take the loop's place in the document."""
    plain = (kept.where(~F.col("in_loop"))
             .withColumn("iteration", F.lit(None).cast("string"))
             .withColumn("loop_vars", F.lit(None).cast("map<string,string>"))
             .withColumn("asked_at", F.array("q_index", F.lit(0), F.lit(0))))
    looped = (kept.where(F.col("in_loop"))
              .select("*", F.posexplode("iterations").alias("nth", "it"))
              .withColumn("asked_at", F.array("loop_start", "nth", "q_index"))
              .withColumn("iteration", F.col("it.label"))
              .withColumn("loop_vars", F.transform_values("it.vars", lambda k, v: collapse_whitespace(v)))
              .drop("nth", "it"))
    looped = looped.withColumn(
        "rows", F.filter("rows", lambda r: r["looprows"].isNull()
                         | F.array_contains(F.split(r["looprows"], ","), F.col("iteration"))))
    both = plain.unionByName(looped)
    filled_rows = F.transform("rows", lambda r: r.withField("title_text", fill_loop_variables(r["title_text"], F.col("loop_vars"))))
    return (both.withColumn("qlabel_template", F.col("qlabel"))
                .withColumn("qlabel", F.when(F.col("iteration").isNotNull(),
                                             F.replace("qlabel", F.lit(LOOP_LABEL), F.col("iteration")))
                                       .otherwise(F.col("qlabel")))
                .withColumn("qtitle_raw", fill_loop_variables(F.col("qtitle_raw"), F.col("loop_vars")))
                .withColumn("rows", filled_rows))


def loop_report(expanded: DataFrame) -> DataFrame:
    """One row per looped question and iteration with its label, cleaned title and rows."""
    return expanded.where(F.col("in_loop")).select(
        "doc_id", "surveyid", "version", "iteration", "qlabel", clean_text("qtitle_raw").alias("qtitle"),
        F.transform("rows", lambda r: r["label"]).alias("rows"))


def _shape() -> Column:
    r, c, ch = (F.size("rows") > 0), (F.size("cols") > 0), (F.size("choices") > 0)
    t, g = F.col("type"), F.col("qgroupby")
    return (F.when(~r & ~c & ~ch, "plain")
            .when((t == "select") & ch & ~r, "select")
            .when((t == "select") & ch & r, "select_grid")
            .when((t == "number") & r & ~c, "number")
            .when((t == "number") & r & c, "number_grid")
            .when((t == "checkbox") & r & ~c, "checkbox")
            .when((t == "checkbox") & r & c, "checkbox_grid")
            .when((t == "radio") & c & ~r, "radio_cols")
            .when((t == "radio") & r & ~c, "radio_rows")
            .when((t == "radio") & r & c & (g.isNull() | (g == "rows")), "grid_by_row")
            .when((t == "radio") & r & c & (g == "cols"), "grid_by_col"))


def _pick(shapes_rows, shapes_cols, shapes_options):
    s = F.col("shape")
    none = F.filter("rows", lambda r: F.lit(False))
    var_rows = F.when(s.isin(*shapes_rows), F.col("rows")).otherwise(none)
    var_cols = F.when(s.isin(*shapes_cols), F.col("cols")).otherwise(none)
    options = (F.when(s.isin("select", "select_grid"), F.col("choices"))
               .when(s.isin("radio_cols", "grid_by_row"), F.col("cols"))
               .when(s.isin("radio_rows", "grid_by_col"), F.col("rows"))
               .otherwise(none))
    return var_rows, var_cols, options


def _record(shape: Column, vr: Column, vc: Column, op: Column, typ: Column, open_col: Column,
            label_suffix: Column) -> list[Column]:
    row_item_cond = F.coalesce(vr["cond"], F.when(op["axis"] == "row", op["cond"]))
    row_item_where = F.coalesce(vr["where"], F.when(op["axis"] == "row", op["where"]))
    col_item_cond = F.coalesce(vc["cond"], F.when(op["axis"].isin("col", "choice"), op["cond"]))
    col_item_where = F.coalesce(vc["where"], F.when(op["axis"].isin("col", "choice"), op["where"]))
    row_title_raw = _trim_edges(vr["title_text"])
    col_title_raw = _trim_edges(vc["title_text"])
    label = compose_label(F.col("qlabel_template"), vr["label"], vc["label"])
    label = F.concat(label, label_suffix)
    label = F.when(F.col("iteration").isNotNull(), F.replace(label, F.lit(LOOP_LABEL), F.col("iteration"))).otherwise(label)
    value = F.when(op.isNotNull(), op["value"]).otherwise(vr["value"])
    return [
        F.col("version"), null_if_empty(F.col("remerged")).alias("remerged"), F.col("surveyid"),
        F.col("surveyname"), typ.alias("type"),
        clean_text("qlabel").alias("qlabel"), clean_text("qtitle_raw").alias("qtitle"),
        clean_text("qalttitle_raw").alias("qalttitle"),
        collapse_and_trim("qcond").alias("qcond"), collapse_and_trim("qrowcond").alias("qrowcond"),
        collapse_and_trim("qcolcond").alias("qcolcond"), collapse_and_trim("qchoicecond").alias("qchoicecond"),
        collapse_and_trim("qwhere").alias("qwhere"),
        clean_text(vr["label"]).alias("row"), strip_tags_and_controls(vc["label"]).alias("col"),
        null_if_empty(label).alias("label"),
        clean_text(row_title_raw).alias("rowTitle"), clean_text(col_title_raw).alias("colTitle"),
        clean_text(compose_title(col_title_raw, row_title_raw, F.col("qtitle_raw"))).alias("title"),
        clean_text(op["title_text"]).alias("values_title"), clean_text(op["code"]).alias("values_value"),
        collapse_and_trim(row_item_cond).alias("rowcond"), collapse_and_trim(col_item_cond).alias("colcond"),
        collapse_and_trim(row_item_where).alias("rowwhere"), null_if_empty(col_item_where).alias("colwhere"),
        null_if_empty(F.col("qgroupby")).alias("qgroupby"), null_if_empty(open_col).alias("open"),
        null_if_empty(value).alias("value"), null_if_empty(op["label"]).alias("values_label"),
        shape.alias("shape"), F.col("in_loop"), F.col("doc_id"), F.col("asked_at"), op["code"].alias("raw_code"),
        F.coalesce(vr["alt"], F.when(op["axis"] == "row", op["alt"])).alias("alt_row"),
        F.coalesce(vc["alt"], F.when(op["axis"].isin("col", "choice"), op["alt"])).alias("alt_col"),
    ]


def codebook_records(expanded: DataFrame) -> DataFrame:
    """All codebook records of expanded questions (``expand_loops`` output with a
    ``surveyname`` column), plus the internal ``shape``, ``in_loop``, ``doc_id``, ``asked_at`` and the raw
    ``alt_row`` / ``alt_col`` attributes of the record's row and column items."""
    q = expanded.withColumn("shape", _shape())
    var_rows, var_cols, options = _pick(
        ("select_grid", "number", "number_grid", "checkbox", "checkbox_grid", "grid_by_row"),
        ("number_grid", "checkbox_grid", "grid_by_col"), ())
    shaped = (q.where(F.col("shape").isNotNull())
               .withColumn("vr", F.explode_outer(var_rows))
               .withColumn("vc", F.explode_outer(var_cols))
               .withColumn("op", F.explode_outer(options)))
    main = shaped.select(*_record(F.col("shape"), F.col("vr"), F.col("vc"), F.col("op"), F.col("type"),
                                  F.when(F.col("shape") == "plain", F.col("qchoicecond")), F.lit("")))
    null_item = F.lit(None).cast(q.schema["rows"].dataType.elementType.simpleString())
    open_rows = (q.withColumn("vr", F.explode(F.filter("rows", lambda r: r["open"].isNotNull())))
                  .select(*_record(F.lit("open_end"), F.col("vr"), null_item, null_item, F.lit(OPEN_END_TYPE),
                                   F.lit(None).cast("string"), F.lit(OPEN_END_SUFFIX))))
    open_cols = (q.withColumn("vc", F.explode(F.filter("cols", lambda c: c["open"].isNotNull())))
                  .select(*_record(F.lit("open_end"), null_item, F.col("vc"), null_item, F.lit(OPEN_END_TYPE),
                                   F.lit(None).cast("string"), F.lit(OPEN_END_SUFFIX))))
    return main.unionByName(open_rows).unionByName(open_cols)


def flatten_report(records: DataFrame, shapes: tuple[str, ...]) -> DataFrame:
    """Records of questions outside loops with the given shapes, ten report columns; codes are
    those of the definition, not cleaned."""
    own = records.where(~F.col("in_loop") & F.col("shape").isin(*shapes))
    return own.withColumn("values_value", F.col("raw_code")).select(*FLATTEN_COLUMNS)


def codebook(records: DataFrame) -> DataFrame:
    """The published 29-column codebook."""
    return records.select(*CODEBOOK_COLUMNS)
