"""Column lists and declared schemas of the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a codebook record, in published order.
CODEBOOK_COLUMNS = [
    "version", "remerged", "surveyid", "surveyname", "type", "qlabel", "qtitle", "qalttitle",
    "qcond", "qrowcond", "qcolcond", "qchoicecond", "qwhere", "row", "col", "label", "rowTitle",
    "colTitle", "title", "values_title", "values_value", "rowcond", "colcond", "rowwhere",
    "colwhere", "qgroupby", "open", "value", "values_label",
]

CODEBOOK_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CODEBOOK_COLUMNS])

# The ten columns of a flattening report (one shape of question at a time).
FLATTEN_COLUMNS = [
    "surveyid", "version", "type", "qlabel", "label", "row", "col",
    "values_value", "values_title", "values_label",
]

# The 19 base variables of a response record that are published as their own columns.
RESPONSE_BASE_COLUMNS = [
    "uuid", "record", "session", "status", "url", "markers", "date", "start_date", "qtime",
    "userAgent", "ipAddress", "source", "list", "vbrowser", "vos", "vmobiledevice", "dcua",
    "xMO", "accnum",
]

# Keys of a response record that are never answers: the base variables above plus the
# technical keys some exports carry.
NON_ANSWER_KEYS = RESPONSE_BASE_COLUMNS + [
    "createdUid", "vlist", "vmobileos", "hIEversion", "version", "variable", "value",
]

# The 43 columns of the response fact, in published order.
FACT_COLUMNS = [
    "xMO", "dcua", "ipAddress", "markers", "qtime", "record", "session", "status", "url",
    "userAgent", "uuid", "r_remerged", "r_version", "dm_remerged", "dm_version", "createdUid",
    "variable", "value", "colTitle", "label", "qlabel", "qtitle", "qalttitle", "rowTitle",
    "title", "type", "collabel", "rowlabel", "values_title", "values_value", "Coalesced_Value",
    "qwhere", "rowwhere", "colwhere", "qcond", "rowcond", "colcond", "qrowcond", "qcolcond",
    "surveyid", "date", "start_date", "survey_name",
]

# The ten columns of the latest variable catalogue.
CATALOGUE_COLUMNS = [
    "surveyid", "surveyname", "remerged", "version", "label", "qtitle", "qalttitle",
    "rowTitle", "colTitle", "title",
]

# The 16 columns of the pipe-delimited codebook export.
DELIMITED_COLUMNS = [
    "remerged", "datamap_date", "type", "qlabel", "rowlabel", "collabel", "label", "qtitle",
    "rowtitle", "coltitle", "title", "values_title", "values_value", "altTitle", "altRowTitle",
    "altColTitle",
]

# The declared 15-column codebook schema used when codebooks of many surveys are combined.
DECLARED_CODEBOOK_SCHEMA = T.StructType([
    T.StructField("col", T.StringType()),
    T.StructField("colTitle", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("noanswerParent", T.StringType()),
    T.StructField("qlabel", T.StringType()),
    T.StructField("qtitle", T.StringType()),
    T.StructField("row", T.StringType()),
    T.StructField("rowTitle", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("vgroup", T.StringType()),
    T.StructField("hasEmptyValues", T.BooleanType()),
    T.StructField("values_title", T.StringType()),
    T.StructField("values_value", T.LongType()),
    T.StructField("source", T.StringType()),
])

# Columns of every change record of the audit.
CHANGE_COLUMNS = ["surveyid", "old_version", "new_version", "qlabel", "item", "detail"]

# Change types of the audit: query key and the published change_type text.
CHANGE_TYPES = {
    "question_added": "Question added",
    "question_deleted": "Question deleted",
    "question_type_changed": "Question type changed",
    "question_text_changed": "Question text changed",
    "question_hidden": "Question hidden",
    "question_reinstated": "Question reinstated",
    "row_added": "Row added",
    "row_deleted": "Row deleted",
    "row_hidden": "Row hidden",
    "row_reinstated": "Row reinstated",
    "row_text_changed": "Row text changed",
    "column_added": "Column added",
    "column_deleted": "Column deleted",
    "column_hidden": "Column hidden",
    "column_reinstated": "Column reinstated",
    "column_text_changed": "Column text changed",
    "option_added": "Response option added",
    "option_deleted": "Response deleted",
    "option_recoded": "Response text changed",
    "option_hidden": "Response hidden",
    "option_reinstated": "Response reinstated",
}

# Raw table schemas, as the jobs receive them.
SURVEY_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

RESPONSE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
