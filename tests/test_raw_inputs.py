"""Types of response variables, lookup files and XML records. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quire.plans import typed
from quire.sources.lookups import read_label_mapping, read_survey_names
from quire.sources.sinks import read_xml_records
from quire.sources.tables import Tables
from quire.sources.typed import typed_records

LINES = [
    "[",
    '{"uuid":"u1","n":12,"q":"7","d":1.50,"mixed":3,"code":"01","yes":true,"word":"true","big":99999999999999999999,"none":null,"path":"x"},',
    '{"uuid":"u2","n":"-3","q":"8.25","d":"2e3","mixed":4.5,"code":"2","yes":false,"word":"t","big":1,"none":"","o":{"a":1,"b":true},"N":"t \\" 1 true"}',
    '{"uuid":"u3","n":null,"d":1.234567890123456,"yes":"","both":true}',
    '{"uuid":"u3","both":1}', "{bad", "]",
]
TYPES = {"uuid": ("string", 4), "n": ("bigint", 2), "q": ("double", 2), "mixed": ("double", 2), "code": ("string", 2), "yes": ("boolean", 2), "word": ("string", 2),
         "big": ("string", 2), "none": ("string", 0), "o": ("string", 1), "N": ("string", 1), "d": ("string", 3), "both": ("string", 2), "path": ("string", 1)}


def test_types_hold_every_value(spark, landing, tmp_path):
    landing.lines({"/landing/surveys/s 1/data/a.json": LINES, "/landing/surveys/s2/data/b.json": ['{"n":"x"}']})
    out = str(tmp_path / "typed")
    found = typed.infer_response_schema(spark, landing.folder, out).collect()
    assert {r.key: (r.data_type, r.n_values) for r in found if r.surveyid == "s 1"} == TYPES
    assert [tuple(r) for r in found if r.surveyid == "s2"] == [("s2", "n", "string", 1)]
    table = spark.read.parquet(typed.survey_table(out, "s 1"))
    assert {name: kind for name, kind in table.dtypes if name in ("line_no", "n_2", "q", "yes", "path_2")} == {
        "line_no": "int", "n_2": "bigint", "q": "double", "yes": "boolean", "path_2": "string"}
    first, second, third, fourth = table.orderBy("line_no").collect()
    assert (first.n_2, first.d, first.big, first.code, first.yes, first.word, first.path_2) == (12, "1.50", "9" * 20, "01", True, "true", "x")
    assert (second.n_2, second.q, second.N, second.yes, third.both, fourth.both) == (-3, 8.25, 't " 1 true', False, "true", "1")


def test_typed_records_take_each_record_apart_once(spark):
    fields = spark.createDataFrame([(1, {"a": "7", "A": "x\"\n", "": "e", "_corrupt_record": "c", "b": None}), (2, {"a": "\x00true"}), (3, {})], "n int, fields map<string,string>")
    rows = typed_records(fields, [("a", "string"), ("A", "string"), ("", "string"), ("_corrupt_record", "string"), ("b", "bigint")], "n")
    assert [tuple(r) for r in rows.orderBy("n").select("n", "A", "a_2", "_", "_corrupt_record", "b").collect()] == [
        (1, "x\"\n", "7", "e", "c", None), (2, None, "true", None, None, None), (3, None, None, None, None, None)]
    assert "element_at" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_files_equal_their_tables(spark, data_dir, tmp_path):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    for name, separator, read in (("survey_names", ",", read_survey_names), ("label_mapping", "\t", read_label_mapping)):
        table = getattr(tables, name)
        order = table.columns[::-1] if name == "survey_names" else table.columns
        path = str(tmp_path / name)
        line = F.concat_ws(separator, *[F.coalesce(F.col(c), F.lit("")) for c in order])
        table.select(line).union(spark.createDataFrame([("no separator",), ("  ",)], "line string")).write.text(path)
        rows, rejected = read(spark, path)
        key = lambda r: json.dumps(list(r), default=str)
        assert sorted(map(key, rows.collect())) == sorted(map(key, table.collect()))
        assert [r.line for r in rejected.collect()] == ["no separator"]


def test_xml_records_of_any_tag(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<survey><radio label='A'><title>One</title><n>3</n></radio><b><radio label='B'><n>4</n></radio></b><text label='C'/></survey>")
    rows = read_xml_records(spark, str(tmp_path / "a.xml"), "radio")
    assert dict(rows.dtypes) == {"_label": "string", "title": "string", "n": "bigint"}
    assert sorted((r._label, r.title, r.n) for r in rows.collect()) == [("A", "One", 3), ("B", None, 4)]
    (tmp_path / "b.xml").write_text("<survey><radio><n>1</n></radio><radio><n>2</m></radio></survey>")
    damaged = read_xml_records(spark, str(tmp_path / "b.xml"), "radio", "n long, _corrupt_record string").collect()
    assert [r.n for r in damaged] == [1, None] and "2</m>" in damaged[1]._corrupt_record
