"""Change audit between consecutive questionnaire versions."""

from __future__ import annotations

from golden import T0
from golden import DEFINITION_V2, DOC_PATH, definition_v10

from quire.operators import audit as A
from quire.plans import audit, definitions, publish


def _two_versions(landing):
    landing.docs([(1, DOC_PATH, DEFINITION_V2, T0),
                  (2, "/landing/surveys/s1/surveyxml/s1_v10.xml", definition_v10(), T0)])
    landing.names([("s1", "Travel")])
    return landing.folder


def _lines(df):
    return {f"({r.qlabel},{r.change_type}),{r.detail or ''}" for r in df.collect()}


def test_audit_golden_case(spark, landing):
    folder = _two_versions(landing)
    changes = audit.build_change_audit(spark, folder)
    lines = _lines(changes)
    expected = {
        "(Q14,Question added),New",
        "(Q12,Question deleted),Seconds",
        "(Q12,Question reinstated),Seconds",
        "(Q2,Question text changed),Title - from <Rate> to <Score>",
        "(Q9,Question type changed),Question Type - from <number> to <checkbox>",
        "(Q5,Question hidden),Area",
        "(Q7,Row added),Leisure",
        "(Q8,Column hidden),AM",
        "(Q-1,Response text changed),Old Value : <9>  New Value : <8> ",
        "(Q4,Response option added),Old Value : <null>  New Value : <2> ",
    }
    assert expected <= lines
    assert {(r.old_version, r.new_version) for r in changes.collect()} == {(2, 10)}
    # The added question's row is not reported separately.
    assert not any(line.startswith("(Q14,Row added)") for line in lines)
    # A change to plain text is not a type change.
    assert not any(line.startswith("(Q11,Question type changed)") for line in lines)


def test_strict_mode_drops_lenient_findings(spark, landing):
    folder = _two_versions(landing)
    lines = _lines(audit.build_change_audit(spark, folder, strict=True))
    assert "(Q12,Question reinstated),Seconds" not in lines
    assert "(Q5,Question hidden),Area" not in lines
    assert "(Q2,Question text changed),Title - from <Rate> to <Score>" in lines


def test_version_against_itself_gives_nothing(spark, landing):
    folder = _two_versions(landing)
    from pyspark.sql import functions as F
    cb = definitions.build_codebook(spark, folder).where("version = 'v2'")
    twin = cb.withColumn("version", F.lit("v3"))
    assert A.change_records(cb.unionByName(twin)).count() == 0


def test_swapping_versions_swaps_added_and_deleted(spark, landing):
    from pyspark.sql import functions as F
    folder = _two_versions(landing)
    cb = definitions.build_codebook(spark, folder)
    swapped = cb.withColumn("version", F.when(F.col("version") == "v2", "v10").otherwise("v2"))
    fwd = A.change_records(cb)
    back = A.change_records(swapped)
    added = {r.qlabel for r in fwd.where("change_type = 'Question added'").collect()}
    deleted_back = {r.qlabel for r in back.where("change_type = 'Question deleted'").collect()}
    assert added == deleted_back == {"Q14"}


def test_audit_text_one_file_per_pair(spark, landing, tmp_path):
    import glob
    folder = _two_versions(landing)
    out = str(tmp_path / "audit")
    back = publish.write_audit_text(spark, folder, out)
    files = [f for f in glob.glob(f"{out}/**/*.txt", recursive=True)]
    assert len(files) == 1
    assert "(Q2,Question text changed),Title - from <Rate> to <Score>" in {r.line for r in back.collect()}


def test_version_pairs_sort_numerically(spark, landing):
    docs = [(i, f"/landing/surveys/s1/surveyxml/s1_v{v}.xml", DEFINITION_V2.replace('version="2"', f'version="{v}"'), T0)
            for i, v in enumerate((2, 10, 9))]
    landing.docs(docs)
    landing.names([("s1", "Travel")])
    got = sorted((r.old_version, r.new_version) for r in audit.version_pairs(spark, landing.folder).collect())
    assert got == [(2, 9), (9, 10)]
