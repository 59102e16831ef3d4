"""Versions named in definition file paths and survey folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files directly inside a survey's definition or response folder; deeper folders such as
# ``surveyxml/processed/`` hold consumed copies and are not read.
DEFINITION_PATH = r"^/landing/surveys/([^/]+)/surveyxml/[^/]+$"
RESPONSE_PATH = r"^/landing/surveys/([^/]+)/data/[^/]+$"
SURVEY_FOLDER = r"^/landing/surveys/([^/]+)/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def survey_from_path(path) -> Column:
    """The survey folder name, leading zeros kept."""
    return F.regexp_extract(_col(path), SURVEY_FOLDER, 1)


def is_definition_path(path) -> Column:
    return _col(path).rlike(DEFINITION_PATH)


def is_response_path(path) -> Column:
    return _col(path).rlike(RESPONSE_PATH)


def version_from_file_name(path) -> Column:
    """n for a name ending in ``_v<n>.<ext>``, 1 for ``_v.<ext>``, else NULL."""
    path = _col(path)
    numbered = F.regexp_extract(path, r"_v([0-9]+)\.[^./]+$", 1)
    bare = path.rlike(r"_v\.[^./]+$")
    return F.when(numbered != "", numbered.try_cast("int")).when(bare, F.lit(1))
