"""Questionnaire version and revision stamp carried in a respondent's ``markers`` field.

The first comma-separated marker is normally ``<revision stamp>_v<version>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version assumed when a marker carries none, and the stamp used when there is no
# revision stamp; the floor for the floored version variant is 26.
DEFAULT_VERSION = "v1"
DEFAULT_REVISION = "v26"
VERSION_FLOOR = 26


def first_marker(markers) -> Column:
    markers = F.col(markers) if isinstance(markers, str) else markers
    return F.substring_index(markers, ",", 1)


def marker_version(markers) -> Column:
    """Text after the last ``_`` of the first marker; ``v1`` when there is none."""
    m = first_marker(markers)
    return F.when(m.isNull() | (m == "") | ~m.contains("_"), F.lit(DEFAULT_VERSION)) \
        .otherwise(F.substring_index(m, "_", -1))


def marker_revision(markers, default: str = DEFAULT_REVISION) -> Column:
    """The whole first marker when it contains ``_``, else the default stamp."""
    m = first_marker(markers)
    return F.when(m.contains("_"), m).otherwise(F.lit(default))


def marker_version_floor(markers, floor: int = VERSION_FLOOR) -> Column:
    """The marker version, raised to ``v<floor>`` when lower or not a number."""
    v = marker_version(markers)
    n = version_number(v)
    return F.when(n.isNull() | (n < floor), F.lit(f"v{floor}")).otherwise(v)


def version_number(version) -> Column:
    """The integer of a ``v<digits>`` version text, NULL for anything else."""
    version = F.col(version) if isinstance(version, str) else version
    digits = F.regexp_extract(version, r"^v([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))
