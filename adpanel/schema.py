"""Declared schemas of the input tables and output shaping.

Reading with a declared schema keeps scans cheap (no inference pass) and
makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measures carried by every release line, in workbook order.
LEVELS = ["level_a", "level_b", "level_c", "level_d"]
STATUS = ["male_crim", "male_non_crim", "female_crim", "female_non_crim"]
THREAT = ["threat_1", "threat_2", "threat_3", "threat_none"]
BREAKDOWNS = LEVELS + STATUS + THREAT
MEASURES = ["alos"] + BREAKDOWNS + ["mandatory", "guaranteed_minimum"]
DESCRIPTIVE = ["name", "address", "city", "state", "zip", "aor", "type_detailed"]

_MEASURE_DDL = ", ".join(f"{m} double" for m in MEASURES)
_DESCRIPTIVE_DDL = ", ".join(f"{c} string" for c in DESCRIPTIVE)

SCHEMAS: dict[str, str] = {
    "facility_reports": (
        "source_file string, row_idx int, pull_date date, loaded_at timestamp, "
        f"{_DESCRIPTIVE_DDL}, {_MEASURE_DDL}"
    ),
    "sheet_rows": (
        "file_name string, sheet_idx int, sheet_name string, row_idx int, cells array<string>"
    ),
    "release_files": (
        "file_name string, modified_at timestamp, n_bytes bigint, sheet_names array<string>"
    ),
    "workbook_files": "file_name string, content binary",
    "code_registry": "detloc string, name string, address string, city string, state string",
    "operators": (
        "detloc string, name string, owner string, operator string, institutional_type string"
    ),
    "locations": (
        "name string, address string, city string, state string, zip string, "
        "latitude double, longitude double"
    ),
    "contract_files": (
        "file_name string, entry_type string, size_label string, contributor string, "
        "download_url string"
    ),
    "prior_index": (
        "name string, city string, state string, zip string, detloc string, filename string, "
        "latest_update string, current_interval_adp bigint"
    ),
    "correction_rules": (
        "rule_id bigint, kind string, stage int, priority int, name string, address string, "
        "city string, state string, code string, pull_date date, adp_below double, "
        "measure string, value double, field string"
    ),
}

# Columns of a typed release line as produced from a workbook grid.
INGESTED_DDL = f"file_name string, row_idx int, pull_date date, {_DESCRIPTIVE_DDL}, {_MEASURE_DDL}"


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns named in a DDL string, in that order."""
    cols = []
    for part in _split_ddl(ddl):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (types may nest)."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts
