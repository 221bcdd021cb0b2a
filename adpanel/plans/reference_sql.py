"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a standalone query over the input tables registered as
views under their own names.  The statements are written independently of
the Spark plans, straight from the definitions, and the test suite runs
them on DuckDB and compares the rows with the Spark results.
"""

from __future__ import annotations

from adpanel.schema import BREAKDOWNS, DESCRIPTIVE, LEVELS, MEASURES, STATUS, THREAT

_BLANKS = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"


def _trim(x: str) -> str:
    return f"trim({x}, {_BLANKS})"


def _title(x: str) -> str:
    """Title case of trimmed text: upper-case a letter at the start or after
    a space, '-', '/' or '('; lower-case the rest."""
    t = f"lower({_trim(x)})"
    return (
        f"array_to_string(list_transform(string_split({t}, ''), lambda c, i: "
        f"CASE WHEN i = 1 OR string_split({t}, '')[i - 1] IN (' ', '-', '/', '(') "
        f"THEN upper(c) ELSE c END), '')"
    )


def _key(x: str) -> str:
    return f"upper({_trim(x)})"


def _sum0(cols) -> str:
    return " + ".join(f"coalesce({c}, 0.0)" for c in cols)


def _totals(prefix: str = "") -> str:
    return (
        f"{_sum0(LEVELS)} AS adp_sec, {_sum0(STATUS)} AS adp_gen, {_sum0(THREAT)} AS adp_threat, "
        f"({_sum0(LEVELS)} + {_sum0(STATUS)} + {_sum0(THREAT)}) / 3 AS adp_any, "
        f"CASE WHEN ({_sum0(LEVELS)} + {_sum0(STATUS)} + {_sum0(THREAT)}) / 3 = 0 AND male_crim IS NULL "
        f"THEN NULL ELSE ({_sum0(LEVELS)} + {_sum0(STATUS)} + {_sum0(THREAT)}) / 3 END AS adp_total"
    )


_FISCAL_START = (
    "make_date(CAST(year(pull_date) AS INTEGER) - CASE WHEN month(pull_date) >= 10 THEN 0 ELSE 1 END, 10, 1)"
)
_FISCAL_DAY = f"CAST(date_diff('day', {_FISCAL_START}, pull_date) + 1 AS INTEGER)"

_OTHER = [c for c in DESCRIPTIVE if c not in ("name", "address", "city", "state")]

# Stored lines, identities, crosswalk and resolved lines.
RESOLUTION_CTES = f"""
lines AS (
  SELECT * FROM facility_reports
  QUALIFY row_number() OVER (PARTITION BY source_file, row_idx ORDER BY loaded_at) = 1
),
ids AS (
  SELECT DISTINCT name AS raw_name, address AS raw_address, city AS raw_city, state AS raw_state,
         {_title('name')} AS name, {_title('address')} AS address, {_title('city')} AS city, state
  FROM facility_reports
),
ident AS (SELECT DISTINCT name, address, city, state FROM ids),
reg AS (
  SELECT detloc, {_title('name')} AS registry_name, {_key('address')} AS ka, {_key('city')} AS kc,
         {_key('state')} AS ks
  FROM code_registry
),
matches AS (
  SELECT i.name, i.address, i.city, i.state, r.detloc, r.registry_name
  FROM ident i LEFT JOIN reg r
    ON {_key('i.address')} = r.ka AND {_key('i.city')} = r.kc AND {_key('i.state')} = r.ks
),
override_hits AS (
  SELECT i.name, i.address, i.city, i.state, o.rule_id, o.code, o.stage, o.priority,
         row_number() OVER (PARTITION BY i.name, i.address, i.city, i.state
                            ORDER BY o.stage DESC, o.priority, o.rule_id) AS rn
  FROM ident i JOIN correction_rules o ON o.kind = 'override'
   AND (o.name IS NULL OR {_key('o.name')} = {_key('i.name')})
   AND (o.address IS NULL OR {_key('o.address')} = {_key('i.address')})
   AND (o.city IS NULL OR {_key('o.city')} = {_key('i.city')})
   AND (o.state IS NULL OR {_key('o.state')} = {_key('i.state')})
),
winners AS (SELECT * FROM override_hits WHERE rn = 1),
pre_deny AS (
  SELECT m.name, m.address, m.city, m.state, coalesce(w.code, m.detloc) AS detloc, m.registry_name,
         w.code IS NOT NULL AS overridden
  FROM matches m LEFT JOIN winners w
    ON m.name = w.name AND m.address IS NOT DISTINCT FROM w.address AND m.city = w.city
   AND m.state IS NOT DISTINCT FROM w.state
),
deny AS (
  SELECT rule_id, field,
         {_key("CASE field WHEN 'detloc' THEN code WHEN 'address' THEN address WHEN 'city' THEN city WHEN 'registry_name' THEN name END")} AS v
  FROM correction_rules WHERE kind = 'deny'
),
kept AS (
  SELECT * FROM pre_deny p WHERE NOT EXISTS (
    SELECT 1 FROM deny d WHERE (d.field = 'detloc' AND d.v = {_key('p.detloc')})
       OR (d.field = 'address' AND d.v = {_key('p.address')})
       OR (d.field = 'city' AND d.v = {_key('p.city')})
       OR (d.field = 'registry_name' AND d.v = {_key('p.registry_name')}))
),
crosswalk AS (
  SELECT name, address, city, state, detloc, min(registry_name) AS registry_name,
         bool_or(overridden) AS overridden
  FROM kept GROUP BY name, address, city, state, detloc
),
codes AS (
  SELECT i.*, c.detloc,
         CAST(count(c.detloc) OVER (PARTITION BY i.raw_name, i.raw_address, i.raw_city, i.raw_state) AS INTEGER)
           AS codes_for_row
  FROM ids i LEFT JOIN crosswalk c
    ON i.name = c.name AND i.address IS NOT DISTINCT FROM c.address AND i.city = c.city
   AND i.state IS NOT DISTINCT FROM c.state
),
resolved AS (
  SELECT l.source_file, l.row_idx, l.pull_date, l.loaded_at, {", ".join("l." + c for c in _OTHER + MEASURES)},
         k.raw_name, k.raw_address, k.raw_city, k.raw_state, k.name, k.address, k.city, k.state, k.detloc,
         k.codes_for_row
  FROM lines l JOIN codes k
    ON l.name IS NOT DISTINCT FROM k.raw_name AND l.address IS NOT DISTINCT FROM k.raw_address
   AND l.city IS NOT DISTINCT FROM k.raw_city AND l.state IS NOT DISTINCT FROM k.raw_state
)"""

_EXCLUDED = f"""EXISTS (
    SELECT 1 FROM correction_rules x WHERE x.kind = 'exclude' AND {_key('x.name')} = {_key('r.name')}
      AND x.pull_date = r.pull_date AND (x.adp_below IS NULL OR r.adp_total < x.adp_below))"""


def _patched(m: str) -> str:
    return (
        f"coalesce((SELECT arg_min(p.value, p.rule_id) FROM correction_rules p WHERE p.kind = 'patch' "
        f"AND p.measure = '{m}' AND {_key('p.name')} = {_key('r.name')} AND p.pull_date = r.pull_date), r.{m})"
        f" AS {m}"
    )


_CONTENT = ["detloc", "pull_date", "raw_name", "raw_address", "raw_city", "raw_state"] + _OTHER + MEASURES

# The total interval series (with fallback diagnostics).
TOTAL_CTES = RESOLUTION_CTES + f""",
with_totals AS (SELECT *, {_totals()} FROM resolved),
in_window AS (
  SELECT * FROM with_totals r
  WHERE detloc IS NOT NULL AND pull_date > DATE '2023-09-30' AND pull_date <> DATE '2025-07-07'
    AND NOT {_EXCLUDED}
),
patched AS (
  SELECT source_file, row_idx, detloc, pull_date, name, address, city, state, raw_name, raw_address, raw_city,
         raw_state, {", ".join(_OTHER)}, {", ".join(_patched(m) for m in MEASURES)}
  FROM in_window r
),
repatched AS (SELECT *, {_totals()} FROM patched),
total_rows AS (
  SELECT *, adp_total AS adp, {_FISCAL_DAY} AS fiscal_year_day FROM repatched
  QUALIFY row_number() OVER (PARTITION BY {", ".join(_CONTENT)} ORDER BY source_file, row_idx) = 1
),
neighbours AS (
  SELECT *, adp * fiscal_year_day AS cumulative,
         lag(pull_date) OVER w AS prev_date, lead(pull_date) OVER w AS next_date,
         lag(adp * fiscal_year_day) OVER w AS prev_cum, lead(adp * fiscal_year_day) OVER w AS next_cum
  FROM total_rows
  WINDOW w AS (PARTITION BY detloc ORDER BY pull_date, source_file, row_idx)
),
rated AS (
  SELECT *,
         CASE WHEN prev_date IS NULL THEN 0.0 ELSE cumulative - prev_cum END AS diff_lag,
         date_diff('day', prev_date, pull_date) AS back_days
  FROM neighbours
),
total AS (
  SELECT *,
         CASE WHEN back_days = 0 THEN NULL ELSE diff_lag / back_days END AS rate,
         CASE WHEN (CASE WHEN back_days = 0 THEN NULL ELSE diff_lag / back_days END) > 1e-9
              THEN diff_lag / back_days ELSE adp END AS backward_adp,
         CASE WHEN date_diff('day', prev_date, next_date) = 0 THEN NULL
              ELSE (next_cum - prev_cum) / date_diff('day', prev_date, next_date) END AS central_adp
  FROM rated
)"""

TOTAL_INTERVAL_SERIES = f"""WITH {TOTAL_CTES}
SELECT detloc, pull_date, source_file, row_idx, name, adp, cumulative, backward_adp, central_adp FROM total"""

LATEST_SNAPSHOT = f"""WITH {TOTAL_CTES}
SELECT detloc, pull_date, source_file, row_idx, name, adp, backward_adp, central_adp FROM total
WHERE pull_date = (SELECT max(pull_date) FROM total)"""

REPORTING_GAP = f"""WITH {TOTAL_CTES}
SELECT detloc, pull_date, source_file, row_idx, backward_adp - adp AS diff_back, central_adp - adp AS diff_central,
       CASE WHEN adp = 0 THEN NULL ELSE (backward_adp - adp) / adp END AS pct_diff_back
FROM total"""

PEER_AVERAGES = f"""WITH {TOTAL_CTES}
SELECT pull_date,
       count(*) FILTER (WHERE alos IS NULL OR backward_adp IS NULL) AS na_count,
       count(*) FILTER (WHERE alos IS NOT NULL AND backward_adp IS NOT NULL) AS n_used,
       CAST(round_even(avg(alos) FILTER (WHERE alos IS NOT NULL AND backward_adp IS NOT NULL), 2) AS DOUBLE) AS mean_alos,
       CAST(round_even(avg(backward_adp) FILTER (WHERE alos IS NOT NULL AND backward_adp IS NOT NULL), 2) AS DOUBLE) AS mean_adp
FROM total GROUP BY pull_date"""

QUADRANTS = f"""WITH {TOTAL_CTES},
peers AS (
  SELECT pull_date,
         CAST(round_even(avg(alos), 2) AS DOUBLE) AS mean_alos,
         CAST(round_even(avg(backward_adp), 2) AS DOUBLE) AS mean_adp
  FROM total WHERE alos IS NOT NULL AND backward_adp IS NOT NULL GROUP BY pull_date
)
SELECT t.detloc, t.pull_date, t.source_file, t.row_idx, t.alos, t.backward_adp,
       CASE WHEN t.alos < p.mean_alos AND t.backward_adp > p.mean_adp THEN 'Q1'
            WHEN t.alos > p.mean_alos AND t.backward_adp > p.mean_adp THEN 'Q2'
            WHEN t.alos < p.mean_alos AND t.backward_adp < p.mean_adp THEN 'Q3'
            WHEN t.alos > p.mean_alos AND t.backward_adp < p.mean_adp THEN 'Q4' END AS quadrant
FROM total t JOIN peers p USING (pull_date)
WHERE t.alos IS NOT NULL AND t.backward_adp IS NOT NULL"""

LAST_N_RELEASES = f"""WITH {TOTAL_CTES}
SELECT CAST(row_number() OVER (ORDER BY pull_date DESC) AS INTEGER) AS position, pull_date
FROM (SELECT DISTINCT pull_date FROM total) ORDER BY pull_date DESC LIMIT 2"""

TOP_BED_DAYS = f"""WITH {TOTAL_CTES}
SELECT CAST(row_number() OVER (ORDER BY cumulative DESC, detloc, source_file, row_idx) AS INTEGER) AS rank,
       detloc, name, cumulative
FROM total WHERE pull_date = (SELECT max(pull_date) FROM total) AND cumulative IS NOT NULL
ORDER BY cumulative DESC, detloc, source_file, row_idx LIMIT 12"""

SCALE_BOUNDS = f"""WITH {TOTAL_CTES},
peaks AS (SELECT detloc, max(greatest(adp, backward_adp)) AS peak FROM total GROUP BY detloc)
SELECT detloc, peak,
       coalesce(CAST(round_even(CAST(peak + 50 AS DECIMAL(38, 10)), -2) AS DOUBLE), 200.0) AS standard,
       greatest(300.0, CAST(round_even(CAST(peak * 1.2 AS DECIMAL(38, 10)), -2) AS DOUBLE)) AS special,
       greatest(100.0, coalesce(CAST(round_even(CAST(peak + 50 AS DECIMAL(38, 10)), -2) AS DOUBLE), 200.0))
         AS mandatory
FROM peaks"""

CATEGORY_TOTALS = f"""WITH lines AS (
  SELECT * FROM facility_reports
  QUALIFY row_number() OVER (PARTITION BY source_file, row_idx ORDER BY loaded_at) = 1
)
SELECT source_file, row_idx, pull_date, {_totals()} FROM lines"""

FISCAL_CALENDAR = f"""SELECT pull_date, {_FISCAL_START} AS fiscal_start, {_FISCAL_DAY} AS fiscal_year_day,
       'FY' || CAST(CAST(year(pull_date) AS INTEGER) + CASE WHEN month(pull_date) >= 10 THEN 1 ELSE 0 END - 2000 AS VARCHAR) AS fy
FROM (SELECT DISTINCT pull_date FROM facility_reports WHERE pull_date IS NOT NULL)"""

BUILD_CROSSWALK = f"""WITH {RESOLUTION_CTES}
SELECT name, address, city, state, detloc, registry_name, overridden FROM crosswalk"""

RESOLVE_CODES = f"""WITH {RESOLUTION_CTES}
SELECT source_file, row_idx, pull_date, name, city, state, detloc, codes_for_row FROM resolved"""

STORED_RELEASE_SUMMARY = f"""SELECT pull_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT {_key('name')}) AS name_count, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       CASE WHEN pull_date IS NULL THEN NULL
            ELSE epoch(min(loaded_at)) - epoch(CAST(pull_date AS TIMESTAMPTZ)) > 14 * 86400 END AS late
FROM facility_reports GROUP BY pull_date"""

NEW_NAMES = f"""WITH recent AS (
  SELECT {_key('name')} AS name, pull_date FROM facility_reports WHERE pull_date > DATE '2023-09-30'
), latest AS (SELECT max(pull_date) AS d FROM facility_reports)
SELECT DISTINCT name FROM recent, latest WHERE pull_date = latest.d
EXCEPT
SELECT DISTINCT name FROM recent, latest WHERE pull_date < latest.d"""

CONTRACT_LISTING = r"""WITH parsed AS (
  SELECT *, regexp_extract(file_name, '^([A-Z]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(\([a-z]\))?\.pdf$', 1) AS detloc,
         regexp_extract(file_name, '^([A-Z]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(\([a-z]\))?\.pdf$', 2) AS d,
         nullif(regexp_extract(file_name, '^([A-Z]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(\([a-z]\))?\.pdf$', 3), '') AS suffix
  FROM contract_files
  WHERE entry_type = 'file' AND regexp_matches(file_name, '^([A-Z]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(\([a-z]\))?\.pdf$')
), dated AS (SELECT *, try_strptime(d, '%Y-%m-%d')::DATE AS contract_date FROM parsed)
SELECT detloc,
       CAST(row_number() OVER (PARTITION BY detloc ORDER BY contract_date DESC, suffix ASC NULLS LAST, file_name) AS INTEGER)
         AS position,
       contract_date, suffix, d || coalesce(suffix, '') AS label,
       'Contract - ' || d || coalesce(suffix, '') || ' - (' || coalesce(size_label, '') || ')'
         || CASE WHEN contributor IS NOT NULL AND contributor <> '' THEN ' — Contributor: ' || contributor ELSE '' END
         AS link_text,
       download_url
FROM dated WHERE contract_date IS NOT NULL"""


def _sub_rows_ctes() -> str:
    return RESOLUTION_CTES + f""",
with_totals AS (SELECT *, {_totals()} FROM resolved),
sub_rows AS (
  SELECT *, adp_any AS adp, {_FISCAL_DAY} AS fiscal_year_day FROM with_totals r
  WHERE detloc IS NOT NULL AND pull_date > DATE '2023-09-30' AND NOT {_EXCLUDED}
)"""


def _back(m: str) -> str:
    v = f"coalesce({m}, 0.0)"
    cum = f"({v} * fiscal_year_day)"
    rate = (
        f"(CASE WHEN date_diff('day', lag(pull_date) OVER w, pull_date) = 0 THEN NULL "
        f"ELSE ({cum} - lag({cum}) OVER w) / date_diff('day', lag(pull_date) OVER w, pull_date) END)"
    )
    return f"CASE WHEN {rate} > 1e-9 THEN {rate} ELSE {v} END"


_SUB_MEASURES = ["adp"] + LEVELS + STATUS
_W = "WINDOW w AS (PARTITION BY detloc ORDER BY pull_date, source_file, row_idx)"

SUBPOPULATION_INTERVAL_SERIES = f"""WITH {_sub_rows_ctes()}
SELECT detloc, pull_date, {", ".join(f"{_back(m)} AS {m}_back" for m in _SUB_MEASURES)}
FROM sub_rows {_W}"""


def _central(m: str, fallback: bool) -> str:
    v = f"coalesce({m}, 0.0)"
    cum = f"({v} * fiscal_year_day)"
    diff_back = f"(CASE WHEN {cum} - lag({cum}) OVER w >= 0 THEN {cum} - lag({cum}) OVER w END)"
    span = "date_diff('day', lag(pull_date) OVER w, lead(pull_date) OVER w)"
    central = f"(CASE WHEN {span} = 0 THEN NULL ELSE ({diff_back} + (lead({cum}) OVER w - {cum})) / {span} END)"
    kept = f"CASE WHEN {central} >= 0 THEN {central} END"
    return f"coalesce({kept}, {v})" if fallback else kept


MANDATORY_INTERVAL_SERIES = f"""WITH {_sub_rows_ctes()}
SELECT detloc, pull_date, coalesce(adp, 0.0) AS adp, {_back('adp')} AS adp_back, {_central('adp', False)} AS adp_central,
       coalesce(mandatory, 0.0) AS mandatory, {_back('mandatory')} AS mandatory_back,
       {_central('mandatory', True)} AS mandatory_central
FROM sub_rows {_W}"""


_LINES = """lines AS (
  SELECT * FROM facility_reports
  QUALIFY row_number() OVER (PARTITION BY source_file, row_idx ORDER BY loaded_at) = 1
)"""


def _all_null(cols) -> str:
    return "(" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


# Per line: the three family totals and whether each family is wholly blank.
_FAMILY_FLAGS = f"""{_LINES},
flagged AS (
  SELECT source_file, row_idx, pull_date, name, {_totals()},
         {_all_null(LEVELS)} AS b_levels, {_all_null(STATUS)} AS b_status, {_all_null(THREAT)} AS b_threat,
         {_all_null(MEASURES)} AS all_blank
  FROM lines
),
families AS (
  SELECT *,
         list_filter([CASE WHEN NOT b_levels THEN adp_sec END, CASE WHEN NOT b_status THEN adp_gen END,
                      CASE WHEN NOT b_threat THEN adp_threat END], lambda x: x IS NOT NULL) AS present,
         list_filter([CASE WHEN b_levels THEN 'levels' END, CASE WHEN b_status THEN 'status' END,
                      CASE WHEN b_threat THEN 'threat' END], lambda x: x IS NOT NULL) AS blank
  FROM flagged
)"""

# Lines whose non-blank family totals disagree by more than 1.0.
CATEGORY_AGREEMENT = f"""WITH {_FAMILY_FLAGS}
SELECT source_file, row_idx, pull_date, name, list_max(present) - list_min(present) AS spread,
       CAST(len(present) AS INTEGER) AS families, CAST(len(blank) AS INTEGER) AS blank_families
FROM families WHERE len(present) >= 2 AND list_max(present) - list_min(present) > 1.0"""

# Lines with at least one wholly blank breakdown family.
BLANK_MEASURE_ROWS = f"""WITH {_FAMILY_FLAGS}
SELECT source_file, row_idx, pull_date, name, blank AS blank_families, all_blank, adp_any, adp_total
FROM families WHERE len(blank) > 0"""

# Each cleaned facility name's first and last release over the whole history.
FIRST_SEEN = f"""WITH named AS (
  SELECT {_title('name')} AS name, pull_date FROM facility_reports WHERE pull_date IS NOT NULL
)
SELECT name, min(pull_date) AS first_date, max(pull_date) AS last_date, count(DISTINCT pull_date) AS releases,
       min(pull_date) = (SELECT max(pull_date) FROM named) AS new_in_latest
FROM named GROUP BY name"""

# Releases first loaded after some later release was loaded.
LATE_RELEASES = """WITH loads AS (
  SELECT pull_date, min(loaded_at) AS loaded FROM facility_reports WHERE pull_date IS NOT NULL GROUP BY pull_date
)
SELECT a.pull_date, a.loaded, count(*) AS later_count,
       CAST(floor((epoch(a.loaded) - epoch(CAST(a.pull_date AS TIMESTAMPTZ))) / 86400) AS INTEGER) AS lag_days
FROM loads a JOIN loads b ON b.pull_date > a.pull_date AND b.loaded < a.loaded
GROUP BY a.pull_date, a.loaded"""

# Codes with more than one resolved line for one release.
DUPLICATE_OBSERVATIONS = f"""WITH {RESOLUTION_CTES},
coded AS (SELECT * FROM resolved WHERE detloc IS NOT NULL AND pull_date IS NOT NULL),
counted AS (SELECT detloc, pull_date, count(*) AS rows FROM coded GROUP BY detloc, pull_date),
contents AS (
  SELECT DISTINCT detloc, pull_date, raw_name, raw_address, raw_city, raw_state, {", ".join(_OTHER + MEASURES)}
  FROM coded
),
distinct_counted AS (SELECT detloc, pull_date, count(*) AS distinct_rows FROM contents GROUP BY detloc, pull_date)
SELECT c.detloc, c.pull_date, c.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM counted c JOIN distinct_counted d USING (detloc, pull_date) WHERE c.rows > 1"""

# Registry addresses carrying more than one code, and whether any line reports there.
REGISTRY_CONFLICTS = f"""WITH reg AS (
  SELECT {_key('address')} AS address, {_key('city')} AS city, {_key('state')} AS state, detloc
  FROM code_registry WHERE address IS NOT NULL
), multi AS (
  SELECT address, city, state, list_sort(list(DISTINCT detloc)) AS codes
  FROM reg GROUP BY address, city, state HAVING count(DISTINCT detloc) > 1
), seen AS (
  SELECT DISTINCT {_key('address')} AS address, {_key('city')} AS city, {_key('state')} AS state FROM facility_reports
)
SELECT m.address, m.city, m.state, m.codes,
       EXISTS (SELECT 1 FROM seen s WHERE s.address = m.address AND s.city = m.city AND s.state = m.state) AS reported
FROM multi m"""


_SUB_ROWS = f"""sub_rows AS (
  SELECT *, adp_any AS adp FROM with_totals r
  WHERE detloc IS NOT NULL AND pull_date > DATE '2023-09-30' AND NOT {_EXCLUDED}
)"""

_ACTIVE = """active AS (
  SELECT DISTINCT name, detloc FROM total WHERE pull_date = (SELECT max(pull_date) FROM total) AND adp IS NOT NULL
)"""

# Name and code pairs in the latest release, with mandatory detainees or not.
ACTIVE_ENTITIES = f"""WITH {TOTAL_CTES}, {_SUB_ROWS}, {_ACTIVE}
SELECT a.name, a.detloc,
       EXISTS (SELECT 1 FROM sub_rows s WHERE s.detloc = a.detloc AND s.mandatory > 0
                 AND s.pull_date = (SELECT max(pull_date) FROM total)) AS has_mandatory
FROM active a"""

# Active name and code pairs seen on one release only.
SINGLE_APPEARANCE = f"""WITH {TOTAL_CTES}, {_ACTIVE},
pairs AS (SELECT name, detloc FROM total GROUP BY name, detloc HAVING count(DISTINCT pull_date) = 1)
SELECT p.name, p.detloc FROM pairs p JOIN active a ON p.name = a.name AND p.detloc = a.detloc"""

# Codes with a positive mandatory figure, and the first date of one.
EVER_POSITIVE = f"""WITH {_sub_rows_ctes()}
SELECT detloc, min(pull_date) AS first_date FROM sub_rows WHERE mandatory > 0 GROUP BY detloc"""

_LAST_TWO = """last_two AS (
  SELECT pull_date, row_number() OVER (ORDER BY pull_date DESC) AS k FROM (SELECT DISTINCT pull_date FROM total)
  QUALIFY k <= 2
)"""

# Codes present on both of the last two release dates.
BALANCED_PANEL = f"""WITH {TOTAL_CTES}, {_LAST_TWO}
SELECT detloc FROM total WHERE pull_date IN (SELECT pull_date FROM last_two)
GROUP BY detloc HAVING count(DISTINCT pull_date) = (SELECT count(*) FROM last_two)"""

_PIVOT = f"""{_LAST_TWO},
summed AS (
  SELECT detloc, name, pull_date, sum(coalesce(backward_adp, 0.0)) AS v FROM total
  WHERE pull_date IN (SELECT pull_date FROM last_two) GROUP BY detloc, name, pull_date
),
pivoted AS (
  SELECT detloc, name,
         max(v) FILTER (WHERE pull_date = (SELECT pull_date FROM last_two WHERE k = 2)) AS prev_value,
         max(v) FILTER (WHERE pull_date = (SELECT pull_date FROM last_two WHERE k = 1)) AS latest_value
  FROM summed GROUP BY detloc, name HAVING count(*) = 2
)"""

# Interval population of each code and name on the last two releases.
RELEASE_PIVOT = f"""WITH {TOTAL_CTES}, {_PIVOT}
SELECT detloc, name, prev_value, latest_value FROM pivoted"""

# Rises of more than 50 and more than 5 percent between the last two releases.
RELEASE_MOVERS = f"""WITH {TOTAL_CTES}, {_PIVOT}
SELECT detloc, name, prev_value, latest_value, latest_value - prev_value AS change,
       CASE WHEN prev_value = 0 THEN NULL ELSE (latest_value - prev_value) / prev_value * 100 END AS pct_change
FROM pivoted
WHERE latest_value - prev_value > 50
  AND CASE WHEN prev_value = 0 THEN NULL ELSE (latest_value - prev_value) / prev_value * 100 END > 5"""

_IDENTITY_COUNTS = """per_identity AS (
  SELECT name, address, city, state, count(DISTINCT detloc) AS code_count FROM crosswalk
  GROUP BY name, address, city, state
),
stored_rows AS (
  SELECT i.name, i.address, i.city, i.state, count(*) AS row_count, count(DISTINCT f.pull_date) AS release_count
  FROM facility_reports f JOIN ids i
    ON f.name IS NOT DISTINCT FROM i.raw_name AND f.address IS NOT DISTINCT FROM i.raw_address
   AND f.city IS NOT DISTINCT FROM i.raw_city AND f.state IS NOT DISTINCT FROM i.raw_state
  GROUP BY i.name, i.address, i.city, i.state
),
identity_counts AS (
  SELECT r.name, r.address, r.city, r.state, coalesce(c.code_count, 0) AS code_count, r.row_count, r.release_count
  FROM stored_rows r LEFT JOIN per_identity c
    ON c.name IS NOT DISTINCT FROM r.name AND c.address IS NOT DISTINCT FROM r.address
   AND c.city IS NOT DISTINCT FROM r.city AND c.state IS NOT DISTINCT FROM r.state
)"""

# Codes, stored rows and releases per observed identity.
IDENTITY_COUNTS = f"""WITH {RESOLUTION_CTES}, {_IDENTITY_COUNTS}
SELECT * FROM identity_counts"""

# How many identities carry each number of codes.
COUNT_HISTOGRAM = f"""WITH {RESOLUTION_CTES}, {_IDENTITY_COUNTS}
SELECT code_count, count(*) AS identities FROM identity_counts GROUP BY code_count"""

# Lines left without a code, per cleaned identity.
UNRESOLVED_CODES = f"""WITH {RESOLUTION_CTES}
SELECT name, address, city, state, count(*) AS row_count, min(pull_date) AS first_date, max(pull_date) AS last_date
FROM resolved WHERE detloc IS NULL GROUP BY name, address, city, state"""


# Stored rows equal in all but lineage and load time, kept once with their copy count.
DISTINCT_OBSERVATIONS = f"""SELECT source_file, row_idx, pull_date, name, city, copies FROM (
  SELECT *, count(*) OVER g AS copies,
         row_number() OVER (g ORDER BY source_file, row_idx, loaded_at) AS rn
  FROM facility_reports
  WINDOW g AS (PARTITION BY {", ".join(["pull_date"] + DESCRIPTIVE + MEASURES)})
) WHERE rn = 1"""

# Distinct lines that an exclude rule names, with the least matching rule.
EXCLUDE_OBSERVATIONS = f"""WITH {_LINES},
t AS (SELECT source_file, row_idx, pull_date, name, {_totals()} FROM lines)
SELECT t.source_file, t.row_idx, t.pull_date, t.name, min(x.rule_id) AS rule_id, t.adp_total AS adp
FROM t JOIN correction_rules x
  ON x.kind = 'exclude' AND {_key('x.name')} = {_key('t.name')} AND x.pull_date = t.pull_date
 AND (x.adp_below IS NULL OR t.adp_total < x.adp_below)
GROUP BY t.source_file, t.row_idx, t.pull_date, t.name, t.adp_total"""

_STORED_VALUE = "CASE p.measure " + " ".join(f"WHEN '{m}' THEN l.{m}" for m in MEASURES) + " END"

# Patched measures of distinct lines: stored and new value, least rule per measure.
PATCH_VALUES = f"""WITH {_LINES}
SELECT l.source_file, l.row_idx, l.pull_date, l.name, p.measure,
       arg_min({_STORED_VALUE}, p.rule_id) AS old_value, arg_min(p.value, p.rule_id) AS new_value
FROM lines l JOIN correction_rules p
  ON p.kind = 'patch' AND {_key('p.name')} = {_key('l.name')} AND p.pull_date = l.pull_date
WHERE p.measure IN ({", ".join(f"'{m}'" for m in MEASURES)})
GROUP BY l.source_file, l.row_idx, l.pull_date, l.name, p.measure"""

# Each code's last row of the total series.
LATEST_PER_ENTITY = f"""WITH {TOTAL_CTES}
SELECT detloc, pull_date, source_file, row_idx, name, state, zip, adp, backward_adp FROM total
QUALIFY row_number() OVER (PARTITION BY detloc
                           ORDER BY pull_date DESC, backward_adp DESC NULLS LAST, source_file, row_idx) = 1"""

# The twelve rows whose backward estimate most exceeds the reported average.
TOP_REPORTING_GAP = f"""WITH {TOTAL_CTES},
gaps AS (
  SELECT detloc, pull_date, source_file, row_idx,
         CASE WHEN adp = 0 THEN NULL ELSE (backward_adp - adp) / adp END AS pct_diff_back
  FROM total
)
SELECT CAST(row_number() OVER (ORDER BY pct_diff_back DESC, detloc, pull_date, source_file, row_idx) AS INTEGER)
         AS rank, detloc, pull_date, pct_diff_back
FROM gaps WHERE pct_diff_back IS NOT NULL
ORDER BY rank LIMIT 12"""

# One-row summary of the total series.
SERIES_SUMMARY = f"""WITH {TOTAL_CTES}
SELECT avg(backward_adp) AS mean_backward_adp, max(pull_date) AS latest_date, count(*) AS row_count,
       count(DISTINCT detloc) AS code_count
FROM total"""

# Previously indexed codes absent from the latest release.
STALE_ENTITIES = f"""WITH {TOTAL_CTES},
prior AS (SELECT detloc, min(name) AS name FROM prior_index WHERE detloc <> 'NOTES' GROUP BY detloc),
current_codes AS (SELECT DISTINCT detloc FROM total WHERE pull_date = (SELECT max(pull_date) FROM total)),
history AS (SELECT detloc, max(pull_date) AS last_date FROM total GROUP BY detloc)
SELECT p.detloc, p.name, h.last_date IS NOT NULL AS has_history, h.last_date
FROM prior p LEFT JOIN history h ON p.detloc = h.detloc
WHERE p.detloc NOT IN (SELECT detloc FROM current_codes)"""

# Each code's first subpopulation row (by lineage) at its last date.
_LATEST_SUB = f"""{_sub_rows_ctes()},
sub AS (
  SELECT detloc, pull_date, source_file, row_idx,
         {", ".join(f"{_back(m)} AS {m}_back" for m in ["adp"] + LEVELS + STATUS)}
  FROM sub_rows {_W}
),
latest_sub AS (
  SELECT * FROM sub
  QUALIFY row_number() OVER (PARTITION BY detloc ORDER BY pull_date DESC, source_file, row_idx) = 1
)"""

# Latest interval population per security level, rounded, zero levels left out.
CLASSIFICATION_BREAKDOWN = f"""WITH {_LATEST_SUB},
levels AS (
  {" UNION ALL ".join(
      f"SELECT detloc, pull_date, '{chr(65 + i)}' AS level, {i + 1} AS ordinal, "
      f"CAST(round_even({m}_back, 0) AS DOUBLE) AS count FROM latest_sub"
      for i, m in enumerate(LEVELS))}
)
SELECT detloc, pull_date, level, CAST(ordinal AS INTEGER) AS ordinal, count FROM levels WHERE count > 0"""

# Latest male, female, criminal and non-criminal totals, summed before rounding.
MARGINAL_TOTALS = f"""WITH {_LATEST_SUB}
SELECT detloc,
       CAST(round_even(male_crim_back + male_non_crim_back, 0) AS DOUBLE) AS male,
       CAST(round_even(female_crim_back + female_non_crim_back, 0) AS DOUBLE) AS female,
       CAST(round_even(male_crim_back + female_crim_back, 0) AS DOUBLE) AS criminal,
       CAST(round_even(male_non_crim_back + female_non_crim_back, 0) AS DOUBLE) AS non_criminal
FROM latest_sub"""


_PREV_FISCAL_START = _FISCAL_START.replace("pull_date", "prev_date")
_FY = ("'FY' || CAST(CAST(year(pull_date) AS INTEGER) + CASE WHEN month(pull_date) >= 10 THEN 1 ELSE 0 END - 2000 "
       "AS VARCHAR)")

# Total-series rows that fell back to the reported average, with the first reason that applies.
INTERVAL_IRREGULARITIES = f"""WITH {TOTAL_CTES},
reasons AS (
  SELECT *, CASE WHEN rate > 1e-9 THEN NULL
                 WHEN prev_date IS NULL THEN 'first_row'
                 WHEN prev_date = pull_date THEN 'same_date'
                 WHEN cumulative IS NULL OR prev_cum IS NULL THEN 'missing_value'
                 WHEN {_FISCAL_START} <> {_PREV_FISCAL_START} THEN 'fiscal_reset'
                 WHEN abs(rate) <= 1e-9 THEN 'zero_flow'
                 ELSE 'negative_flow' END AS reason
  FROM total
)
SELECT detloc, pull_date, source_file, row_idx, adp, backward_adp, reason FROM reasons WHERE reason IS NOT NULL"""

# Rates computed across a fiscal-year start.
MISSED_FISCAL_RESET = f"""WITH {TOTAL_CTES}
SELECT detloc, pull_date, source_file, row_idx, prev_date, backward_adp FROM total
WHERE prev_date IS NOT NULL AND {_FISCAL_START} <> {_PREV_FISCAL_START} AND rate > 1e-9"""

_BOUNDS = """dated AS (SELECT DISTINCT detloc, pull_date FROM total),
bounds AS (
  SELECT detloc, pull_date,
         CASE WHEN pull_date = DATE '2023-10-10' THEN DATE '2023-10-01'
              ELSE coalesce(lag(pull_date) OVER w, CAST(pull_date - INTERVAL 14 DAY AS DATE)) END AS last_date,
         CASE WHEN pull_date = DATE '2025-07-21' THEN DATE '2025-08-05'
              ELSE coalesce(lead(pull_date) OVER w,
                            CAST((SELECT max(pull_date) FROM total) + INTERVAL 14 DAY AS DATE)) END AS next_date,
         """ + _FY + """ AS fy
  FROM dated WINDOW w AS (PARTITION BY detloc ORDER BY pull_date)
)"""

# Chart interval of every code and release date.
INTERVAL_BOUNDS = f"""WITH {TOTAL_CTES}, {_BOUNDS}
SELECT detloc, pull_date, last_date, next_date, fy FROM bounds"""

# Latest interval population per sex-by-criminality group, summed then rounded.
STATUS_BREAKDOWN = f"""WITH {_LATEST_SUB},
last_rows AS (SELECT * FROM sub QUALIFY pull_date = max(pull_date) OVER (PARTITION BY detloc)),
sums AS (SELECT detloc, {", ".join(f"sum({m}_back) AS {m}" for m in STATUS)} FROM last_rows GROUP BY detloc),
groups AS (
  {" UNION ALL ".join(f"SELECT detloc, '{m}' AS grp, CAST(round_even({m}, 0) AS DOUBLE) AS count FROM sums"
                      for m in STATUS)}
)
SELECT detloc, grp AS "group", count FROM groups WHERE count > 0"""

# Interval population split into mandatory and discretionary parts.
MANDATORY_SPLIT = f"""WITH {TOTAL_CTES}, {_SUB_ROWS},
mand AS (SELECT detloc, pull_date, source_file, row_idx, {_back('mandatory')} AS part
         FROM (SELECT *, {_FISCAL_DAY} AS fiscal_year_day FROM sub_rows) {_W}),
mand_first AS (
  SELECT detloc, pull_date, part FROM mand
  QUALIFY row_number() OVER (PARTITION BY detloc, pull_date ORDER BY source_file, row_idx) = 1
),
total_first AS (
  SELECT detloc, pull_date, backward_adp AS total FROM total
  QUALIFY row_number() OVER (PARTITION BY detloc, pull_date ORDER BY source_file, row_idx) = 1
),
{_BOUNDS},
split AS (
  SELECT t.detloc, t.pull_date, t.total,
         CASE WHEN m.part IS NULL OR m.part > t.total THEN t.total ELSE m.part END AS mandatory,
         m.part IS NULL AS part_missing
  FROM total_first t LEFT JOIN mand_first m ON t.detloc = m.detloc AND t.pull_date = m.pull_date
  WHERE t.total > 0
)
SELECT s.detloc, s.pull_date, s.total, s.mandatory, s.total - s.mandatory AS discretionary, s.part_missing,
       b.last_date AS start_date, b.fy
FROM split s JOIN bounds b ON s.detloc = b.detloc AND s.pull_date = b.pull_date"""


# Rounded reported and interval population at each code's last date, with its latest mandatory share.
HEADLINE_FIGURES = f"""WITH split AS ({MANDATORY_SPLIT}),
latest AS ({LATEST_PER_ENTITY}),
last_split AS (SELECT * FROM split QUALIFY pull_date = max(pull_date) OVER (PARTITION BY detloc))
SELECT l.detloc, l.pull_date, CAST(round_even(l.adp, 0) AS DOUBLE) AS reported,
       CAST(round_even(l.backward_adp, 0) AS DOUBLE) AS interval, m.pull_date AS mandatory_date,
       CAST(round_even(m.mandatory, 0) AS DOUBLE) AS mandatory,
       CAST(round_even(m.mandatory / m.total * 100, 1) AS DOUBLE) AS mandatory_share
FROM latest l LEFT JOIN last_split m ON l.detloc = m.detloc"""

# Each latest sex-by-criminality group as a share of the facility's rounded total.
COMPOSITION_SHARES = f"""WITH groups AS ({STATUS_BREAKDOWN}),
shares AS (SELECT *, count / sum(count) OVER (PARTITION BY detloc) * 100 AS percent FROM groups)
SELECT detloc, "group", count, percent, CASE WHEN percent > 10 THEN 'inside' ELSE 'outside' END AS position,
       printf('%.1f%%', round_even(percent, 1)) AS label,
       CAST(row_number() OVER (PARTITION BY detloc ORDER BY count DESC, "group") AS INTEGER) AS rank
FROM shares"""

# Subgroup figures blanked where the facility's interval population is below 15.
SUPPRESS_SMALL_CELLS = f"""WITH {_LATEST_SUB}
SELECT detloc, adp_back,
       {", ".join(f"CASE WHEN adp_back >= 15 THEN {m}_back END AS {m}_back" for m in LEVELS + STATUS)}
FROM latest_sub"""

# A code for every location name: the registry's, else the operator table's.
FALLBACK_LOOKUP = f"""WITH places AS (SELECT DISTINCT {_key('name')} AS name, {_key('city')} AS city FROM locations),
registry_codes AS (SELECT {_key('name')} AS name, min(detloc) AS detloc FROM code_registry GROUP BY 1),
operator_codes AS (SELECT {_key('name')} AS name, min(detloc) AS detloc FROM operators GROUP BY 1)
SELECT p.name, p.city, coalesce(r.detloc, o.detloc) AS detloc,
       CASE WHEN r.detloc IS NOT NULL THEN 'registry' WHEN o.detloc IS NOT NULL THEN 'operators' END AS source
FROM places p LEFT JOIN registry_codes r ON p.name = r.name LEFT JOIN operator_codes o ON p.name = o.name"""

_LATEST_KEYED = f"""latest AS (
  SELECT * FROM total
  QUALIFY row_number() OVER (PARTITION BY detloc
                             ORDER BY pull_date DESC, backward_adp DESC NULLS LAST, source_file, row_idx) = 1
),
keyed AS (SELECT detloc, name, raw_city, {_key('name')} AS kn, {_key('raw_city')} AS kc FROM latest)"""

# Current names shared by facilities in different cities, and the code of each pair.
RESOLVE_HOMONYMS = f"""WITH {TOTAL_CTES}, {_LATEST_KEYED},
homonyms AS (SELECT kn FROM keyed GROUP BY kn HAVING count(DISTINCT kc) > 1)
SELECT kn AS name, kc AS city, min(detloc) AS detloc, count(DISTINCT detloc) AS codes
FROM keyed WHERE kn IN (SELECT kn FROM homonyms) GROUP BY kn, kc"""

# Coordinates of each current facility, matched by name and, for shared names, by city.
_COORD_CTES = f"""{TOTAL_CTES}, {_LATEST_KEYED},
places AS (SELECT {_key('name')} AS kn, {_key('city')} AS kc, latitude, longitude FROM locations),
shared AS (SELECT kn FROM places GROUP BY kn HAVING count(DISTINCT kc) > 1),
matched AS (
  SELECT k.detloc, k.name, k.raw_city AS city, p.latitude, p.longitude FROM keyed k JOIN places p
    ON k.kn = p.kn AND (k.kn NOT IN (SELECT kn FROM shared) OR k.kc = p.kc)
  QUALIFY row_number() OVER (PARTITION BY k.detloc ORDER BY p.latitude NULLS LAST, p.longitude NULLS LAST) = 1
)"""

ATTACH_COORDINATES = f"""WITH {_COORD_CTES}
SELECT detloc, name, city, latitude, longitude FROM matched WHERE latitude IS NOT NULL"""

# Current facilities that receive no coordinates, and why.
MISSING_COORDINATES = f"""WITH {_COORD_CTES}
SELECT l.detloc, l.name, CASE WHEN m.detloc IS NULL THEN 'no_location' ELSE 'no_latitude' END AS reason
FROM latest l LEFT JOIN matched m ON l.detloc = m.detloc
WHERE m.detloc IS NULL OR m.latitude IS NULL"""

# The published facility index, after its fixed notes entry.
ENTITY_INDEX = f"""WITH {TOTAL_CTES},
latest AS (
  SELECT * FROM total
  QUALIFY row_number() OVER (PARTITION BY detloc
                             ORDER BY pull_date DESC, backward_adp DESC NULLS LAST, source_file, row_idx) = 1
),
entries AS (
  SELECT 1 AS part, upper(name) AS name, city, state, zip, detloc,
         replace(replace(upper(name), '/', '-'), ' ', '_') || '.html' AS filename,
         strftime(pull_date, '%Y-%m-%d') AS latest_update,
         CAST(round_even(backward_adp, 0) AS BIGINT) AS current_interval_adp
  FROM latest
  WHERE backward_adp IS NOT NULL
    AND (detloc IN (SELECT detloc FROM prior_index WHERE detloc <> 'NOTES')
         OR pull_date = (SELECT max(pull_date) FROM total))
  UNION ALL
  SELECT 0, '1 - NOTES ON DATA PROCESSING', 'Notes', 'US', '00000', 'NOTES', 'notes.html', NULL, NULL
)
SELECT CAST(row_number() OVER (ORDER BY part, name, detloc) - 1 AS INTEGER) AS position,
       name, city, state, zip, detloc, filename, latest_update, current_interval_adp
FROM entries"""

_ENRICHED = f"""idx AS ({ENTITY_INDEX}),
best_operator AS (
  SELECT detloc, owner, operator, institutional_type FROM operators
  QUALIFY row_number() OVER (
    PARTITION BY detloc
    ORDER BY CAST(owner IS NULL AS INTEGER) + CAST(operator IS NULL AS INTEGER)
               + CAST(institutional_type IS NULL AS INTEGER),
             owner NULLS LAST, operator NULLS LAST, institutional_type NULLS LAST) = 1
),
enriched AS (
  SELECT i.detloc, i.name, o.owner, o.operator, o.institutional_type
  FROM idx i LEFT JOIN best_operator o ON i.detloc = o.detloc
)"""

# Index entries with owner, operator and institutional type.
ENRICH_OPERATOR = f"""WITH {_ENRICHED}
SELECT * FROM enriched"""

# Index entries with no owner, operator or institutional type.
MISSING_OPERATOR = f"""WITH {_ENRICHED}
SELECT detloc, name FROM enriched
WHERE detloc <> 'NOTES' AND owner IS NULL AND operator IS NULL AND institutional_type IS NULL"""

# Index entries whose name another entry shares.
DUPLICATE_NAMES = f"""WITH idx AS ({ENTITY_INDEX})
SELECT detloc, name, city, count(*) OVER (PARTITION BY name) AS n_occurrences FROM idx
QUALIFY n_occurrences > 1"""


# Index entries new since the previous index.
INDEX_ADDITIONS = f"""WITH idx AS ({ENTITY_INDEX})
SELECT detloc, name, city, state, latest_update, current_interval_adp FROM idx
WHERE detloc <> 'NOTES' AND detloc NOT IN (SELECT detloc FROM prior_index)
  AND latest_update = (WITH {TOTAL_CTES} SELECT strftime(max(pull_date), '%Y-%m-%d') FROM total)"""

# One bar per code and release: bounds, height, reported average, fiscal label and gap ratio.
INTERVAL_CHART_DATA = f"""WITH {TOTAL_CTES}, {_BOUNDS},
first_rows AS (
  SELECT * FROM total
  QUALIFY row_number() OVER (PARTITION BY detloc, pull_date ORDER BY source_file, row_idx) = 1
)
SELECT b.detloc, b.pull_date, b.last_date, b.next_date, coalesce(f.backward_adp, 0.0) AS height,
       coalesce(f.adp, 0.0) AS reported, b.fy,
       CASE WHEN f.adp = 0 THEN NULL ELSE (f.backward_adp - f.adp) / f.adp END AS pct_diff_back
FROM bounds b JOIN first_rows f ON b.detloc = f.detloc AND b.pull_date = f.pull_date
WHERE f.adp IS NOT NULL"""

# The override rule that sets the code of each identity it touches.
APPLY_OVERRIDES = f"""WITH {RESOLUTION_CTES}
SELECT name, address, city, state, rule_id, code, stage, priority FROM winners"""

# Crosswalk rows (before the deny step) that deny rules remove, with the rule.
APPLY_DENYLIST = f"""WITH {RESOLUTION_CTES}
SELECT DISTINCT p.name, p.address, p.city, p.state, p.detloc, d.rule_id, d.field
FROM pre_deny p JOIN deny d
  ON (d.field = 'detloc' AND d.v = {_key('p.detloc')})
  OR (d.field = 'address' AND d.v = {_key('p.address')})
  OR (d.field = 'city' AND d.v = {_key('p.city')})
  OR (d.field = 'registry_name' AND d.v = {_key('p.registry_name')})"""

# Mandatory and discretionary bar segments for codes with any mandatory detention.
STACKED_CHART_DATA = f"""WITH split AS ({MANDATORY_SPLIT}),
mand AS ({MANDATORY_INTERVAL_SERIES}),
with_mandatory AS (SELECT DISTINCT detloc FROM mand WHERE mandatory_back > 0)
SELECT detloc, pull_date, 'mandatory' AS segment, 0.0 AS y_low, mandatory AS y_high, start_date, fy
FROM split WHERE detloc IN (SELECT detloc FROM with_mandatory)
UNION ALL
SELECT detloc, pull_date, 'discretionary', mandatory, total, start_date, fy
FROM split WHERE detloc IN (SELECT detloc FROM with_mandatory)"""


# Each facility's quadrant and peer means at its own last release.
PEER_POSITION = f"""WITH quads AS ({QUADRANTS}),
peers AS ({PEER_AVERAGES}),
latest AS ({LATEST_PER_ENTITY})
SELECT l.detloc, l.pull_date, q.quadrant,
       CASE q.quadrant WHEN 'Q1' THEN 'Short stay, large' WHEN 'Q2' THEN 'Long stay, large'
                       WHEN 'Q3' THEN 'Short stay, small' WHEN 'Q4' THEN 'Long stay, small' END AS description,
       p.mean_alos, p.mean_adp,
       CASE WHEN q.quadrant IS NOT NULL THEN 'ok' WHEN q.detloc IS NOT NULL THEN 'tie' ELSE 'no_data' END AS status
FROM latest l
LEFT JOIN quads q ON l.detloc = q.detloc AND l.pull_date = q.pull_date AND l.source_file = q.source_file
                 AND l.row_idx = q.row_idx
LEFT JOIN peers p ON l.pull_date = p.pull_date"""


def oracle_statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "total_interval_series": TOTAL_INTERVAL_SERIES,
        "latest_snapshot": LATEST_SNAPSHOT,
        "reporting_gap": REPORTING_GAP,
        "peer_averages": PEER_AVERAGES,
        "quadrants": QUADRANTS,
        "last_n_releases": LAST_N_RELEASES,
        "top_bed_days": TOP_BED_DAYS,
        "scale_bounds": SCALE_BOUNDS,
        "category_totals": CATEGORY_TOTALS,
        "fiscal_calendar": FISCAL_CALENDAR,
        "build_crosswalk": BUILD_CROSSWALK,
        "resolve_codes": RESOLVE_CODES,
        "stored_release_summary": STORED_RELEASE_SUMMARY,
        "new_names": NEW_NAMES,
        "subpopulation_interval_series": SUBPOPULATION_INTERVAL_SERIES,
        "mandatory_interval_series": MANDATORY_INTERVAL_SERIES,
        "first_seen": FIRST_SEEN,
        "late_releases": LATE_RELEASES,
        "active_entities": ACTIVE_ENTITIES,
        "single_appearance": SINGLE_APPEARANCE,
        "ever_positive": EVER_POSITIVE,
        "balanced_panel": BALANCED_PANEL,
        "release_pivot": RELEASE_PIVOT,
        "release_movers": RELEASE_MOVERS,
        "identity_counts": IDENTITY_COUNTS,
        "count_histogram": COUNT_HISTOGRAM,
        "unresolved_codes": UNRESOLVED_CODES,
        "distinct_observations": DISTINCT_OBSERVATIONS,
        "exclude_observations": EXCLUDE_OBSERVATIONS,
        "patch_values": PATCH_VALUES,
        "latest_per_entity": LATEST_PER_ENTITY,
        "top_reporting_gap": TOP_REPORTING_GAP,
        "series_summary": SERIES_SUMMARY,
        "stale_entities": STALE_ENTITIES,
        "classification_breakdown": CLASSIFICATION_BREAKDOWN,
        "marginal_totals": MARGINAL_TOTALS,
        "interval_bounds": INTERVAL_BOUNDS,
        "status_breakdown": STATUS_BREAKDOWN,
        "mandatory_split": MANDATORY_SPLIT,
        "headline_figures": HEADLINE_FIGURES,
        "composition_shares": COMPOSITION_SHARES,
        "suppress_small_cells": SUPPRESS_SMALL_CELLS,
        "entity_index": ENTITY_INDEX,
        "enrich_operator": ENRICH_OPERATOR,
        "missing_operator": MISSING_OPERATOR,
        "duplicate_names": DUPLICATE_NAMES,
        "index_additions": INDEX_ADDITIONS,
        "interval_chart_data": INTERVAL_CHART_DATA,
        "apply_overrides": APPLY_OVERRIDES,
        "apply_denylist": APPLY_DENYLIST,
        "stacked_chart_data": STACKED_CHART_DATA,
        "peer_position": PEER_POSITION,
    }


__all__ = ["BREAKDOWNS", "oracle_statements"]
