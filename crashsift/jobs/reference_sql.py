"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant computes what the job of the same name returns, written from the
data rules rather than from the Spark plans, over the raw tables registered as
views under their table names (gv, crash_event, cdc, edrcollect, edrevent,
crash, make_labels, model_labels, format_text). Tests compare every job with
its reference at small scale.

Text is cleaned by turning each escaped non-ASCII byte of DuckDB's BLOB-to-text
cast into U+FFFD and stripping blanks: this assumes that invalid bytes stand
alone and that the tables hold no other non-ASCII text, which holds for the
release files these references are run on.
"""

from __future__ import annotations

from crashsift.plans.search_sql import vehicle_search_sql


def _clean(col: str) -> str:
    return (
        f"regexp_replace(regexp_replace(CAST({col} AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '�', 'g'), "
        f"'^\\s+|\\s+$', '', 'g')"
    )


def _code(col: str) -> str:
    return f"TRY_CAST(CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS BIGINT)"


def _measure(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def _mph(expr: str) -> str:
    return f"round(({expr}) * 0.621371, 1)"


_SENT = "(888, 997)"

MASK_SENTINELS_SQL = f"""
SELECT YEAR, SRC_ROW,
  CASE WHEN {_measure('MAXDVLONG')} IN {_SENT} THEN NULL ELSE {_measure('MAXDVLONG')} END AS MAXDVLONG,
  CASE WHEN {_measure('MAXDVLAT')} IN {_SENT} THEN NULL ELSE {_measure('MAXDVLAT')} END AS MAXDVLAT,
  coalesce(MAXDVLONG IN {_SENT} AND MAXDVLAT IN {_SENT}, false) AS BOTH_SENTINEL
FROM edrevent
"""

_RESULTANT = f"""CASE WHEN {_measure('MAXDVLONG')} IS NULL OR {_measure('MAXDVLAT')} IS NULL THEN NULL
         WHEN MAXDVLONG IN {_SENT} AND MAXDVLAT IN {_SENT} THEN NULL
         WHEN MAXDVLONG IN {_SENT} THEN abs(MAXDVLAT)
         WHEN MAXDVLAT IN {_SENT} THEN abs(MAXDVLONG)
         ELSE sqrt(MAXDVLONG * MAXDVLONG + MAXDVLAT * MAXDVLAT) END"""

EDR_RESULTANT_SQL = f"SELECT YEAR, SRC_ROW, {_RESULTANT} AS RESULTANT_KMH FROM edrevent"

KMH_TO_MPH_SQL = f"""
SELECT YEAR, SRC_ROW, DVTOTAL, {_mph('DVTOTAL')} AS DV_MPH
FROM cdc WHERE DVTOTAL IS NOT NULL AND NOT isnan(DVTOTAL) AND DVTOTAL <> 999
"""

CDC_PLANE_SCOPE_SQL = f"""
WITH c AS (
  SELECT YEAR, SRC_ROW, CASEID, VEHNO, EVENTNO, DVTOTAL,
    coalesce({_clean('CDCPLANE')} = 'F', false) AS ON_PLANE
  FROM cdc
), s AS (
  SELECT *, bool_or(ON_PLANE) OVER (PARTITION BY YEAR, CASEID, VEHNO) AS ANY_ON FROM c
)
SELECT YEAR, SRC_ROW, CASEID, VEHNO, EVENTNO, DVTOTAL, ON_PLANE FROM s WHERE ON_PLANE OR NOT ANY_ON
"""


def _cdc_best(plane: str | None) -> str:
    on = f"coalesce({_clean('CDCPLANE')} = '{plane}', false)" if plane else "true"
    return f"""
c AS (
  SELECT YEAR, CASEID, VEHNO, EVENTNO, SRC_ROW, {_measure('DVTOTAL')} AS DV, {on} AS ON_P FROM cdc
), s AS (
  SELECT *, bool_or(ON_P) OVER (PARTITION BY YEAR, CASEID, VEHNO) AS ANY_ON FROM c
), v AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, CASEID, VEHNO ORDER BY DV DESC, SRC_ROW) AS RN
  FROM s WHERE (ON_P OR NOT ANY_ON) AND DV IS NOT NULL AND DV <> 999
), keys AS (SELECT DISTINCT YEAR, CASEID, VEHNO FROM cdc),
best AS (
  SELECT k.YEAR, k.CASEID, k.VEHNO, {_mph('v.DV')} AS CDC_DV_MPH, v.EVENTNO AS CDC_EVENTNO
  FROM keys k LEFT JOIN v ON v.YEAR = k.YEAR AND v.CASEID = k.CASEID AND v.VEHNO = k.VEHNO AND v.RN = 1
)"""


CDC_DELTA_V_SQL = f"WITH {_cdc_best(None)} SELECT * FROM best"
CDC_DELTA_V_FRONT_SQL = f"WITH {_cdc_best('F')} SELECT * FROM best"

_STATUS = f"""
st0 AS (
  SELECT YEAR, CASEID, VEHNO, {_code('EDROBTAINED')} AS ST,
    row_number() OVER (PARTITION BY YEAR, CASEID, VEHNO ORDER BY SRC_ROW) AS RN,
    count(*) OVER (PARTITION BY YEAR, CASEID, VEHNO) AS CNT
  FROM edrcollect
), st AS (SELECT YEAR, CASEID, VEHNO, ST, CNT FROM st0 WHERE RN = 1)"""

EDR_STATUS_SQL = f"""
WITH {_STATUS}
SELECT YEAR, CASEID, VEHNO, ST AS EDROBTAINED, CNT AS COLLECT_ROWS FROM st
"""

_EVENTS = f"""
ev AS (
  SELECT YEAR, CASEID, VEHNO, SRC_ROW, {_code('CDCEVENT')} AS CE, {_RESULTANT} AS R,
    coalesce(MAXDVLONG IN {_SENT} AND MAXDVLAT IN {_SENT}, false) AS BOTH_S
  FROM edrevent
), ev2 AS (SELECT *, coalesce(CE BETWEEN 1 AND 30 OR CE = 95, false) AS REL FROM ev)"""

EDR_EVENT_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT YEAR, CASEID, VEHNO, count(*) AS EVENTS, count(R) AS USABLE_EVENTS, max(R) AS MAX_RESULTANT_KMH,
  bool_or(REL) AS ANY_RELATED, count(*) = 1 AND bool_or(BOTH_S) AS SINGLE_BOTH_SENTINEL
FROM ev2 GROUP BY YEAR, CASEID, VEHNO
"""

EDR_EVENT_MATCH_SQL = f"""
WITH {_cdc_best('F')}, {_EVENTS}
SELECT e.YEAR, e.SRC_ROW, e.CASEID, e.VEHNO, e.CE AS CDCEVENT, b.CDC_EVENTNO,
  coalesce(e.CE = b.CDC_EVENTNO, false) AS MATCHED
FROM ev e LEFT JOIN best b ON b.YEAR = e.YEAR AND b.CASEID = e.CASEID AND b.VEHNO = e.VEHNO
"""

_NOTES = {
    "no_event": "EDR: No event recorded (<5 mph)",
    "confirmed": "EDR: Confirmed event",
    "single": "EDR: Single event, relatedness uncertain — verify on CrashViewer",
    "multiple": "EDR: Multiple events — verify on CrashViewer",
    "matched": "EDR: Matched to CDC event",
    "no_match": "EDR: No matching event",
}


def _edr(plane_given: bool) -> str:
    """CTEs up to ``edr`` (key, CDC_DV_MPH, CDC_EVENTNO, EDR_DV_MPH, EDR_NOTE) per gv vehicle."""
    multi_value = _mph("m.MATCHR") if plane_given else "NULL"
    multi_note = (
        f"CASE WHEN m.MATCHR IS NOT NULL THEN '{_NOTES['matched']}' ELSE '{_NOTES['no_match']}' END"
        if plane_given
        else f"'{_NOTES['multiple']}'"
    )
    return f"""{_cdc_best('F' if plane_given else None)}, {_STATUS}, {_EVENTS},
summ AS (
  SELECT e.YEAR, e.CASEID, e.VEHNO, count(*) AS N, max(e.R) AS MAXR, bool_or(e.REL) AS ANYREL,
    bool_or(e.BOTH_S) AS ANYBOTH, max(CASE WHEN e.CE = b.CDC_EVENTNO THEN e.R END) AS MATCHR
  FROM ev2 e LEFT JOIN best b ON b.YEAR = e.YEAR AND b.CASEID = e.CASEID AND b.VEHNO = e.VEHNO
  GROUP BY e.YEAR, e.CASEID, e.VEHNO
), gvk AS (SELECT DISTINCT YEAR, CASEID, VEHNO FROM gv),
edr AS (
  SELECT k.YEAR, k.CASEID, k.VEHNO, b.CDC_DV_MPH, b.CDC_EVENTNO,
    CASE WHEN s.ST IS NULL THEN NULL
         WHEN s.ST = 2 THEN CAST(5.0 AS DOUBLE)
         WHEN s.ST <> 1 OR coalesce(m.N, 0) = 0 THEN NULL
         WHEN m.N = 1 AND m.ANYBOTH THEN NULL
         WHEN m.N = 1 THEN {_mph('m.MAXR')}
         ELSE {multi_value} END AS EDR_DV_MPH,
    CASE WHEN s.ST IS NULL THEN NULL
         WHEN s.ST = 2 THEN '{_NOTES['no_event']}'
         WHEN s.ST <> 1 OR coalesce(m.N, 0) = 0 THEN NULL
         WHEN m.N = 1 AND m.ANYBOTH THEN NULL
         WHEN m.N = 1 AND m.ANYREL THEN '{_NOTES['confirmed']}'
         WHEN m.N = 1 THEN '{_NOTES['single']}'
         ELSE {multi_note} END AS EDR_NOTE
  FROM gvk k
  LEFT JOIN best b ON b.YEAR = k.YEAR AND b.CASEID = k.CASEID AND b.VEHNO = k.VEHNO
  LEFT JOIN st s ON s.YEAR = k.YEAR AND s.CASEID = k.CASEID AND s.VEHNO = k.VEHNO
  LEFT JOIN summ m ON m.YEAR = k.YEAR AND m.CASEID = k.CASEID AND m.VEHNO = k.VEHNO
)"""


EDR_DELTA_V_SQL = f"WITH {_edr(False)} SELECT YEAR, CASEID, VEHNO, EDR_DV_MPH, EDR_NOTE FROM edr"
EDR_DELTA_V_FRONT_SQL = f"WITH {_edr(True)} SELECT YEAR, CASEID, VEHNO, EDR_DV_MPH, EDR_NOTE FROM edr"
DELTA_V_ALL_VEHICLES_SQL = (
    f"WITH {_edr(False)} SELECT YEAR, CASEID, VEHNO, CDC_DV_MPH, CDC_EVENTNO, EDR_DV_MPH, EDR_NOTE FROM edr"
)
EDR_NOTE_COUNTS_BY_YEAR_SQL = (
    f"WITH {_edr(False)} SELECT YEAR, EDR_NOTE, count(*) AS VEHICLES, count(EDR_DV_MPH) AS WITH_VALUE "
    "FROM edr GROUP BY YEAR, EDR_NOTE"
)

_ATTACHED = f"""WITH {_edr(True)},
att AS (
  SELECT g.YEAR, g.SRC_ROW, g.CASEID, g.VEHNO, {_code('g.MAKE')} AS MAKE, {_code('g.MODEL')} AS MODEL,
    {_code('g.MODELYR')} AS MODELYR, {_clean('g.VIN')} AS VIN, e.CDC_DV_MPH, e.EDR_DV_MPH, e.EDR_NOTE
  FROM gv g JOIN edr e ON e.YEAR = g.YEAR AND e.CASEID = g.CASEID AND e.VEHNO = g.VEHNO
)"""

ATTACH_DELTA_V_SQL = f"{_ATTACHED} SELECT YEAR, SRC_ROW, CASEID, VEHNO, CDC_DV_MPH, EDR_DV_MPH, EDR_NOTE FROM att"
FILTER_HAS_DELTA_V_SQL = (
    f"{_ATTACHED} SELECT YEAR, SRC_ROW, CASEID, VEHNO, CDC_DV_MPH, EDR_DV_MPH, EDR_NOTE FROM att "
    "WHERE CDC_DV_MPH IS NOT NULL OR EDR_DV_MPH IS NOT NULL"
)
FILTER_DELTA_V_RANGE_SQL = (
    f"{_ATTACHED} SELECT YEAR, SRC_ROW, CASEID, VEHNO, CDC_DV_MPH, EDR_DV_MPH, EDR_NOTE FROM att "
    "WHERE coalesce(CDC_DV_MPH, EDR_DV_MPH) BETWEEN 12.4 AND 18.6"
)
PROJECT_RESULT_SQL = (
    f"{_ATTACHED} SELECT CASEID, VEHNO, MAKE, MODEL, MODELYR, VIN, 'F' AS DAMAGE_PLANE, CDC_DV_MPH, "
    "EDR_DV_MPH, EDR_NOTE, 'https://viewer.example/case/' || CAST(CASEID AS VARCHAR) AS CRASHVIEWER_URL "
    "FROM att WHERE CDC_DV_MPH IS NOT NULL OR EDR_DV_MPH IS NOT NULL"
)

CLEAN_TEXT_SQL = f"SELECT YEAR, SRC_ROW, {_clean('VIN')} AS VIN, {_clean('DAMPLANE')} AS DAMPLANE FROM gv"

COERCE_NUMERIC_SQL = f"""
SELECT YEAR, SRC_ROW, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL, {_code('MODELYR')} AS MODELYR,
  {_code('VPICMAKE')} AS VPICMAKE, {_code('VPICMODEL')} AS VPICMODEL
FROM gv
"""

FILTER_YEARS_SQL = "SELECT YEAR, SRC_ROW, CASEID, EVENTNO FROM crash_event WHERE YEAR IN (2018, 2024)"

UNION_YEARS_SQL = f"""
SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_clean('VIN')} AS VIN FROM gv WHERE YEAR = 2019
UNION ALL SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_clean('VIN')} AS VIN FROM gv WHERE YEAR = 2021
UNION ALL SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_clean('VIN')} AS VIN FROM gv WHERE YEAR = 2024
"""

_TABLE_COLUMNS = {
    "crash": "CASEID, CRASHYEAR, PSU, CASENO, CASENUMBER, VEHICLES, YEAR, SRC_ROW",
    "gv": "CASEID, VEHNO, MAKE, MODEL, MODELYR, VIN, VPICMAKE, VPICMODEL, DAMPLANE, DVTOTAL, DVLONG, DVLAT, DVBASIS, DVCONF, YEAR, SRC_ROW",
    "crash_event": "CASEID, VEHNUM, EVENTNO, CLASS1, GAD1, OBJCLASS, OBJCONT, CLASS2, GAD2, YEAR, SRC_ROW",
    "cdc": "CASEID, VEHNO, EVENTNO, DVTOTAL, DVBASIS, CDCPLANE, YEAR, SRC_ROW",
    "edrcollect": "CASEID, VEHNO, EDROBTAINED, EDRMETHOD, YEAR, SRC_ROW",
    "edrevent": "CASEID, VEHNO, EDRSUMMNO, EDREVENTNO, MAXDVLONG, MAXDVLAT, CDCEVENT, YEAR, SRC_ROW",
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, YEAR, count(*) AS ROW_COUNT, {len(c.split(', '))} AS COLUMN_COUNT, "
    f"'{c}' AS COLUMN_NAMES FROM {t} GROUP BY YEAR"
    for t, c in _TABLE_COLUMNS.items()
)

PREVIEW_ROWS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR ORDER BY SRC_ROW) AS POSITION FROM gv
)
SELECT YEAR, POSITION, SRC_ROW, CASEID, VEHNO, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL,
  {_clean('VIN')} AS VIN
FROM r WHERE POSITION <= 3
"""

_KEYED = {"gv": "VEHNO", "crash_event": "VEHNUM", "cdc": "VEHNO", "edrcollect": "VEHNO", "edrevent": "VEHNO"}

VEHICLE_KEY_QUALITY_SQL = "WITH gk AS (SELECT DISTINCT YEAR, CASEID, VEHNO FROM gv WHERE CASEID IS NOT NULL AND VEHNO IS NOT NULL)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TABLE_NAME, YEAR, sum(N) AS ROWS,
  sum(CASE WHEN CASEID IS NULL OR V IS NULL THEN N ELSE 0 END) AS NULL_KEYS,
  sum(CASE WHEN CASEID IS NOT NULL AND V IS NOT NULL AND N >= 2 THEN N ELSE 0 END) AS REPEATED_KEY_ROWS,
  sum(CASE WHEN CASEID IS NOT NULL AND V IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM gk WHERE gk.YEAR = c.YEAR AND gk.CASEID = c.CASEID AND gk.VEHNO = c.V) THEN N ELSE 0 END) AS ORPHAN_ROWS
FROM (SELECT YEAR, CASEID, {v} AS V, count(*) AS N FROM {t} GROUP BY YEAR, CASEID, {v}) c GROUP BY YEAR"""
    for t, v in _KEYED.items()
)

_EVENT_ROWS = f"""
ev AS (
  SELECT YEAR, CASEID, VEHNUM, {_clean('GAD1')} AS G1, {_clean('GAD2')} AS G2,
    {_code('OBJCONT')} AS OC, {_code('OBJCLASS')} AS OCL
  FROM crash_event
), ev2 AS (
  SELECT *, coalesce(CASE WHEN YEAR >= 2024 THEN OCL = 1 ELSE OC BETWEEN 1 AND 30 END, false) AS VT FROM ev
)"""

EVENT_COVERAGE_BY_YEAR_SQL = f"""
WITH {_EVENT_ROWS},
years AS (SELECT unnest(range(2017, 2025)) AS YEAR),
planes AS (SELECT unnest(['F', 'B', 'L', 'R', 'T', 'U']) AS PLANE),
flags AS (
  SELECT y.YEAR, p.PLANE,
    EXISTS (SELECT 1 FROM ev2 WHERE ev2.YEAR = y.YEAR) AS HAS_EVENTS,
    EXISTS (SELECT 1 FROM ev2 WHERE ev2.YEAR = y.YEAR AND ev2.VT
            AND (ev2.G1 = p.PLANE OR (ev2.G2 = p.PLANE AND ev2.OC IS NOT NULL))) AS HAS_CONTACTS
  FROM years y, planes p
)
SELECT CAST(YEAR AS INTEGER) AS YEAR, PLANE, HAS_EVENTS, HAS_CONTACTS FROM flags
"""

FILTER_MAKE_MODEL_SQL = f"""
SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_code('MODELYR')} AS MODELYR FROM gv WHERE MAKE = 20 AND MODEL = 402
"""

FILTER_MODEL_YEAR_SQL = f"""
SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_code('MODELYR')} AS MODELYR FROM gv
WHERE {_code('MODELYR')} >= 2020
"""

_ROLES = f"""{_EVENT_ROWS},
roles AS (
  SELECT YEAR, CASEID, VEHNUM AS VEHNO, VT FROM ev2 WHERE G1 = 'F' AND VEHNUM IS NOT NULL
  UNION ALL
  SELECT YEAR, CASEID, OC AS VEHNO, VT FROM ev2 WHERE G2 = 'F' AND OC IS NOT NULL
), keys AS (SELECT YEAR, CASEID, VEHNO, bool_or(VT) AS CONTACT FROM roles GROUP BY YEAR, CASEID, VEHNO),
flags AS (
  SELECT YEAR, bool_or(coalesce((G1 = 'F' OR (G2 = 'F' AND OC IS NOT NULL)) AND VT, false)) AS HAS_CONTACTS
  FROM ev2 GROUP BY YEAR
)"""

DAMAGED_VEHICLES_SQL = f"WITH {_ROLES} SELECT YEAR, CASEID, VEHNO FROM keys"

DAMAGE_PLANE_MATCH_SQL = f"""
WITH {_ROLES}
SELECT g.YEAR, g.SRC_ROW, g.CASEID, g.VEHNO FROM gv g
LEFT JOIN flags f ON f.YEAR = g.YEAR
LEFT JOIN keys k ON k.YEAR = g.YEAR AND k.CASEID = g.CASEID AND k.VEHNO = g.VEHNO
WHERE f.YEAR IS NULL OR k.VEHNO IS NOT NULL
"""

VEHICLE_CONTACT_MATCH_SQL = f"""
WITH {_ROLES}
SELECT g.YEAR, g.SRC_ROW, g.CASEID, g.VEHNO FROM gv g
LEFT JOIN flags f ON f.YEAR = g.YEAR
LEFT JOIN keys k ON k.YEAR = g.YEAR AND k.CASEID = g.CASEID AND k.VEHNO = g.VEHNO
WHERE (f.YEAR IS NULL OR k.VEHNO IS NOT NULL)
  AND (NOT coalesce(f.HAS_CONTACTS, false) OR coalesce(k.CONTACT, false))
"""

CASE_URL_SQL = """
SELECT DISTINCT CASEID, 'https://viewer.example/case/' || CAST(CASEID AS VARCHAR) AS CRASHVIEWER_URL FROM crash
"""

INGEST_RELEASE_TABLES_SQL = "WITH years AS (SELECT unnest(range(2017, 2025)) AS YEAR),\n" + ",\n".join(
    f"c_{t} AS (SELECT YEAR, count(*) AS N FROM {t} GROUP BY YEAR)" for t in _TABLE_COLUMNS
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TABLE_NAME, CAST(y.YEAR AS INTEGER) AS YEAR, coalesce(c.N, 0) AS ROWS_LOADED,
  CASE WHEN coalesce(c.N, 0) > 0 THEN 'loaded' ELSE 'missing' END AS STATUS
FROM years y LEFT JOIN c_{t} c ON c.YEAR = y.YEAR"""
    for t in _TABLE_COLUMNS
)

SEARCH_HOT_MAKE_ANY_PLANE_SQL = vehicle_search_sql(make=20)
SEARCH_HOT_MAKE_FRONT_SQL = vehicle_search_sql(make=20, plane="F")
SEARCH_HOT_MAKE_FRONT_CONTACTS_SQL = vehicle_search_sql(make=20, plane="F", contacts_only=True)
SEARCH_HOT_MODEL_FRONT_2024_SQL = vehicle_search_sql(make=20, model=402, plane="F", years=[2024])
SEARCH_HOT_MODEL_FRONT_2024_CONTACTS_SQL = vehicle_search_sql(
    make=20, model=402, plane="F", years=[2024], contacts_only=True
)
SEARCH_MODEL_YEAR_DV_RANGE_SQL = vehicle_search_sql(
    make=20, model=402, modelyr_min=2015, modelyr_max=2020, plane="B", dv_min=10.0, dv_max=30.0
)
SEARCH_LOWERCASE_PLANE_CONTACTS_SQL = vehicle_search_sql(make=20, plane="u", contacts_only=True)
SEARCH_MISSING_EVENT_YEAR_SQL = vehicle_search_sql(make=20, plane="L", contacts_only=True, years=[2018])

# The form's labels (those of make 20 and of model 402 of make 20) resolved to codes in SQL.
FORM_SEARCH_BY_LABELS_SQL = vehicle_search_sql(
    make=20,
    plane="F",
    vehicle_filter=(
        "(MAKE, MODEL) IN (SELECT m.MAKE, m.MODEL FROM model_labels m JOIN make_labels k ON k.MAKE = m.MAKE "
        "WHERE k.LABEL = (SELECT LABEL FROM make_labels WHERE MAKE = 20) "
        "AND m.LABEL = (SELECT LABEL FROM model_labels WHERE MAKE = 20 AND MODEL = 402))"
    ),
)

RESULT_COUNT_SQL = (
    "SELECT count(*) AS RESULT_ROWS, count(DISTINCT CASEID) AS DISTINCT_CASES FROM ("
    + SEARCH_HOT_MAKE_FRONT_SQL
    + ")"
)

ORDER_RESULTS_SQL = (
    "SELECT row_number() OVER (ORDER BY EDR_DV_MPH IS NULL, coalesce(EDR_DV_MPH, CDC_DV_MPH) NULLS LAST, "
    "CASEID, VEHNO) AS POSITION, * FROM ("
    + SEARCH_HOT_MAKE_FRONT_SQL
    + ")"
)

LABEL_DIMENSIONS_SQL = """
SELECT 'make' AS KIND, MAKE, CAST(NULL AS BIGINT) AS MODEL, CAST(NULL AS VARCHAR) AS PLANE, LABEL FROM make_labels
UNION ALL
SELECT 'model', MAKE, MODEL, NULL, LABEL FROM model_labels
UNION ALL
SELECT 'plane', NULL, NULL, PLANE, LABEL FROM (VALUES
  ('F', 'Front'), ('B', 'Back'), ('L', 'Left'), ('R', 'Right'), ('T', 'Top'), ('U', 'Undercarriage'),
  ('N', 'Noncollision'), ('9', 'Unknown'), ('0', 'Not a motor vehicle')) AS p(PLANE, LABEL)
"""

MAKE_OPTIONS_SQL = """
WITH m AS (SELECT DISTINCT MAKE FROM model_labels),
l AS (SELECT m.MAKE, coalesce(k.LABEL, 'Make ' || CAST(m.MAKE AS VARCHAR)) AS LABEL
      FROM m LEFT JOIN make_labels k ON k.MAKE = m.MAKE)
SELECT CAST(row_number() OVER (ORDER BY LABEL COLLATE "binary", MAKE) AS INTEGER) AS POSITION, MAKE, LABEL FROM l
"""

MODEL_OPTIONS_SQL = """
WITH m AS (SELECT MODEL, LABEL FROM model_labels WHERE MAKE = 20),
k AS (SELECT *, CASE WHEN lower(LABEL) LIKE 'other%' OR lower(LABEL) LIKE 'unknown%' THEN 'zzz' || LABEL
                     ELSE LABEL END AS SK FROM m)
SELECT 1 AS POSITION, CAST(NULL AS BIGINT) AS MODEL, 'All Models' AS LABEL
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY SK COLLATE "binary", MODEL) AS INTEGER), MODEL, LABEL FROM k
"""

RESOLVE_LABELS_SQL = """
SELECT MAKE, LABEL, list_sort(list(DISTINCT MODEL)) AS MODELS FROM model_labels GROUP BY MAKE, LABEL
"""

LABEL_COVERAGE_BY_YEAR_SQL = f"""
WITH g AS (SELECT YEAR, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL FROM gv),
mk AS (SELECT DISTINCT MAKE FROM make_labels),
md AS (SELECT DISTINCT MAKE, MODEL FROM model_labels)
SELECT g.YEAR, count(*) AS VEHICLE_ROWS,
  count(*) FILTER (WHERE g.MAKE IS NULL) AS NO_MAKE,
  count(*) FILTER (WHERE g.MAKE IS NOT NULL AND mk.MAKE IS NULL) AS MAKE_UNLABELLED,
  count(*) FILTER (WHERE g.MAKE IS NOT NULL AND g.MODEL IS NOT NULL AND md.MAKE IS NULL) AS MODEL_UNLABELLED
FROM g LEFT JOIN mk ON mk.MAKE = g.MAKE LEFT JOIN md ON md.MAKE = g.MAKE AND md.MODEL = g.MODEL
GROUP BY g.YEAR
"""

# Every numeric entry of every block of every format file, with block and line positions.
_FORMAT_ENTRIES = r"""
f AS (SELECT FILE_NAME, decode(CONTENT, 'ignore') AS T FROM format_text),
b0 AS (SELECT FILE_NAME, regexp_split_to_array(T, '(?m)^VALUE ') AS BS FROM f),
b AS (SELECT FILE_NAME, unnest(BS) AS B, generate_subscripts(BS, 1) AS BP FROM b0),
l0 AS (SELECT FILE_NAME, BP, string_split(B, chr(10)) AS LS FROM b WHERE BP > 1),
l AS (
  SELECT FILE_NAME, BP, regexp_replace(LS[1], '^\s+|\s+$', '', 'g') AS FORMAT,
    unnest(LS) AS LINE, generate_subscripts(LS, 1) AS LP
  FROM l0
),
e AS (
  SELECT FILE_NAME, FORMAT, TRY_CAST(regexp_extract(LINE, '(?s)^([0-9]+)=''(.+)''', 1) AS BIGINT) AS CODE,
    regexp_replace(regexp_extract(LINE, '(?s)^([0-9]+)=''(.+)''', 2), '^\s+|\s+$', '', 'g') AS LABEL, BP, LP
  FROM l WHERE LP > 1 AND regexp_matches(LINE, '(?s)^([0-9]+)=''(.+)''')
),
entries AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(FILE_NAME, 'release_([0-9]{4})', 1), '') AS INTEGER) AS YEAR,
    FILE_NAME, FORMAT, CODE, arg_max(LABEL, BP * 1000000 + LP) AS LABEL
  FROM e WHERE CODE IS NOT NULL GROUP BY FILE_NAME, FORMAT, CODE
)"""

FORMAT_CATALOG_ALL_YEARS_SQL = f"WITH {_FORMAT_ENTRIES} SELECT YEAR, FILE_NAME, FORMAT, CODE, LABEL FROM entries"

LATEST_CATALOG_SQL = r"""
WITH c AS (
  SELECT FILE_NAME, CAST(regexp_extract(FILE_NAME, '^release_([0-9]{4})/FORMAT([0-9]{2})\.sas$', 1) AS INTEGER) AS YEAR
  FROM format_text
  WHERE regexp_matches(FILE_NAME, '^release_([0-9]{4})/FORMAT([0-9]{2})\.sas$')
    AND substr(regexp_extract(FILE_NAME, '^release_([0-9]{4})/', 1), 3, 2)
        = regexp_extract(FILE_NAME, 'FORMAT([0-9]{2})\.sas$', 1)
)
SELECT FILE_NAME, YEAR FROM c WHERE YEAR BETWEEN 2017 AND 2025 ORDER BY YEAR DESC LIMIT 1
"""

_LOOKUPS = f"""{_FORMAT_ENTRIES},
latest AS ({LATEST_CATALOG_SQL}),
lookups AS (
  SELECT CASE WHEN e.FORMAT = 'MAKE' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'make'
              WHEN e.FORMAT = 'VPICMAKE' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'vpic_make'
              WHEN e.FORMAT = 'VPICMODEL' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'vpic_model'
         END AS FORMAT, e.CODE, e.LABEL
  FROM entries e JOIN latest l ON l.FILE_NAME = e.FILE_NAME
)"""

BUILD_FORMAT_CATALOG_SQL = f"WITH {_LOOKUPS} SELECT FORMAT, CODE, LABEL FROM lookups WHERE FORMAT IS NOT NULL"

CATALOG_SIZES_SQL = f"""
WITH {_LOOKUPS},
kinds AS (SELECT unnest(['make', 'vpic_make', 'vpic_model']) AS FORMAT)
SELECT k.FORMAT, count(l.CODE) AS ENTRIES FROM kinds k LEFT JOIN lookups l ON l.FORMAT = k.FORMAT GROUP BY k.FORMAT
UNION ALL SELECT 'damage_plane', 9
"""

LOOKUP_PREVIEW_SQL = f"""
WITH {_FORMAT_ENTRIES},
latest AS ({LATEST_CATALOG_SQL}),
kinds AS (
  SELECT e.*, CASE WHEN e.FORMAT = 'MAKE' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'make'
                   WHEN e.FORMAT = 'VPICMAKE' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'vpic_make'
                   WHEN e.FORMAT = 'VPICMODEL' || substr(CAST(l.YEAR AS VARCHAR), 3, 2) || 'F' THEN 'vpic_model'
              END AS KIND
  FROM e JOIN latest l ON l.FILE_NAME = e.FILE_NAME WHERE e.CODE IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY KIND ORDER BY BP, LP) AS POSITION FROM kinds WHERE KIND IS NOT NULL)
SELECT KIND AS FORMAT, CAST(POSITION AS INTEGER) AS POSITION, CODE, LABEL FROM ranked WHERE POSITION <= 5
"""

DECODE_LABELS_SQL = f"""
WITH {_LOOKUPS},
g AS (SELECT YEAR, SRC_ROW, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL,
        {_code('VPICMAKE')} AS VPICMAKE, {_code('VPICMODEL')} AS VPICMODEL FROM gv),
md AS (SELECT MAKE, MODEL, max(LABEL) AS LABEL FROM model_labels GROUP BY MAKE, MODEL)
SELECT g.YEAR, g.SRC_ROW, g.MAKE, g.MODEL, g.VPICMAKE, g.VPICMODEL,
  CASE WHEN g.MAKE IS NULL THEN NULL ELSE coalesce(mk.LABEL, 'Make ' || CAST(g.MAKE AS VARCHAR)) END AS MAKE_LABEL,
  md.LABEL AS MODEL_LABEL,
  CASE WHEN g.VPICMAKE IS NULL THEN NULL ELSE coalesce(vm.LABEL, 'Make Code ' || CAST(g.VPICMAKE AS VARCHAR)) END AS VPICMAKE_LABEL,
  CASE WHEN g.VPICMODEL IS NULL THEN NULL ELSE coalesce(vd.LABEL, 'Model Code ' || CAST(g.VPICMODEL AS VARCHAR)) END AS VPICMODEL_LABEL
FROM g
LEFT JOIN make_labels mk ON mk.MAKE = g.MAKE
LEFT JOIN md ON md.MAKE = g.MAKE AND md.MODEL = g.MODEL
LEFT JOIN lookups vm ON vm.FORMAT = 'vpic_make' AND vm.CODE = g.VPICMAKE
LEFT JOIN lookups vd ON vd.FORMAT = 'vpic_model' AND vd.CODE = g.VPICMODEL
"""

MAKES_IN_DATA_SQL = f"""
WITH {_LOOKUPS},
c AS (SELECT DISTINCT {_code('VPICMAKE')} AS VPICMAKE FROM gv),
lab AS (SELECT c.VPICMAKE, coalesce(v.LABEL, 'Make Code ' || CAST(c.VPICMAKE AS VARCHAR)) AS LABEL
      FROM c LEFT JOIN lookups v ON v.FORMAT = 'vpic_make' AND v.CODE = c.VPICMAKE
      WHERE c.VPICMAKE IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY LABEL COLLATE "binary", VPICMAKE) AS INTEGER) AS POSITION, VPICMAKE, LABEL
FROM lab WHERE NOT contains(lower(LABEL), 'unknown')
"""

MODELS_IN_DATA_SQL = f"""
WITH {_LOOKUPS},
c AS (SELECT DISTINCT {_code('VPICMODEL')} AS VPICMODEL FROM gv WHERE VPICMAKE = 580),
lab AS (SELECT c.VPICMODEL, coalesce(v.LABEL, 'Model Code ' || CAST(c.VPICMODEL AS VARCHAR)) AS LABEL
      FROM c LEFT JOIN lookups v ON v.FORMAT = 'vpic_model' AND v.CODE = c.VPICMODEL
      WHERE c.VPICMODEL IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY LABEL COLLATE "binary", VPICMODEL) AS INTEGER) AS POSITION, VPICMODEL, LABEL
FROM lab WHERE NOT contains(lower(LABEL), 'unknown')
"""

CATALOG_YEAR_CHANGES_SQL = f"""
WITH {_FORMAT_ENTRIES},
fam AS (
  SELECT YEAR, regexp_replace(FORMAT, '[0-9]{{2}}[A-Za-z]$', '') AS FAMILY, CODE,
    arg_max(LABEL, FILE_NAME || chr(1) || FORMAT) AS LABEL
  FROM entries WHERE YEAR IS NOT NULL GROUP BY ALL
),
ys AS (SELECT DISTINCT YEAR FROM fam),
pairs AS (SELECT YEAR, lag(YEAR) OVER (ORDER BY YEAR) AS PREV_YEAR FROM ys),
p AS (SELECT * FROM pairs WHERE PREV_YEAR IS NOT NULL),
n AS (SELECT p.YEAR, p.PREV_YEAR, f.FAMILY, f.CODE, f.LABEL FROM p JOIN fam f ON f.YEAR = p.YEAR),
o AS (SELECT p.YEAR, p.PREV_YEAR, f.FAMILY, f.CODE, f.LABEL FROM p JOIN fam f ON f.YEAR = p.PREV_YEAR),
j AS (
  SELECT coalesce(n.YEAR, o.YEAR) AS YEAR, coalesce(n.PREV_YEAR, o.PREV_YEAR) AS PREV_YEAR,
    coalesce(n.FAMILY, o.FAMILY) AS FAMILY, coalesce(n.CODE, o.CODE) AS CODE,
    o.LABEL AS OLD_LABEL, n.LABEL AS NEW_LABEL, o.CODE IS NULL AS NO_OLD, n.CODE IS NULL AS NO_NEW
  FROM n FULL OUTER JOIN o ON n.YEAR = o.YEAR AND n.FAMILY = o.FAMILY AND n.CODE = o.CODE
)
SELECT YEAR, PREV_YEAR, FAMILY, CODE,
  CASE WHEN NO_OLD THEN 'added' WHEN NO_NEW THEN 'removed' ELSE 'relabelled' END AS CHANGE, OLD_LABEL, NEW_LABEL
FROM j WHERE NO_OLD OR NO_NEW OR OLD_LABEL <> NEW_LABEL
"""

# Job name -> reference SQL.
# Event rows with clean planes and the year's vehicle test.
_IMPACT_EVENTS = f"""
ie AS (
  SELECT YEAR, SRC_ROW, CASEID, EVENTNO, VEHNUM AS V1, {_code('OBJCONT')} AS V2, {_code('OBJCLASS')} AS OCL,
    {_clean('GAD1')} AS P1, {_clean('GAD2')} AS P2
  FROM crash_event
), impacts AS (
  SELECT * FROM ie WHERE V1 IS NOT NULL AND V2 IS NOT NULL AND CASE WHEN YEAR >= 2024 THEN OCL = 1 ELSE V2 BETWEEN 1 AND 30 END
)"""

_FIRST_GV = f"""
fgv AS (
  SELECT YEAR, CASEID, VEHNO, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL, {_code('MODELYR')} AS MODELYR, {_clean('VIN')} AS VIN
  FROM gv QUALIFY row_number() OVER (PARTITION BY YEAR, CASEID, VEHNO ORDER BY SRC_ROW) = 1
)"""

COLLISION_PARTNERS_SQL = f"""
WITH {_IMPACT_EVENTS}, {_FIRST_GV}, dv AS (
  SELECT YEAR, CASEID, VEHNO, EVENTNO, {_mph('max(DVTOTAL)')} AS DV
  FROM cdc WHERE DVTOTAL IS NOT NULL AND NOT isnan(DVTOTAL) AND DVTOTAL <> 999 GROUP BY ALL
)
SELECT i.YEAR, i.SRC_ROW, i.CASEID, i.EVENTNO,
  i.V1 AS STRIKING_VEHNO, i.P1 AS STRIKING_PLANE, a.MAKE AS STRIKING_MAKE, a.MODEL AS STRIKING_MODEL, a.MODELYR AS STRIKING_MODELYR, da.DV AS STRIKING_DV_MPH,
  i.V2 AS STRUCK_VEHNO, i.P2 AS STRUCK_PLANE, b.MAKE AS STRUCK_MAKE, b.MODEL AS STRUCK_MODEL, b.MODELYR AS STRUCK_MODELYR, db.DV AS STRUCK_DV_MPH
FROM impacts i
LEFT JOIN fgv a ON a.YEAR = i.YEAR AND a.CASEID = i.CASEID AND a.VEHNO = i.V1
LEFT JOIN fgv b ON b.YEAR = i.YEAR AND b.CASEID = i.CASEID AND b.VEHNO = i.V2
LEFT JOIN dv da ON da.YEAR = i.YEAR AND da.CASEID = i.CASEID AND da.VEHNO = i.V1 AND da.EVENTNO = i.EVENTNO
LEFT JOIN dv db ON db.YEAR = i.YEAR AND db.CASEID = i.CASEID AND db.VEHNO = i.V2 AND db.EVENTNO = i.EVENTNO
"""

COMPLETE_VPIC_CODES_SQL = f"""
WITH g AS (
  SELECT YEAR, SRC_ROW, CASEID, VEHNO, {_code('MAKE')} AS MAKE, {_code('MODEL')} AS MODEL, {_code('VPICMAKE')} AS VMA, {_code('VPICMODEL')} AS VMO FROM gv
), votes AS (
  SELECT MAKE, MODEL, VMA, VMO, count(DISTINCT (YEAR, CASEID, VEHNO)) AS N FROM g
  WHERE MAKE IS NOT NULL AND MODEL IS NOT NULL AND VMA IS NOT NULL AND VMO IS NOT NULL GROUP BY ALL
), best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY MAKE, MODEL ORDER BY N DESC, VMA, VMO) = 1)
SELECT g.YEAR, g.SRC_ROW,
  CASE WHEN g.VMA IS NOT NULL OR g.VMO IS NOT NULL THEN g.VMA ELSE b.VMA END AS VPICMAKE,
  CASE WHEN g.VMA IS NOT NULL OR g.VMO IS NOT NULL THEN g.VMO ELSE b.VMO END AS VPICMODEL,
  CASE WHEN g.VMA IS NOT NULL OR g.VMO IS NOT NULL THEN 'recorded' WHEN b.MAKE IS NOT NULL THEN 'inferred' ELSE 'none' END AS VPIC_SOURCE
FROM g LEFT JOIN best b ON b.MAKE = g.MAKE AND b.MODEL = g.MODEL
"""

CASE_DOSSIERS_SQL = f"""
WITH {_edr(False)}, {_FIRST_GV}, cases AS (
  SELECT YEAR, CASEID, {_clean('CASENUMBER')} AS CASENUMBER, {_code('CRASHYEAR')} AS CRASHYEAR
  FROM crash QUALIFY row_number() OVER (PARTITION BY YEAR, CASEID ORDER BY SRC_ROW) = 1
)
SELECT c.YEAR, c.CASEID, c.CASENUMBER, c.CRASHYEAR,
  ARRAY(SELECT (f.VEHNO, f.MAKE, f.MODEL, f.MODELYR, f.VIN, e.CDC_DV_MPH, e.EDR_DV_MPH, e.EDR_NOTE)
    FROM fgv f JOIN edr e ON e.YEAR = f.YEAR AND e.CASEID = f.CASEID AND e.VEHNO = f.VEHNO
    WHERE f.YEAR = c.YEAR AND f.CASEID = c.CASEID ORDER BY f.VEHNO) AS VEHICLES,
  ARRAY(SELECT (EVENTNO, VEHNUM, {_clean('GAD1')}, {_code('OBJCONT')}, {_code('OBJCLASS')}, {_clean('GAD2')})
    FROM crash_event x WHERE x.YEAR = c.YEAR AND x.CASEID = c.CASEID ORDER BY SRC_ROW) AS EVENTS,
  ARRAY(SELECT (VEHNO, EVENTNO, {_clean('CDCPLANE')}, CASE WHEN NOT isnan(DVTOTAL) AND DVTOTAL <> 999 THEN {_mph('DVTOTAL')} END)
    FROM cdc x WHERE x.YEAR = c.YEAR AND x.CASEID = c.CASEID ORDER BY SRC_ROW) AS DAMAGE,
  ARRAY(SELECT (VEHNO, EDRSUMMNO, EDREVENTNO, {_code('CDCEVENT')}, {_mph(_RESULTANT)})
    FROM edrevent x WHERE x.YEAR = c.YEAR AND x.CASEID = c.CASEID ORDER BY SRC_ROW) AS RECORDED
FROM cases c
"""

DAMAGE_CONFLICTS_SQL = f"""
WITH {_IMPACT_EVENTS}, ep AS (
  SELECT YEAR, CASEID, EVENTNO, V AS VEHNO, list_sort(list(DISTINCT P)) AS E FROM (
    SELECT YEAR, CASEID, EVENTNO, V1 AS V, P1 AS P FROM ie UNION ALL SELECT YEAR, CASEID, EVENTNO, V2, P2 FROM ie
  ) WHERE V IS NOT NULL AND P IN ('F', 'B', 'L', 'R', 'T', 'U') GROUP BY ALL
), dp AS (
  SELECT YEAR, CASEID, EVENTNO, VEHNO, list_sort(list(DISTINCT {_clean('CDCPLANE')})) AS D
  FROM cdc WHERE {_clean('CDCPLANE')} IN ('F', 'B', 'L', 'R', 'T', 'U') GROUP BY ALL
), x AS (SELECT * FROM ep JOIN dp USING (YEAR, CASEID, EVENTNO, VEHNO) WHERE NOT list_has_any(E, D))
SELECT YEAR, CASEID, EVENTNO, VEHNO, E AS EVENT_PLANES, D AS DAMAGE_PLANES,
  EXISTS (SELECT 1 FROM x o WHERE o.YEAR = x.YEAR AND o.CASEID = x.CASEID AND o.EVENTNO = x.EVENTNO AND o.VEHNO <> x.VEHNO
    AND list_has_all(o.E, x.D) AND list_has_all(x.E, o.D)) AS SWAPPED
FROM x
"""


def _coded(table: str, column: str, value: str) -> str:
    return f"SELECT '{table}' AS T, '{column}' AS C, YEAR, CAST({value} AS VARCHAR) AS V FROM {table}"


_CODED = "\nUNION ALL\n".join(
    [_coded(t, c, _code(c)) for t, c in (
        ("gv", "MAKE"), ("gv", "MODEL"), ("gv", "VPICMAKE"), ("gv", "VPICMODEL"), ("crash_event", "CLASS1"), ("crash_event", "CLASS2"),
        ("crash_event", "OBJCONT"), ("crash_event", "OBJCLASS"), ("cdc", "DVBASIS"), ("edrcollect", "EDROBTAINED"), ("edrcollect", "EDRMETHOD"), ("edrevent", "CDCEVENT"))]
    + [_coded(t, c, _clean(c)) for t, c in (("gv", "DAMPLANE"), ("crash_event", "GAD1"), ("crash_event", "GAD2"), ("cdc", "CDCPLANE"))]
)

RELEASE_CODING_CHANGES_SQL = f"""
WITH v AS ({_CODED}),
n AS (SELECT T, C, YEAR, V, count(*) AS N FROM v GROUP BY ALL),
s AS (SELECT *, N / sum(N) OVER (PARTITION BY T, C, YEAR) AS S FROM n),
y AS (SELECT *, lag(YEAR) OVER (PARTITION BY T, C ORDER BY YEAR) AS P FROM (SELECT DISTINCT T, C, YEAR FROM v)),
pairs AS (
  SELECT y.T, y.C, y.YEAR, y.P, s.V, sum(CASE WHEN s.YEAR = y.YEAR THEN s.S ELSE 0 END) AS A, sum(CASE WHEN s.YEAR = y.P THEN s.S ELSE 0 END) AS B
  FROM y JOIN s ON s.T = y.T AND s.C = y.C AND s.YEAR IN (y.YEAR, y.P) WHERE y.P IS NOT NULL GROUP BY ALL
)
SELECT T AS TABLE_NAME, C AS COLUMN_NAME, YEAR, P AS PREV_YEAR,
  coalesce(sum(A) FILTER (WHERE V IS NULL), 0) AS MISSING_SHARE, coalesce(sum(B) FILTER (WHERE V IS NULL), 0) AS PREV_MISSING_SHARE,
  count(*) FILTER (WHERE V IS NOT NULL AND B = 0) AS NEW_CODES, count(*) FILTER (WHERE V IS NOT NULL AND A = 0) AS GONE_CODES,
  sum(abs(A - B)) / 2 AS SHIFT
FROM pairs GROUP BY ALL
"""

LABEL_CROSSWALK_SQL = rf"""
WITH {_LOOKUPS}, legacy AS (SELECT MAKE, MODEL, LABEL, regexp_replace(lower(LABEL), '[^\p{{L}}\p{{N}}]', '', 'g') AS X FROM model_labels),
vpic AS (SELECT CODE, LABEL, regexp_replace(lower(LABEL), '[^\p{{L}}\p{{N}}]', '', 'g') AS X FROM lookups WHERE FORMAT = 'vpic_model'),
lp AS (SELECT MAKE, MODEL, LABEL, CASE WHEN X = '' THEN [] ELSE list_distinct([substr(X, i, 3) FOR i IN range(1, greatest(length(X) - 1, 2))]) END AS A FROM legacy),
vp AS (SELECT CODE, LABEL AS VL, CASE WHEN X = '' THEN [] ELSE list_distinct([substr(X, i, 3) FOR i IN range(1, greatest(length(X) - 1, 2))]) END AS B FROM vpic),
m AS (
  SELECT *, len(list_intersect(A, B)) / len(list_distinct(list_concat(A, B))) AS S FROM lp, vp WHERE list_has_any(A, B)
), best AS (SELECT * FROM m WHERE S >= 0.5 QUALIFY S = max(S) OVER (PARTITION BY MAKE, MODEL))
SELECT MAKE, MODEL, LABEL, CODE AS VPICMODEL, VL AS VPIC_LABEL, S AS SCORE FROM best
UNION ALL SELECT MAKE, MODEL, LABEL, NULL, NULL, NULL FROM lp WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.MAKE = lp.MAKE AND b.MODEL = lp.MODEL)
UNION ALL SELECT NULL, NULL, NULL, CODE, VL, NULL FROM vp WHERE CODE NOT IN (SELECT CODE FROM best)
"""

REFERENCE_SQL = {
    "collision_partners": COLLISION_PARTNERS_SQL,
    "complete_vpic_codes": COMPLETE_VPIC_CODES_SQL,
    "case_dossiers": CASE_DOSSIERS_SQL,
    "damage_conflicts": DAMAGE_CONFLICTS_SQL,
    "release_coding_changes": RELEASE_CODING_CHANGES_SQL,
    "label_crosswalk": LABEL_CROSSWALK_SQL,
    "mask_sentinels": MASK_SENTINELS_SQL,
    "edr_resultant": EDR_RESULTANT_SQL,
    "kmh_to_mph": KMH_TO_MPH_SQL,
    "cdc_plane_scope": CDC_PLANE_SCOPE_SQL,
    "cdc_delta_v": CDC_DELTA_V_SQL,
    "cdc_delta_v_front": CDC_DELTA_V_FRONT_SQL,
    "edr_status": EDR_STATUS_SQL,
    "edr_event_summary": EDR_EVENT_SUMMARY_SQL,
    "edr_event_match": EDR_EVENT_MATCH_SQL,
    "edr_delta_v": EDR_DELTA_V_SQL,
    "edr_delta_v_front": EDR_DELTA_V_FRONT_SQL,
    "delta_v_all_vehicles": DELTA_V_ALL_VEHICLES_SQL,
    "edr_note_counts_by_year": EDR_NOTE_COUNTS_BY_YEAR_SQL,
    "attach_delta_v": ATTACH_DELTA_V_SQL,
    "filter_has_delta_v": FILTER_HAS_DELTA_V_SQL,
    "filter_delta_v_range": FILTER_DELTA_V_RANGE_SQL,
    "project_result": PROJECT_RESULT_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "filter_years": FILTER_YEARS_SQL,
    "union_years": UNION_YEARS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "vehicle_key_quality": VEHICLE_KEY_QUALITY_SQL,
    "event_coverage_by_year": EVENT_COVERAGE_BY_YEAR_SQL,
    "filter_make_model": FILTER_MAKE_MODEL_SQL,
    "filter_model_year": FILTER_MODEL_YEAR_SQL,
    "damaged_vehicles": DAMAGED_VEHICLES_SQL,
    "damage_plane_match": DAMAGE_PLANE_MATCH_SQL,
    "vehicle_contact_match": VEHICLE_CONTACT_MATCH_SQL,
    "case_url": CASE_URL_SQL,
    "ingest_release_tables": INGEST_RELEASE_TABLES_SQL,
    "search_hot_make_any_plane": SEARCH_HOT_MAKE_ANY_PLANE_SQL,
    "search_hot_make_front": SEARCH_HOT_MAKE_FRONT_SQL,
    "search_hot_make_front_contacts": SEARCH_HOT_MAKE_FRONT_CONTACTS_SQL,
    "search_hot_model_front_2024": SEARCH_HOT_MODEL_FRONT_2024_SQL,
    "search_hot_model_front_2024_contacts": SEARCH_HOT_MODEL_FRONT_2024_CONTACTS_SQL,
    "search_model_year_dv_range": SEARCH_MODEL_YEAR_DV_RANGE_SQL,
    "search_lowercase_plane_contacts": SEARCH_LOWERCASE_PLANE_CONTACTS_SQL,
    "search_missing_event_year": SEARCH_MISSING_EVENT_YEAR_SQL,
    "form_search_by_labels": FORM_SEARCH_BY_LABELS_SQL,
    "result_count": RESULT_COUNT_SQL,
    "order_results": ORDER_RESULTS_SQL,
    "label_dimensions": LABEL_DIMENSIONS_SQL,
    "make_options": MAKE_OPTIONS_SQL,
    "model_options": MODEL_OPTIONS_SQL,
    "resolve_labels": RESOLVE_LABELS_SQL,
    "label_coverage_by_year": LABEL_COVERAGE_BY_YEAR_SQL,
    "format_catalog_all_years": FORMAT_CATALOG_ALL_YEARS_SQL,
    "latest_catalog": LATEST_CATALOG_SQL,
    "build_format_catalog": BUILD_FORMAT_CATALOG_SQL,
    "catalog_sizes": CATALOG_SIZES_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "lookup_preview": LOOKUP_PREVIEW_SQL,
    "makes_in_data": MAKES_IN_DATA_SQL,
    "models_in_data": MODELS_IN_DATA_SQL,
    "catalog_year_changes": CATALOG_YEAR_CHANGES_SQL,
}
