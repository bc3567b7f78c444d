"""Reference SQL (DuckDB dialect) for the vehicle search, used to test the Spark plan.

The template is written independently of the Spark plan, straight from the
search rules, over the raw release tables registered as views under their
table names. Fill it with :func:`vehicle_search_sql`.
"""

from __future__ import annotations

from crashsift.constants import (
    ANY_PLANE,
    CASE_VIEWER_PREFIX,
    NOTE_CONFIRMED,
    NOTE_MATCHED,
    NOTE_MULTIPLE,
    NOTE_NO_EVENT,
    NOTE_NO_MATCH,
    NOTE_SINGLE_UNCERTAIN,
    RELEASE_YEARS,
)

# Text is cleaned by turning each escaped non-ASCII byte of the BLOB-to-text
# cast into U+FFFD and stripping blanks; this reference assumes that invalid
# bytes stand alone and that the files hold no other non-ASCII text.
# Placeholders: {years} {vehicle_filter} {plane} {plane_given} {contacts_only}
# {multi_value} {multi_note} {dv_filter} {label} {prefix}
VEHICLE_SEARCH_SQL = r"""
WITH
gv0 AS (
  SELECT YEAR, SRC_ROW, CASEID, VEHNO,
    CASE WHEN isnan(MAKE) THEN NULL ELSE TRY_CAST(MAKE AS BIGINT) END AS MAKE,
    CASE WHEN isnan(MODEL) THEN NULL ELSE TRY_CAST(MODEL AS BIGINT) END AS MODEL,
    CASE WHEN isnan(MODELYR) THEN NULL ELSE TRY_CAST(MODELYR AS BIGINT) END AS MODELYR,
    regexp_replace(regexp_replace(CAST(VIN AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'),
                   '^\s+|\s+$', '', 'g') AS VIN
  FROM gv WHERE YEAR IN ({years})
),
veh AS (SELECT * FROM gv0 WHERE {vehicle_filter}),
ev AS (
  SELECT YEAR, CASEID, VEHNUM,
    regexp_replace(CAST(GAD1 AS VARCHAR), '^\s+|\s+$', '', 'g') AS G1,
    regexp_replace(CAST(GAD2 AS VARCHAR), '^\s+|\s+$', '', 'g') AS G2,
    CASE WHEN isnan(OBJCONT) THEN NULL ELSE TRY_CAST(OBJCONT AS BIGINT) END AS OC,
    CASE WHEN isnan(OBJCLASS) THEN NULL ELSE TRY_CAST(OBJCLASS AS BIGINT) END AS OCL
  FROM crash_event WHERE YEAR IN ({years})
),
ev2 AS (
  SELECT *, coalesce(CASE WHEN YEAR >= 2024 THEN OCL = 1 ELSE OC BETWEEN 1 AND 30 END, false) AS VT
  FROM ev
),
roles AS (
  SELECT YEAR, CASEID, VEHNUM AS VEHNO, VT FROM ev2 WHERE G1 = '{plane}' AND VEHNUM IS NOT NULL
  UNION ALL
  SELECT YEAR, CASEID, OC AS VEHNO, VT FROM ev2 WHERE G2 = '{plane}' AND OC IS NOT NULL
),
keys AS (SELECT YEAR, CASEID, VEHNO, bool_or(VT) AS CONTACT FROM roles GROUP BY YEAR, CASEID, VEHNO),
flags AS (
  SELECT YEAR,
    bool_or(coalesce((G1 = '{plane}' OR (G2 = '{plane}' AND OC IS NOT NULL)) AND VT, false)) AS HAS_CONTACTS
  FROM ev2 GROUP BY YEAR
),
matched AS (
  SELECT v.* FROM veh v
  LEFT JOIN flags f ON f.YEAR = v.YEAR
  LEFT JOIN keys k ON k.YEAR = v.YEAR AND k.CASEID = v.CASEID AND k.VEHNO = v.VEHNO
  WHERE NOT {plane_given}
     OR ((f.YEAR IS NULL OR k.VEHNO IS NOT NULL)
         AND (NOT {contacts_only} OR NOT coalesce(f.HAS_CONTACTS, false) OR coalesce(k.CONTACT, false)))
),
vk AS (SELECT DISTINCT YEAR, CASEID, VEHNO FROM matched),
cdc0 AS (
  SELECT YEAR, CASEID, VEHNO, EVENTNO, SRC_ROW,
    CASE WHEN isnan(DVTOTAL) THEN NULL ELSE DVTOTAL END AS DV,
    CASE WHEN {plane_given}
         THEN coalesce(regexp_replace(CAST(CDCPLANE AS VARCHAR), '^\s+|\s+$', '', 'g') = '{plane}', false)
         ELSE true END AS ON_P
  FROM cdc WHERE YEAR IN ({years})
),
cdc1 AS (
  SELECT *, bool_or(ON_P) OVER (PARTITION BY YEAR, CASEID, VEHNO) AS ANY_ON FROM cdc0
),
cdc2 AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, CASEID, VEHNO ORDER BY DV DESC, SRC_ROW) AS RN
  FROM cdc1 WHERE (ON_P OR NOT ANY_ON) AND DV IS NOT NULL AND DV <> 999
),
cdcbest AS (
  SELECT YEAR, CASEID, VEHNO, round(DV * 0.621371, 1) AS CDC_DV_MPH, EVENTNO AS CDC_EVENTNO
  FROM cdc2 WHERE RN = 1
),
st0 AS (
  SELECT YEAR, CASEID, VEHNO,
    CASE WHEN isnan(EDROBTAINED) THEN NULL ELSE TRY_CAST(EDROBTAINED AS BIGINT) END AS ST,
    row_number() OVER (PARTITION BY YEAR, CASEID, VEHNO ORDER BY SRC_ROW) AS RN
  FROM edrcollect WHERE YEAR IN ({years})
),
st1 AS (SELECT YEAR, CASEID, VEHNO, ST FROM st0 WHERE RN = 1),
evr AS (
  SELECT YEAR, CASEID, VEHNO,
    CASE WHEN isnan(CDCEVENT) THEN NULL ELSE TRY_CAST(CDCEVENT AS BIGINT) END AS CE,
    CASE WHEN isnan(MAXDVLONG) THEN NULL ELSE MAXDVLONG END AS LO,
    CASE WHEN isnan(MAXDVLAT) THEN NULL ELSE MAXDVLAT END AS LA
  FROM edrevent WHERE YEAR IN ({years})
),
evr2 AS (
  SELECT *,
    CASE WHEN LO IS NULL OR LA IS NULL THEN NULL
         WHEN LO IN (888, 997) AND LA IN (888, 997) THEN NULL
         WHEN LO IN (888, 997) THEN abs(LA)
         WHEN LA IN (888, 997) THEN abs(LO)
         ELSE sqrt(LO * LO + LA * LA) END AS R,
    coalesce(LO IN (888, 997) AND LA IN (888, 997), false) AS BOTH_S,
    coalesce(CE BETWEEN 1 AND 30 OR CE = 95, false) AS REL
  FROM evr
),
summ AS (
  SELECT e.YEAR, e.CASEID, e.VEHNO, count(*) AS N, max(e.R) AS MAXR,
    bool_or(e.REL) AS ANYREL, bool_or(e.BOTH_S) AS ANYBOTH,
    max(CASE WHEN e.CE = c.CDC_EVENTNO THEN e.R END) AS MATCHR
  FROM evr2 e
  LEFT JOIN cdcbest c ON c.YEAR = e.YEAR AND c.CASEID = e.CASEID AND c.VEHNO = e.VEHNO
  GROUP BY e.YEAR, e.CASEID, e.VEHNO
),
dv AS (
  SELECT vk.YEAR, vk.CASEID, vk.VEHNO, c.CDC_DV_MPH,
    CASE WHEN s.ST IS NULL THEN NULL
         WHEN s.ST = 2 THEN CAST(5.0 AS DOUBLE)
         WHEN s.ST <> 1 OR coalesce(m.N, 0) = 0 THEN NULL
         WHEN m.N = 1 AND m.ANYBOTH THEN NULL
         WHEN m.N = 1 THEN round(m.MAXR * 0.621371, 1)
         ELSE {multi_value} END AS EDR_DV_MPH,
    CASE WHEN s.ST IS NULL THEN NULL
         WHEN s.ST = 2 THEN '{note_no_event}'
         WHEN s.ST <> 1 OR coalesce(m.N, 0) = 0 THEN NULL
         WHEN m.N = 1 AND m.ANYBOTH THEN NULL
         WHEN m.N = 1 AND m.ANYREL THEN '{note_confirmed}'
         WHEN m.N = 1 THEN '{note_single}'
         ELSE {multi_note} END AS EDR_NOTE
  FROM vk
  LEFT JOIN cdcbest c ON c.YEAR = vk.YEAR AND c.CASEID = vk.CASEID AND c.VEHNO = vk.VEHNO
  LEFT JOIN st1 s ON s.YEAR = vk.YEAR AND s.CASEID = vk.CASEID AND s.VEHNO = vk.VEHNO
  LEFT JOIN summ m ON m.YEAR = vk.YEAR AND m.CASEID = vk.CASEID AND m.VEHNO = vk.VEHNO
)
SELECT mt.CASEID, mt.VEHNO, mt.MAKE, mt.MODEL, mt.MODELYR, mt.VIN,
  '{label}' AS DAMAGE_PLANE, d.CDC_DV_MPH, d.EDR_DV_MPH, d.EDR_NOTE,
  '{prefix}' || CAST(mt.CASEID AS VARCHAR) AS CRASHVIEWER_URL
FROM matched mt
JOIN dv d ON d.YEAR = mt.YEAR AND d.CASEID = mt.CASEID AND d.VEHNO = mt.VEHNO
WHERE (d.CDC_DV_MPH IS NOT NULL OR d.EDR_DV_MPH IS NOT NULL) {dv_filter}
"""


def vehicle_search_sql(
    make: int,
    model: int | None = None,
    modelyr_min: int | None = None,
    modelyr_max: int | None = None,
    plane: str | None = None,
    dv_min: float | None = None,
    dv_max: float | None = None,
    contacts_only: bool = False,
    years=None,
    prefix: str = CASE_VIEWER_PREFIX,
    vehicle_filter: str | None = None,
) -> str:
    """The search as DuckDB SQL for the given arguments.

    ``vehicle_filter`` replaces the make and model conditions (a condition on
    the typed MAKE and MODEL columns of ``gv0``).
    """
    ys = sorted(set(years)) if years is not None else list(RELEASE_YEARS)
    conds = [vehicle_filter] if vehicle_filter else [f"MAKE = {int(make)}"]
    if model is not None and not vehicle_filter:
        conds.append(f"MODEL = {int(model)}")
    if modelyr_min is not None:
        conds.append(f"MODELYR >= {int(modelyr_min)}")
    if modelyr_max is not None:
        conds.append(f"MODELYR <= {int(modelyr_max)}")
    dv = ""
    pref = "coalesce(d.CDC_DV_MPH, d.EDR_DV_MPH)"
    if dv_min is not None:
        dv += f" AND {pref} >= {float(dv_min)!r}"
    if dv_max is not None:
        dv += f" AND {pref} <= {float(dv_max)!r}"
    given = plane is not None
    if given:
        multi_value = "round(m.MATCHR * 0.621371, 1)"
        multi_note = f"CASE WHEN m.MATCHR IS NOT NULL THEN '{NOTE_MATCHED}' ELSE '{NOTE_NO_MATCH}' END"
    else:
        multi_value = "NULL"
        multi_note = f"'{NOTE_MULTIPLE}'"
    return VEHICLE_SEARCH_SQL.format(
        years=", ".join(str(y) for y in ys) if ys else "NULL",
        vehicle_filter=" AND ".join(conds),
        plane=(plane or "").upper(),
        plane_given="true" if given else "false",
        contacts_only="true" if (contacts_only and given) else "false",
        multi_value=multi_value,
        multi_note=multi_note,
        dv_filter=dv,
        label=plane if plane else ANY_PLANE,
        prefix=prefix,
        note_no_event=NOTE_NO_EVENT,
        note_confirmed=NOTE_CONFIRMED,
        note_single=NOTE_SINGLE_UNCERTAIN,
    )
