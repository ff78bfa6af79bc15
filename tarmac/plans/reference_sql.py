"""Shared building blocks of the DuckDB reference statements kept beside the queries.

The statements state what a query returns with an independent engine; the text here is the
common part: canonical unit IDs, cleaned fault codes, and the valid readings and technician
actions every gold statement starts from.
"""

from tarmac.plans.telemetry import TELEMETRY_REFERENCE_CTES


def _canonical_sql(expr: str) -> str:
    """DuckDB text of the canonical unit ID of ``expr`` (see ``canonical_unit_id``)."""
    t = f"upper(regexp_replace({expr}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))"
    pat = "'^(TOW|BELT|GPU)[-_ ‐]?([0-9]{1,4})$'"
    num = f"try_cast(regexp_extract({t}, {pat}, 2) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({t}, {pat}) AND {num} BETWEEN 1 AND 999 "
            f"THEN regexp_extract({t}, {pat}, 1) || '-' || lpad(CAST({num} AS VARCHAR), 3, '0') END")


def _fault_clean_sql(expr: str) -> str:
    return f"nullif(upper(regexp_replace({expr}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')), '')"



GOLD_REFERENCE_CTES = TELEMETRY_REFERENCE_CTES.rstrip() + f""",
valid AS (
  SELECT *, regexp_extract(equipment_id, '^((TOW|BELT|GPU)-[0-9]{{3}})', 1) AS unit,
    CAST(parsed_timestamp AS DATE) AS day,
    {_fault_clean_sql('fault_code')} AS fault_code_clean
  FROM flagged WHERE is_valid
), log_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY object_name
    ORDER BY last_modified DESC, upload_id DESC) AS rn FROM technician_log_uploads) WHERE rn = 1
), actions AS (
  SELECT object_name, action, {_canonical_sql('equipment_id')} AS unit,
    CASE WHEN regexp_matches("timestamp", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?$')
      THEN try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                         WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN "timestamp"
                         ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS t
  FROM log_latest
)
"""

