"""Shared pieces of the DuckDB expected-result SQL that tests compare the Spark plans with.

The fragments restate the parsing rules of :mod:`carepulse.functions.parsing`
in DuckDB's dialect, so each expected-result query reads the raw landed tables
(``admission_claims``, ``bed_reports``, ``registry_pages``) directly.
"""

# White space trimmed from both ends of source text.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# A plain decimal number with an optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_int(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') "
        f"THEN TRY_CAST(ROUND(TRY_CAST({t} AS DECIMAL(38,18))) AS INTEGER) END)"
    )


def sql_double(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def sql_date(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') "
        f"THEN TRY_CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"
    )


def sql_json_field(name: str, kind: str) -> str:
    """A field of the JSON record ``rec``: text decoded, other kinds cast (NULL when unreadable)."""
    if kind == "VARCHAR":
        return f"json_extract_string(rec, '$.{name}')"
    return f"TRY_CAST(json_extract_string(rec, '$.{name}') AS {kind})"
