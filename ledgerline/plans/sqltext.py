"""SQL fragments shared by the DuckDB statements that state what the jobs return.

These build the text of the statements kept beside each job; they are not
used to run the jobs themselves.
"""

from __future__ import annotations

# Exact event-time text form, and its DuckDB parse.
EVENT_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def ts(col: str = "event_time") -> str:
    """SQL: the event-time text as a timestamp, null unless in the exact form."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{EVENT_TIME_RE}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
    )


def num(col: str) -> str:
    """SQL: the text as a double, null unless a plain decimal number."""
    return f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def is_num(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}), '{NUMBER_RE}'), false)"


# Keyed landing rows with the parsed time as ts.
KEYED = f"""keyed AS (
  SELECT *, {ts()} AS ts FROM txn_landing
  WHERE id IS NOT NULL AND customer_id IS NOT NULL
)"""

# Keyed rows with a valid time.
TIMED = KEYED + """,
timed AS (SELECT * FROM keyed WHERE ts IS NOT NULL)"""

HOUR = "strftime(ts, '%Y-%m-%d-%H')"
