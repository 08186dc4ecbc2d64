"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over speed, using self-joins, unpartitioned windows and recursion.
Tests register the input tables by name and compare each query's result with its reference SQL.
"""

import re
from importlib.resources import files

# CTEs that statements can reference by name, each listed after its dependencies.
_SHARED_CTES = ("history", "raw_fields", "staged", "message_objects", "verdicts")


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by query name."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): with_shared_ctes(entry.read_text())
        for entry in sql_files
    }


def with_shared_ctes(statement: str) -> str:
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            body = files(__name__).joinpath("shared", f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


# Two queries add a processing timestamp to rows. These statements cover all their other output.
ACCEPTED_PAYLOADS = with_shared_ctes(
    "SELECT text AS event_json FROM verdicts WHERE reject_reason IS NULL"
)
RAW_TABLE_AFTER_REPLAY = with_shared_ctes("""
    SELECT event_json, false AS inserted, ingested_at FROM raw_events
    UNION ALL
    SELECT DISTINCT text, true, NULL FROM verdicts
    WHERE reject_reason IS NULL AND text NOT IN (SELECT event_json FROM raw_events)
""")
