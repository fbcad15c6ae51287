"""DuckDB reference SQL for the queries SQL can state, used to test the Spark plans.

Each query's SQL lives in ``sql/<query>.sql``; a first line ``-- uses: a, b`` names
shared fragments (``sql/a.sql`` ...) that are prepended as common table expressions,
and a trailing ``; approximate`` marks SQL whose floating-point sums may differ from
Spark's in the last rounded digit. Tables are expected as views named after the
delivered tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"silver", "product_mart", "team_mart"}


def _header(name: str) -> tuple[list[str], bool]:
    first = (SQL_DIR / f"{name}.sql").read_text().partition("\n")[0]
    if not first.startswith("-- uses:"):
        return [], False
    uses, _, flags = first[len("-- uses:"):].partition(";")
    return [u.strip() for u in uses.split(",") if u.strip()], "approximate" in flags


def available(exact: bool = True) -> list[str]:
    """Queries with reference SQL; with ``exact`` only those whose results match exactly."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    return [n for n in names if _header(n)[1] != exact]


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if not first.startswith("-- uses:"):
        return body
    parts = _header(name)[0]
    ctes = ",\n".join(f"{p} AS (\n{(SQL_DIR / f'{p}.sql').read_text()}\n)" for p in parts)
    rest = rest.lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
