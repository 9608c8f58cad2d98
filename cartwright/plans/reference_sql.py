"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each job's statement lives in ``sql/<job>.sql`` beside the job code. Statements of the
reports start from cleaned tables: ``standardized_orders`` (every raw order with its
cleaned columns), ``clean_products`` and ``clean_inventory``, which the caller provides
as views beside the raw ``sales_orders``, ``products`` and ``inventory``. Inputs derived
from those are shared in ``sql/_cleaned_inputs.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CLEANED_TABLES = ("standardized_orders", "clean_products", "clean_inventory")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _shared() -> str:
    return "\n".join(line for line in _read("_cleaned_inputs").splitlines() if not line.startswith("--"))


def needs_cleaned_tables(name: str) -> bool:
    """Whether the statement of job ``name`` reads more than the raw tables."""
    derived = re.findall(r"^(\w+) AS \(", _shared(), re.MULTILINE)
    return re.search(rf"\b({'|'.join([*CLEANED_TABLES, *derived])})\b", _read(name)) is not None


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    body = _read(name)
    if not needs_cleaned_tables(name):
        return body
    if body.upper().startswith("WITH "):
        return f"WITH {_shared()},\n{body[5:]}"
    return f"WITH {_shared()}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
