"""Reference SQL: what each job returns, stated in plain SQL over the tables.

Each ``sql/<name>.sql`` states the result of the job of the same name over
views named like the Parquet tables.  Files starting with ``_`` are shared
CTE fragments, spliced in where a query names them in braces
(``{feed_ledger}``, ``{months}``, ...).  The SQL is written for DuckDB and
serves as an independent statement of each job's result in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    fragments = sorted(p.stem[1:] for p in SQL_DIR.glob("_*.sql"))
    for _ in range(len(fragments) + 1):
        found = [f for f in fragments if "{" + f + "}" in text]
        if not found:
            return text
        for fragment in found:
            text = text.replace("{" + fragment + "}", _fragment(fragment))
    raise ValueError(f"fragments of {name} nest too deeply")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
