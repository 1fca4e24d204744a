"""Reference SQL for the jobs, one DuckDB statement per job in ``sql/<job>.sql``.

Each statement restates what its job returns over the same tables (registered
as views named after the tables) in plain SQL, without the library.  The test
suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("spendgrid.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
