"""DataFrame-to-DataFrame operators, grouped by subject.

Each report that can be stated in plain SQL has that SQL in a ``.sql`` file
beside its module; :func:`reference_sql` returns it. The tests run it in DuckDB
over the same tables and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of report ``name`` (tables as views under their names)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
