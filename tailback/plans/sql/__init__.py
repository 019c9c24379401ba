"""Reference DuckDB queries for the plans, written against views named after the input tables.

Each ``<plan>.sql`` favours clarity over performance and defines the plan's expected output in
tests. ``$name`` is a placeholder for the common table expression in ``shared/<name>.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def load_definitions() -> dict[str, str]:
    """Load the available reference queries, keyed by plan name, with shared CTEs expanded."""
    sql_dir = files(__package__)
    shared_ctes = {
        name: f"{name} AS (\n{body})"
        for name, body in _read(sql_dir / "shared").items()
    }
    return {
        name: _expand_shared_sql(sql, shared_ctes)
        for name, sql in _read(sql_dir).items()
    }


def _expand_shared_sql(sql: str, shared_ctes: dict[str, str]) -> str:
    while Template(sql).get_identifiers():
        sql = Template(sql).substitute(shared_ctes)
    return sql


def _read(sql_dir: Traversable) -> dict[str, str]:
    entries = sorted(sql_dir.iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
