"""Load the DuckDB SQL equivalent of a query. The SQL expects the input tables as views."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    if name not in ctes:
        sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for entry in dependencies.split(", "):
                dependency, _, alias = entry.partition(" as ")
                _collect_dependencies(dependency, ctes)
                if alias:
                    ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[name] = sql
    return ctes


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` with its ``-- uses:`` dependencies prepended as CTEs.

    An entry ``<file> as <table>`` shadows an input table with that file's result.
    """
    cte_sql = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
