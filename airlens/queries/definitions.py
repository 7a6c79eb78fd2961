"""Reference SQL definitions of the queries, not optimized for scale.

The statements in ``sql/`` use the DuckDB dialect and read the input tables by name. The tests
compare each query's output with its reference SQL.
"""

import re
from importlib.resources import files


def _read_statement(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def inline_dependencies(statement: str) -> str:
    """Return the statement with its ``-- uses:`` dependencies recursively inlined as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                collect_dependencies(_read_statement(name))
                ctes.setdefault(name, _read_statement(name))

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_statement(name))
