"""Tests that the query catalogue in ``docs`` stays in sync with the query schemas."""

import re
from pathlib import Path
from airlens.config import MEASURES
from airlens.queries.definitions import load_sql_definition
from tests.helpers import run_sql
from tests.test_definitions import STATEMENTS


def parse_documented_columns() -> dict[str, list[str]]:
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    text = re.sub(r"the\s18\smeasures", " ".join(MEASURES), text)
    entries = re.findall(r"### `(\w+)`.*?Columns: (.*?)\.", text, re.DOTALL)
    return {name: re.findall(r"\w+", columns) for name, columns in entries}


def test_documented_columns_match_sql_definitions(empty_dir):
    documented_columns = parse_documented_columns()
    for query, statement in STATEMENTS.items():
        sql_result = run_sql(empty_dir, load_sql_definition(statement))
        assert documented_columns[query.__name__] == sql_result.schema.names
