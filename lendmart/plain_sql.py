"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is a file in the `sql` folder next to its query. It is written for readability, not
speed, and the tests check the Spark results against it. `${name}` references another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_references(sql: str) -> str:
    """Replace each `${name}` in `sql` with the named statement as a parenthesized subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def load_statement(name: str) -> str:
    """Load the SQL statement called `name`, with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    return name in _SQL_FILES
