"""Load the reference SQL statements used to validate query results with DuckDB.

Each statement is a file in the `sql` folder next to its query's code and references the input tables by name. Within a
statement, a `$name` placeholder expands to the named statement as a subquery.
"""

from pathlib import Path
from string import Template


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those only used as subqueries."""
    return sorted(_files())


def statement(name: str) -> str:
    """Return the SQL text of a statement with its placeholders expanded recursively."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery: f"(\n{statement(subquery)})"
            for subquery in template.get_identifiers()
        }
    )


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
