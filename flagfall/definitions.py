"""Reference SQL definitions of each result, written for DuckDB over an extract's tables.

The queries live in the ``sql`` directory next to the code they describe. They favour obvious
correctness over performance, and the tests compare the Spark jobs' output against them. Within a
query, ``$name`` references the result of another definition.
"""

from pathlib import Path
from string import Template

SQL_DEFINITION_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_sql_references(SQL_DEFINITION_PATHS[name].read_text(encoding="utf-8"))


def expand_sql_references(query: str) -> str:
    """Replace each ``$name`` in the query with that definition as a subquery."""
    template = Template(query)
    return template.substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
