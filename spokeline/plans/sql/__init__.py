"""Reference DuckDB SQL for each exact query, run against views of the landed tables.

The statements favour clarity over performance, and the tests compare the Spark results against them.
``$name`` in a statement is a placeholder for the subquery in ``name.sql``.
"""

from importlib import resources
from string import Template


def names() -> list[str]:
    """List all statement names, covering both named queries and their shared subqueries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies recursively inlined as subqueries."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"(\n{statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
