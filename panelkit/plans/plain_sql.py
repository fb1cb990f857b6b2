"""Reference implementations of selected jobs in DuckDB SQL, over views named after the input tables.

The statements favour readability over scalability. Tests compare job output against their results.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """List the jobs that have a reference SQL statement. Files with a leading underscore are shared fragments."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if not path.name.startswith("_")
    )


def load_statement(name: str) -> str:
    """Load a job's SQL, recursively replacing each ``$placeholder`` with the statement of that name."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text())
    return template.substitute(
        {
            identifier: load_statement(identifier)
            for identifier in template.get_identifiers()
        }
    )
