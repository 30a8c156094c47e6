"""Reference SQL implementations of the queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect, over the source tables. They
are written for clarity rather than scale, and the tests compare the Spark jobs against them.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _statement_files() -> dict[str, Traversable]:
    folders = [
        package / "sql" for package in files(__package__).iterdir() if package.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def has_statement(name: str) -> bool:
    """Return whether any package contains ``sql/<name>.sql``."""
    return name in _statement_files()


def load_statement(name: str) -> str:
    """Load the statement ``name``, recursively inlining each ``${other}`` as a subquery."""
    sql = _statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
