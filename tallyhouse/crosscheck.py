"""Reference SQL queries for validating job output with DuckDB on small datasets.

Each package has a ``sql`` directory with one ``SELECT`` per file, written for the default settings. A file
declares its dependencies in a ``-- uses: a, b`` line, and these are prepended to the query as CTEs.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }


def statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained SQL statement for ``name`` over the landed tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions[cte]})"
        for cte in _resolve_dependency_order(name, definitions)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str, definitions: Mapping[str, str]) -> list[str]:
    deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", definitions[name], re.MULTILINE)
        for dep in line.split(", ")
    ]
    upstream = [
        cte for dep in deps for cte in _resolve_dependency_order(dep, definitions)
    ]
    return [*dict.fromkeys(upstream), name]
