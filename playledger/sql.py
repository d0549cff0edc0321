"""Reference SQL for each job's output, in the DuckDB dialect.

Each statement is stored in a ``.sql`` file next to its job and refers to input tables by file
name. The statements are written for clarity and share no code with the Spark jobs; the tests
compare the results of the two. A ``-- uses: a, b`` line includes the statements ``a`` and ``b``
as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return resolve_dependencies(statement_files()[name].read_text(encoding="utf-8"))


def resolve_dependencies(query: str) -> str:
    """Inline the statements listed in the query's ``-- uses:`` lines as CTEs."""
    dependencies = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
