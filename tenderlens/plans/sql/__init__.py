"""Reference implementations of the jobs in DuckDB SQL.

``<job>.sql`` returns the same rows as the job of that name, and the tests compare the two.
Shared subqueries are in ``relations/``. A file declares its dependencies with a
``-- uses: first, second`` line, and they are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load each SQL file in ``folder`` as a self-contained query over the input tables."""
    paths = sorted(folder.glob("*.sql"))
    return {path.stem: with_relations(path.read_text("utf-8")) for path in paths}


def with_relations(query: str) -> str:
    """Prepend the relations that ``query`` depends on as CTEs."""
    relations = _resolve_relations(query)
    if not relations:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_relations(query: str) -> dict[str, str]:
    """Return the direct and transitive dependencies of ``query`` in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            body = next(_SQL_DIR.rglob(f"{name}.sql")).read_text("utf-8")
            dependencies |= _resolve_relations(body) | {name: body}
    return dependencies
