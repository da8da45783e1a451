"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

Each ``<job>.sql`` file is one SELECT over the raw tables, registered as views
under their table names.  A first line ``-- needs: a, b`` names other jobs the
query reads as if they were tables; :func:`reference_sql` inlines them as CTEs
in dependency order.  The test suite runs these in DuckDB and compares the
rows with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def _needs(text: str) -> list[str]:
    match = _NEEDS.search(text)
    if not match:
        return []
    return [n.strip() for n in match.group(1).split(",") if n.strip()]


def reference_sql(name: str) -> str:
    """The self-contained SQL of one job, dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n)"
