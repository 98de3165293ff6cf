"""DuckDB statements that restate queries independently of Spark, used to test them.

``sql/NAME.sql`` holds the final SELECT of the query NAME over the input tables, registered as views
under their own names. Shared common table expressions live in ``sql/fragments``; a file names the
fragments it needs on a ``-- uses:`` line, and :func:`oracle_queries` assembles one WITH statement.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses:"


def _split(text: str) -> tuple[list[str], str]:
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith(USES):
            uses += [u.strip() for u in line[len(USES):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip()


def _fragments() -> dict[str, tuple[list[str], str]]:
    folder = resources.files(__package__) / "sql" / "fragments"
    return {p.name[:-4]: _split(p.read_text(encoding="utf-8")) for p in folder.iterdir() if p.name.endswith(".sql")}


def assemble(text: str, fragments: dict[str, tuple[list[str], str]]) -> str:
    uses, body = _split(text)
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in fragments[name][0]:
            visit(dep)
        order.append(name)

    for name in uses:
        visit(name)
    if not order:
        return body
    ctes = ",\n".join(fragments[name][1] for name in order)
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    fragments = _fragments()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = assemble(entry.read_text(encoding="utf-8"), fragments)
    return out
