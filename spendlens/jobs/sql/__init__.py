"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``<query>.sql`` file answers the query of that name over the raw tables registered as
views under their table names. Queries over the cleaned master share ``clean_master.sql``,
which restates the whole cleaning (trimming, not-available tokens, parsing, folder years,
per-file keep-first) in SQL; files whose first line is ``-- over: clean_master`` get it
prefixed as a ``WITH`` clause (its steps ``raw``, ``trimmed``, ``typed`` and ``master`` are
then available by name). A ``-- uses: a, b`` line after it adds the named queries' results as
steps ``a`` and ``b`` (each is itself over the cleaned master). The SQL is an independent
statement of the results, used to test the Spark plans, not a way of running them.
"""

from __future__ import annotations

from importlib import resources

MASTER_PREFIX = "clean_master"
USES = "-- uses: "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _query_body(name: str) -> str:
    """The named query's SQL without its leading comment lines."""
    lines = _text(name).splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def query_sql(name: str) -> str:
    """Full SQL of the named query, with the cleaned-master definition prefixed when used."""
    body = _text(name)
    if not body.startswith(f"-- over: {MASTER_PREFIX}"):
        return body
    prefix = _text(MASTER_PREFIX).rstrip()
    lines = body.splitlines()
    for line in lines:
        if line.startswith(USES):
            for used in (u.strip() for u in line[len(USES) :].split(",")):
                prefix += f",\n{used} AS (\n{_query_body(used)}\n)"
    code = [i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--")]
    if code and lines[code[0]].lstrip().upper().startswith("WITH "):
        # The body's own WITH list continues the prefix's.
        first = lines[code[0]].lstrip()[5:]
        lines = lines[: code[0]] + [", " + first] + lines[code[0] + 1 :]
    return prefix + "\n" + "\n".join(lines) + "\n"


def oracle_queries() -> dict[str, str]:
    """Every named query that has reference SQL."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != MASTER_PREFIX
    )
    return {n: query_sql(n) for n in names}
