"""Reference SQL for the jobs, written for DuckDB over the input tables registered as views.

Each ``sql/<job>.sql`` file states what the job of the same name returns.
A file whose first line is ``-- uses: <name>[, <name>]`` continues the shared CTEs of
``sql/<name>.sql`` (it starts with a further CTE or with the final SELECT).
Shared CTE files themselves are not queries.
"""

from __future__ import annotations

from importlib import resources

SHARED = {"gated_orders", "gated_invoices", "scanned_web", "gated_web", "order_schema_checks", "reprocessed", "web_schema_drift"}


def _text(name: str) -> str:
    return resources.files("rowgate.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def shared_sql(name: str) -> str:
    """The shared CTEs of ``sql/<name>.sql``, for SQL that continues them."""
    return _strip_comments(_text(name))


def oracle_sql_for(name: str) -> str:
    """The complete reference SQL of one job."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        shared = [shared_sql(s.strip()).lstrip() for s in first.split(":", 1)[1].split(",")]
        # A later shared file that opens its own WITH continues the earlier ones.
        shared = [shared[0], *[", " + s[len("WITH"):].lstrip() if s.startswith("WITH") else s for s in shared[1:]]]
        return "\n".join([*shared, _strip_comments(body).lstrip()])
    return _strip_comments(body)


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files("rowgate.jobs").joinpath("sql").iterdir()
        if p.name.endswith(".sql")
    )
    return {n: oracle_sql_for(n) for n in names if n not in SHARED}
