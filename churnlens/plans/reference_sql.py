"""Reference SQL for jobs whose result can be stated exactly.

Each `sql/<job>.sql` computes, over the input tables registered as views under their
own names, the rows the job of that name returns with its default parameters. The SQL
is plain enough to run on a single-node engine over small tables, which makes it a
check on the Spark plan rather than a second implementation for production use.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job `name`."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
