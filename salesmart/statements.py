"""Reference SQL statements, in DuckDB's dialect, that define each job's expected result.

Each statement is named after its job, is stored in the ``sql`` directory of the job's package, and
reads the landed tables. The statements favor clarity over scalability; the tests compare each job
against its statement. ``$name`` is a placeholder for the shared SQL in ``plans/sql/name.sql``.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from string import Template


def expand_statement(statement: str) -> str:
    """Replace a statement's ``$name`` placeholders with the shared SQL definitions."""
    shared_sql = {
        sql_file.name.removesuffix(".sql"): sql_file.read_text().rstrip()
        for sql_file in (files("salesmart.plans") / "sql").iterdir()
    }
    return Template(statement).substitute(shared_sql)


def get_statement(job: Callable) -> str | None:
    """Return the job's SQL, or None if its result is nondeterministic or not expressible in SQL."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return expand_statement(sql_path.read_text()) if sql_path.is_file() else None
