"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is a plain SELECT over the stored
tables, registered as views under their table names. Files may refer to two
shared relations that :func:`reference_sql` defines in front of them:

* ``decoded`` – every distinct transaction record with its rejection reason
  (``decoded_transactions.sql``);
* ``tx``      – the valid rows of ``decoded``.

The statements are independent, record-at-a-time restatements of the rules,
used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "decoded_transactions"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _SHARED)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _read(name).strip().rstrip(";")
    decoded = _read(_SHARED).strip().rstrip(";")
    return (f"WITH decoded AS ({decoded}),\n"
            f"tx AS (SELECT * FROM decoded WHERE reason IS NULL)\n"
            f"SELECT * FROM ({body}) AS result")
