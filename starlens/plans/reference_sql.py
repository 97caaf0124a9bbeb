"""Reference SQL for the jobs, one ``.sql`` file per job in ``sql/``.

Each file states, in plain SQL over views named after the input tables
(``reviews``, ``businesses``, ``lexicons``), what its job of the same name in
:mod:`starlens.plans.jobs` returns.  The tests run them on DuckDB and compare;
jobs whose answer is approximate, learned or depends on saved state have no
file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("starlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return (resources.files("starlens.plans") / "sql" / f"{name}.sql").read_text()
