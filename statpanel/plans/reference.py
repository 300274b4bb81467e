"""Reference SQL of the jobs: plain SQL over the landed tables as views.

Each ``sql/<job>.sql`` file states, independently of the Spark code, what
the job of that name returns; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("statpanel.plans").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
