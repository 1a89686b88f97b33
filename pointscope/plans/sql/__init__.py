"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

Each file runs over views named after the tables (``points``, ``point_lines``, ...) and is
used by the tests to check the Spark job against an independent engine. A query with no file
here has no SQL statement of its result (model fits, sketches, streams).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def query_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
