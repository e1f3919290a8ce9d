"""DuckDB SQL that states what a job returns, kept beside the job's code.

Each ``.sql`` file computes one job's result directly from the raw tables
(registered as views under their table names), written plainly so it can be
read as a specification and used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The SQL file ``name.sql`` of a package such as ``martwright.operators``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
