"""Report operators: functions from DataFrames to a DataFrame.

Some reports ship an independent SQL statement of what they compute, as a
``<report>.sql`` file beside the module that builds them.  The statements
are written for DuckDB over the same tables registered as views under their
own names, and serve as a second opinion in the test-suite.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement shipped for report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_sql_statement(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
