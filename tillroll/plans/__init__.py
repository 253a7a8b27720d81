"""Ready-made analyses: diner loyalty, pizza delivery, weekly sales and array programs.

Every analysis that can be stated exactly ships with a DuckDB SQL statement
beside its code that computes the same rows independently; the test suite
compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored beside the analyses of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
