"""DataFrame-to-DataFrame operators.

Some operators ship reference SQL beside their code, as ``<name>.sql`` files
in this folder or as ``*_SQL`` constants in their module. The SQL states the
same result in a plain relational form (for DuckDB, with the tables
registered as views under their names) and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL stored in ``<name>.sql`` next to the operators."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
