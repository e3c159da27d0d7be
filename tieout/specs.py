"""Executable specifications: reference DuckDB queries that define each job's expected output.

Each ``.sql`` file is stored next to its job, and the tests compare their results. The SQL favours clarity over speed
and reads each input table from a view of the same name. ``${name}`` expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_spec_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.glob("*/*.sql")}


def load_spec_sql(name: str) -> str:
    """Load a specification's SQL, recursively expanding its includes."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"\n{load_spec_sql(match[1])}",
        path.read_text(encoding="utf-8"),
    )
