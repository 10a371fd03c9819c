"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

Each file is a plain SQL query over the catalog tables registered as views under their table
names.  The test suite runs it with DuckDB next to the Spark job and compares the results;
only queries whose result SQL can state exactly have a file.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """``{query name: SQL text}`` for every SQL file in this folder."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
