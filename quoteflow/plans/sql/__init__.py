"""Reference SQL for the batch jobs, for checking them against an independent engine.

Each ``<name>.sql`` states in plain SQL (DuckDB dialect, over views named like
the tables) what the job of that name returns.  Files starting with ``_``
hold shared common table expressions; ``{snippet}`` in a file is replaced by
the snippet of that name.  Report windows are fixed at the packaged report
instant, one hour back.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with shared snippets filled in."""
    return fill_snippets(_read(name))


def fill_snippets(sql: str) -> str:
    """``sql`` with each ``{snippet}`` replaced by the shared snippet of that name."""
    return _PLACEHOLDER.sub(lambda m: _read("_" + m.group(1)), sql)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
