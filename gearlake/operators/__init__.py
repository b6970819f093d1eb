"""DataFrame -> DataFrame operators of the warehouse and its analytics.

Several operators have reference SQL (DuckDB dialect) in a ``<query>.sql`` file beside their code,
stating what they return over the input tables; :func:`reference_sql` collects them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables registered as views under their names."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
