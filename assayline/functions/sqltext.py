"""Helpers for composing the specification SQL kept beside each operator.

The SQL states, in a second engine's dialect (DuckDB over the raw tables
registered as views), what an operator returns.  Tests run both and compare.
Timestamps come out as UTC wall-clock values without a zone.
"""

from __future__ import annotations


def with_layers(*layers: tuple[str, str], select: str) -> str:
    """``WITH name AS (body), ... select`` from (name, body) pairs, in dependency order."""
    seen: dict[str, str] = {}
    for name, body in layers:
        seen.setdefault(name, body)
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in seen.items())
    return f"WITH {ctes}\n{select}"
