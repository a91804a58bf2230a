"""Helpers to compose the reference SQL that tests compare jobs against.

The SQL is DuckDB dialect over views named like the tables.  Shared
sub-queries are defined once and joined into ``WITH`` clauses.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    *ctes, final = parts
    if not ctes:
        return final.strip()
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + final.strip()
