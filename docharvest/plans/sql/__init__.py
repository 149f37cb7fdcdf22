"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file here reads the input tables as views named after
them.  Two shorthands keep the files readable: ``{{fields}}`` expands to the
70 stored snapshot columns in stored order, and ``{{num(expr)}}`` to the
rule that text counts as a number only when it is all ASCII digits.
"""

from __future__ import annotations

import re
from pathlib import Path

from docharvest.schemas import SNAPSHOT_FIELDS

_HERE = Path(__file__).parent
_NUM = re.compile(r"\{\{num\(([^()]*)\)\}\}")


def _expand(sql: str) -> str:
    sql = sql.replace("{{fields}}", ", ".join(SNAPSHOT_FIELDS))
    return _NUM.sub(
        lambda m: f"(CASE WHEN regexp_full_match({m.group(1)}, '[0-9]+') THEN TRY_CAST({m.group(1)} AS BIGINT) END)",
        sql,
    )


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the input tables."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
