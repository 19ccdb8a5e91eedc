"""What the queries return, stated a second time in plain SQL for DuckDB.

Each ``.sql`` file lies beside the query of its name and may read the raw tables and other
files' results. The statements favour the obvious over the fast; tests compare the two.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the text of every SQL file by its name."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def build_definition_sql(name: str) -> str:
    """Return one statement that computes the named result from the raw tables alone."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(statement: str) -> str:
    """Put the results that a statement reads before it, as common table expressions."""
    needed: dict[str, str] = {}

    def gather(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text):
            if name in statements() and name not in needed:
                gather(statements()[name])
                needed[name] = statements()[name]

    gather(statement)
    steps = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in needed.items()
    )
    return f"WITH {steps}\n{statement}"
