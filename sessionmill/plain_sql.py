"""The plain SQL that states what each query returns, for checking the jobs on DuckDB.

Every package keeps its statements in `sql/<what it computes>.sql`. They read the datasets of a data
folder as views, and each other by name: a line `-- uses: a, b` brings those in as common table
expressions. DuckDB's JSON reader is more lenient than the jobs (trailing commas, repeated member
names), so such input is tested with expected values instead.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """All statements by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """The named statement with all that it uses, ready to run."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        text = statement_files()[part].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", text, flags=re.MULTILINE):
            for used in line.split(", "):
                add(used)
        parts.setdefault(part, text)

    add(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
