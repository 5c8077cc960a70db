"""Plain-SQL statements of what the named jobs return, for cross-checking.

Each job with an exact answer has ``sql/<job>.sql`` beside this module. The
statement reads the input tables under their own names and builds on the
stages in ``sql/batch_stages.sql``. It runs on DuckDB; jobs whose answer is an
estimate or depends on arrival order have no statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAGES_FILE = "batch_stages.sql"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / name).read_text(encoding="utf-8").strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != STAGES_FILE)


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``."""
    stages = _strip_comments(_read(STAGES_FILE))
    body = _read(f"{name}.sql")
    glue = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH\n{stages}{glue}{body}"
