"""Reference SQL for DuckDB that states what several jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the job of the same name over the tables registered as views
under their names. ``{{other}}`` inside a file stands for the text of ``sql/other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
