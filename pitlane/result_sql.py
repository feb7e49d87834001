"""Independent SQL statements of what the queries return, for testing.

Each ``sql/<query>.sql`` file (beside the module of that query) states one
query's result in DuckDB SQL over the raw tables (registered as views under
their table names).
Typing of the raw text is stated once in ``typed_tables.sql`` and prefixed to
every statement as common table expressions.  The SQL is used only to check
the Spark queries; nothing in the library runs it.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SQL_DIR = PACKAGE_DIR / "operators" / "sql"
# Folders holding one statement per query, each beside the code of its queries.
STATEMENT_DIRS = [SQL_DIR, PACKAGE_DIR / "plans" / "sql", PACKAGE_DIR / "streaming" / "sql"]
# Common table expressions prefixed to every statement, in this order.
PREFIX_FILES = ["typed_tables.sql", "serving_views.sql"]


def _compose(prefix: str, body: str) -> str:
    body = body.strip().rstrip(";")
    head = prefix.strip().rstrip(",")
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def prefix_sql() -> str:
    """The shared common table expressions: ``WITH t_... AS (...), v_... AS (...)``."""
    parts = [_strip_comments((SQL_DIR / name).read_text()).strip().rstrip(",") for name in PREFIX_FILES]
    return ",\n".join(parts)


def compose(body: str) -> str:
    """A full statement: the shared expressions followed by ``body``."""
    return _compose(prefix_sql(), _strip_comments(body))


def load_result_sql(directory: Path = SQL_DIR) -> dict[str, str]:
    out = {}
    for path in sorted(directory.glob("*.sql")):
        if path.name in PREFIX_FILES:
            continue
        out[path.stem] = compose(path.read_text())
    return out


RESULT_SQL: dict[str, str] = {
    name: sql for directory in STATEMENT_DIRS for name, sql in load_result_sql(directory).items()
}
