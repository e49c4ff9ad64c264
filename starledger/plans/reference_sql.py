"""Reference SQL (DuckDB dialect) stating what the catalogue queries return.

Each query's statement lives in `sql/<query>.sql`, beside this module, written against views named
after the landing tables (`customer_feed`, `account_feed`, `txn_feed`, `feed_files`). A statement
whose first line is `-- with: star_base` (or `-- with recursive: star_base`) is prefixed with the shared cleansing and star-schema
common table expressions of `sql/star_base.sql`. `-- without the last transactions file: star_base` does
the same over the rows of the other files, `-- of transactions files landed before October: star_base` over those
of such files. They serve as independent tests of the Spark
plans; the Spark plans never execute them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_BASE_MARK = "-- with: star_base"
_RECURSIVE_BASE_MARK = "-- with recursive: star_base"
_EARLIER_FILES_MARK = "-- without the last transactions file: star_base"
_FIRST_BATCH_MARK = "-- of transactions files landed before October: star_base"

# The landing tables as the shared expressions read them.
FEED_SOURCES = """customer_src AS (SELECT * FROM customer_feed),
account_src AS (SELECT * FROM account_feed),
txn_src AS (SELECT * FROM txn_feed),
"""


_EARLIER_FILES = FEED_SOURCES.replace(
    "FROM txn_feed",
    """FROM txn_feed WHERE source_file <> (
  SELECT max(source_file) FROM txn_feed WHERE starts_with(source_file, 'transactions') AND ends_with(source_file, '.csv'))""",
)

_FIRST_BATCH = FEED_SOURCES.replace(
    "FROM txn_feed",
    """FROM txn_feed WHERE source_file IN (
  SELECT file_name FROM feed_files GROUP BY file_name HAVING min(landed_at) < TIMESTAMPTZ '2024-10-01 00:00:00+00')""",
)


def star_base(sources: str = FEED_SOURCES) -> str:
    """The shared common table expressions, reading the given source expressions."""
    return sources + (SQL_DIR / "star_base.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_base")


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    for mark, head in ((_BASE_MARK, "WITH"), (_RECURSIVE_BASE_MARK, "WITH RECURSIVE")):
        if body.startswith(mark):
            return f"{head}\n{star_base()}\n{body[len(mark):].lstrip()}"
    for mark, sources in ((_EARLIER_FILES_MARK, _EARLIER_FILES), (_FIRST_BATCH_MARK, _FIRST_BATCH)):
        if body.startswith(mark):
            return f"WITH\n{star_base(sources)}\n{body[len(mark):].lstrip()}"
    return body
