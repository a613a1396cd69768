"""Reference SQL of the jobs, for DuckDB over the stored tables.

Each job that has a plain SQL statement of its result keeps it as
``sql/<job>.sql``; the tests run it against the same tables and compare.
``{team_rows}`` and ``{roster_rows}`` stand for shared CTEs: distinct typed
team rows, and distinct rosters with match days and match ids by team day;
``{feature_table}`` embeds the feature table as ``ft`` and ``{fixed_scores}``
scores its model rows with the example outcome-network weights.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _part(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def _feature_table_cte() -> str:
    body = "\n".join(
        line for line in (SQL_DIR / "feature_table_build.sql").read_text().splitlines() if not line.startswith("--")
    )
    return f"ft AS (\n{body.strip()}\n)"


def reference_sql(job: str) -> str:
    """The SQL of ``job`` with its shared CTEs filled in."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    if "{feature_table}" in text:
        text = text.replace("{feature_table}", _feature_table_cte())
    if "{fixed_scores}" in text:
        text = text.replace("{fixed_scores}", _part("fixed_scores"))
    return text.replace("{team_rows}", _part("team_rows")).replace("{roster_rows}", _part("roster_rows"))


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
