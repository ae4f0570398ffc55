"""Reference SQL that defines each job's output, used as documentation and by the tests.

Each query is stored next to its job as ``<job>.sql`` and reads the input tables in DuckDB's
dialect. Shared CTEs, such as ``observations``, are defined once in ``terms.sql``.
A job name in braces is a placeholder for that job's full query.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to make it runnable."""
    return f"{(_SQL_DIR / 'terms.sql').read_text()}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load all reference queries as runnable SQL, keyed by job name."""
    queries = {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
    }
    return {
        job: re.sub("{([a-z_]+)}", lambda m: queries[m[1]], queries[job])
        for job in queries
    }
