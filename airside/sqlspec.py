"""Reference queries, in DuckDB SQL, that define the expected output of each job.

Each query is named after its job and stored in a ``sql`` directory next to the job's code; tests compare their results.
A ``{{name}}`` placeholder refers to the shared subquery of that name in this package's own ``sql`` directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SUBQUERIES_DIR = Path(__file__).with_name("sql")


def expected_sql(job: Callable) -> str | None:
    """Return the reference query for a job with default parameters, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return (
        expand_subqueries(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_subqueries(query: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with the shared subqueries."""

    def load_subquery(match: re.Match) -> str:
        return expand_subqueries(
            (SHARED_SUBQUERIES_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, query)
