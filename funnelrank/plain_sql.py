"""Load the reference SQL statements that define each job's expected result.

They are written for DuckDB and favour simplicity over scalability. The tests compare the Spark jobs' output against
them. A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def find_sql_files(*folders: Path) -> dict[str, Path]:
    """Return the paths of the ``.sql`` files under this package and ``folders``, keyed by file stem."""
    return {
        path.stem: path
        for folder in (PACKAGE_FOLDER, *folders)
        for path in sorted(folder.rglob("*.sql"))
    }


def load_statement(name: str, *folders: Path) -> str:
    """Load the SQL statement called ``name``, recursively expanding its placeholders."""
    paths = find_sql_files(*folders)

    def expand(stem: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"\n{expand(match[1])}",
            paths[stem].read_text("utf-8"),
        )

    return expand(name)
