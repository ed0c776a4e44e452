"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directories next to the jobs, and the tests compare their results with the job
outputs. Each file is one SELECT that favours clarity over speed. A ``-- uses: a, b`` header on the first line declares
dependencies on other files, which become available as CTEs of the same name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (
        files("voxelmill") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its transitive dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            header = re.match(r"-- uses: (.*)", sql)
            for dependency in header[1].split(", ") if header else ():
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
