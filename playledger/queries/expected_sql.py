"""Reference DuckDB SQL for the queries, run against views named after the input tables.

These statements favour readability over scalability and share no code with the Spark
implementation. The tests compare the results of the two.

A multi-step job has several statements. A ``-- becomes <table>`` line between two of them
substitutes the preceding result for that table in the statements that follow.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if its result is not exact."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_definitions(steps: str) -> str:
    """Combine SQL steps into one statement that includes the shared CTEs in ``definitions.sql``."""
    definitions = (
        Path(__file__).with_name("definitions.sql").read_text(encoding="utf-8")
    )
    first_step, *rest = re.split(
        r"^ *-- becomes (\w+)$", steps, maxsplit=1, flags=re.MULTILINE
    )
    statement = f"{definitions}SELECT * FROM (\n{first_step})"
    if not rest:
        return statement
    table, remaining_steps = rest
    return f"WITH {table} AS ({statement})\nSELECT * FROM ({with_definitions(remaining_steps)})"
