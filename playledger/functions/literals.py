"""Literals passed to the JVM as text, since ``lit`` and ``isin`` make several JVM calls per value."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string_literal(text: str | None) -> str:
    """Quote and escape a string as a SQL literal; ``None`` becomes ``NULL``."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_literals(expression: str, literals: Iterable[str]) -> Column:
    """Build an ``IN`` predicate from a SQL expression and SQL literals; false if there are none."""
    in_list = ", ".join(sorted(literals))
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)


def nested_literal(value: list, data_type: str) -> Column:
    """Convert nested lists and dicts to a single constant of the SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
