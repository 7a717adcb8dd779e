"""Build literal expressions from rule lists and lookup tables.

Each literal is passed to Spark as a single SQL expression. ``F.lit`` and ``isin`` make several
Py4J calls per element, which for the rule lists takes longer than planning the query.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | bool | None | Sequence | Mapping

# Escape the dollar sign to prevent Spark's variable substitution.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: Constant) -> Column:
    """Return a literal column, converting sequences to arrays and mappings to maps."""
    return F.expr(_to_sql_literal(value))


def is_in(name: str, values: Iterable[Constant]) -> Column:
    """Return whether the value of column ``name`` is in ``values``, with SQL null semantics."""
    values_sql = ", ".join(map(_to_sql_literal, values))
    return F.expr(f"{quoted(name)} IN ({values_sql})") if values_sql else F.lit(False)


def look_up(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a constant ``mapping``, returning null if it is missing."""
    return F.try_element_at(constant(mapping), key) if mapping else F.lit(None)


def _to_sql_literal(value: Constant) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Mapping):
        return f"map({', '.join(_to_sql_literal(part) for entry in value.items() for part in entry)})"
    return f"array({', '.join(map(_to_sql_literal, value))})"
