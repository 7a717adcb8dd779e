"""Reference implementations of the queries in plain DuckDB SQL.

The ``sql`` directory next to each package's queries has one file per result, written for clarity
rather than for scale. The tests compare the output of the Spark jobs against them.

A file can reference the input tables and any other file's result by name. ``{{NAME}}`` expands to
a list in :mod:`clearwell.rules`, and a ``-- x := y`` directive resolves ``x`` to the file ``y``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from pathlib import Path

from clearwell import rules

_SQL_LIBRARY_DIR = Path(__file__).parent


def list_definition_names(*extra_roots: Path) -> set[str]:
    """Return the definition names accepted by :func:`build_definition_sql`."""
    return set(_files(extra_roots))


def build_definition_sql(
    name: str, *extra_roots: Path, given: Collection[str] = ()
) -> str:
    """Build a single SQL statement for the named definition, with its dependencies as CTEs.

    ``extra_roots`` are additional directories with the library's layout, whose files can depend on
    its definitions. Results listed in ``given`` are assumed to already exist as tables.
    """
    sql_files = _files(extra_roots)
    sql = sql_files[name].read_text(encoding="utf-8")
    aliases = dict(re.findall(r"^-- (\w+) := (\w+)$", sql, re.MULTILINE))
    cte_bodies: dict[str, str] = {}

    def collect_dependencies(query_sql: str) -> None:
        for table_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query_sql):
            if (
                table_name in sql_files
                and table_name not in cte_bodies
                and table_name not in given
            ):
                body = sql_files[aliases.get(table_name, table_name)].read_text(
                    encoding="utf-8"
                )
                collect_dependencies(body)
                cte_bodies[table_name] = body

    collect_dependencies(sql)
    ctes = [
        f"{table_name} AS MATERIALIZED (\n{body})"
        for table_name, body in cte_bodies.items()
    ]
    statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _to_sql_list(getattr(rules, match[1])),
        statement,
    )


def _files(extra_roots: tuple[Path, ...]) -> dict[str, Path]:
    roots = (_SQL_LIBRARY_DIR, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def _to_sql_list(values: tuple[str, ...]) -> str:
    return (
        "[" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + "]"
    )
