"""Reference DuckDB SQL for validating query results against a second engine.

Each package has a ``sql`` directory with one file per query. ``NAME.sql`` defines the full expected result.
``NAME.partial.sql`` covers only the deterministic columns, excluding wall-clock times, estimates and the like.

A statement references input tables by name. It may also reference other queries and the relations in the top-level
``sql`` directory, where templates such as ``usable.template.sql`` define ``usable_X`` for any relation X.
"""

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_PARTIAL_SUFFIX = ".partial"


def get_full_result_statements() -> dict[str, str]:
    """Return self-contained SQL by query name, for queries whose full result can be validated."""
    return {
        name: sql
        for name, sql in _load_query_statements().items()
        if not name.endswith(_PARTIAL_SUFFIX)
    }


def get_partial_result_statements() -> dict[str, str]:
    """Return self-contained SQL by query name, for queries where only some columns can be validated."""
    statements = _load_query_statements().items()
    return {
        name.removesuffix(_PARTIAL_SUFFIX): sql
        for name, sql in statements
        if name.endswith(_PARTIAL_SUFFIX)
    }


def inline_dependencies(sql: str) -> str:
    """Return the statement with the relations it depends on inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_query_statements() -> dict[str, str]:
    return {
        path.stem: inline_dependencies(path.read_text())
        for path in sorted(_ROOT.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the definitions of a statement's transitive dependencies in topological order."""
    relations: dict[str, str] = {}
    for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)):
        if body := _get_relation_definition(name):
            relations |= _resolve_dependencies(body) | {name: body}
    return relations


def _get_relation_definition(name: str) -> str | None:
    sql_files = _load_sql_files()
    template_name, _, source_relation = name.partition("_")
    return (
        sql_files.get(name)
        or sql_files.get(f"{template_name}.template", "").replace(
            "$events", source_relation
        )
        or None
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {path.stem: path.read_text() for path in _ROOT.rglob("*.sql")}
