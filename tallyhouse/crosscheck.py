"""Reference queries that recompute each job's result in plain DuckDB SQL over the raw tables.

The queries live in the ``sql`` folder next to each job. They favour clarity over performance, and the tests compare
job output against them. A query can reference another by name as a table, and can use the parser macros defined below.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_ISO_TIME = r"\+?(\d{4,6}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?)(?:Z| UTC|\+?(-?\d\d:\d\d))?"

# SQL expansions for macros such as `read_time(column)`; @ is the column placeholder.
_PARSER_MACROS = {
    "time": rf"""CASE
        WHEN regexp_full_match(trim(@), '\d{{4}}') THEN try_cast(trim(@) || '-01-01' AS TIMESTAMP)
        WHEN regexp_full_match(trim(@), '{_ISO_TIME}')
        THEN try_cast(regexp_extract(@, '{_ISO_TIME}', 1) AS TIMESTAMP)
            - (coalesce(nullif(regexp_extract(@, '{_ISO_TIME}', 2), ''), '00:00') || ':00')::INTERVAL
        END""",
    "number": r"""CASE WHEN regexp_full_match(trim(@), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trim(@) AS DOUBLE) END""",
    "whole": r"""CASE WHEN regexp_full_match(trim(@), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(trunc(try_cast(trim(@) AS DOUBLE)) AS INTEGER) END""",
    "flag": """CASE WHEN lower(trim(@)) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(@)) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "entries": r"""CASE
        WHEN regexp_matches(@, '^\[[^\r\n]*\]') AND regexp_matches(@, '^\[\s*[{\]]')
        THEN try_cast(try_cast(regexp_extract(@, '(?s)^\[.*\]') AS JSON) AS JSON[])
        WHEN regexp_full_match(@, '\{[^\r\n]*\}') THEN [coalesce(try_cast(@ AS JSON), '{}'::JSON)]
        END""",
    "items": r"""CASE
        WHEN regexp_matches(@, '^\s*\[\s*[{\]]') THEN try_cast(try_cast(@ AS JSON) AS JSON[])
        WHEN regexp_matches(@, '^\s*\{') AND json_valid(@) THEN [try_cast(@ AS JSON)]
        END""",
}
_PARSER_MACRO_PATTERN = re.compile(rf"\bread_({'|'.join(_PARSER_MACROS)})\(([\w.]+)\)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Find all SQL files in the package and in `extra_dirs`, keyed by query name."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def build_crosscheck_sql(name: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Build self-contained SQL for the named query, inlining its dependencies as CTEs and expanding macros."""
    sql_files = sql_files or find_sql_files()
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = re.sub(
            r"(?m)^\s*--.*\n", "", sql_files[current].read_text(encoding="utf-8")
        )
        dependencies[current] = sorted(
            sql_files.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return _PARSER_MACRO_PATTERN.sub(
        lambda match: f"({_PARSER_MACROS[match[1]].replace('@', match[2])})", query
    )
