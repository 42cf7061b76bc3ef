"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

A job's query is in ``sql/NAME.sql`` next to its module. It defines the expected result without regard to scale,
and the tests compare the two. ``@name(argument)`` expands to the shared macro ``functions/sql/name.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_MACRO_PATTERN = re.compile(r"@(\w+)\(([\w.]*)\)")


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        template = (files("tallybook.functions") / "sql" / f"{match[1]}.sql").read_text(
            "utf-8"
        )
        return f"(\n{_expand_macros(template.replace('$1', match[2]))})"

    return _MACRO_PATTERN.sub(expand_match, sql)


def has_sql(job: Callable) -> bool:
    return "." in job.__module__ and _get_sql_file(job).is_file()


def render_sql(job: Callable) -> str:
    """Render a self-contained SQL query that returns the same rows as ``job``."""
    return _expand_macros(_get_sql_file(job).read_text("utf-8"))
