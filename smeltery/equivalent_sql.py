"""Reference DuckDB SQL queries for cross-checking job results.

Each `.sql` file sits next to the code it reimplements. It can read other files' results as tables by declaring them
in a `-- uses:` line, and can call an expression file as a macro with `@name(column)`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")


def equivalent_sql(name: str, given: tuple[str, ...] = ()) -> str:
    """Build the named query with its dependencies inlined as CTEs. Names in `given` are read as existing tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or cte_name in given:
            return
        sql = _read_sql(cte_name)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = _MACRO_CALL_PATTERN.sub(
            lambda call: f"({_read_sql(call[1]).replace('$text', call[2])})", sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.rglob(f"{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL for {name}")
