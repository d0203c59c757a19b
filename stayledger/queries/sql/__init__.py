"""DuckDB reference implementations of the queries, independent of the Spark code.

Statements read the input tables as views of the same names. A statement declares dependencies on
other statements in a comment that starts with `-- uses:`. A `{name}` placeholder expands to an
inline copy of that statement, which lets the enclosing statement override its input tables.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for dependency in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
        ctes |= _load_with_dependencies(dependency)
    return ctes | {
        name: _PLACEHOLDER_PATTERN.sub(lambda match: load_statement(match[1]), sql)
    }


def load_statement(name: str) -> str:
    """Return the statement `name` as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
