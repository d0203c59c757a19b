"""Quoting and escaping for SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, since CSV headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
