"""Format identifiers, literals and conditions as SQL strings."""

from collections.abc import Collection, Iterable


def quoted(*parts: str) -> str:
    """Return a backtick-quoted multipart identifier. Parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def format_column_names(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def format_schema_ddl(columns: Iterable[tuple[str, str]]) -> str:
    """Build a DDL schema string from (name, SQL type) pairs."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in columns)


def literal(text: str | None) -> str:
    """Return an escaped SQL literal that evaluates to exactly `text`."""
    if text is None:
        return "NULL"
    # Spark applies variable substitution to `${...}`, even inside quotes.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def build_in_condition(column: str, data_type: str, values: Collection) -> str:
    """Build a SQL IN condition for `values`. Unlike `Column.isin`, it handles null and the date 0001-01-01."""
    literals = [
        f"CAST({literal(str(value))} AS {data_type})"
        for value in values
        if value is not None
    ]
    in_condition = (
        f"{quoted(column)} IN ({', '.join(literals)})" if literals else "false"
    )
    return (
        f"({in_condition} OR {quoted(column)} IS NULL)"
        if None in values
        else in_condition
    )


def build_full_match_condition(expression: str, pattern: str) -> str:
    """Build an RLIKE condition anchored at both ends. Avoids `$`, which also matches before a trailing newline."""
    return f"{expression} RLIKE " + literal(rf"\A(?:{pattern})\z")
