"""Helpers for quoting Spark SQL identifiers and literals."""


def sql_name(name: str) -> str:
    """Quote a single identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote each part of a dot-qualified table name."""
    return ".".join(sql_name(part) for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Quote a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
