"""Helpers for building Spark SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, candidates: Iterable[str]) -> str:
    return f"({value} IN ({', '.join(map(literal, candidates))}))"


def matches(value: str, pattern: str) -> str:
    """Build a predicate that checks whether ``value`` fully matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored)})"


def all_not_null(*values: str) -> str:
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )
