"""Expressions for parsing CSV records.

A field is quoted if it starts with a quote, and quotes inside it are escaped by doubling. Any other quote is literal.
"""

from __future__ import annotations

from lendprint.functions.sql import literal, matches

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r]*+'
_STRICT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\r]*+)'
_NEXT_FIELD = rf'\G((?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+),'


def split_raw_fields(record: str) -> str:
    """Split a record into raw fields, stopping before the first unterminated quoted field."""
    return f"regexp_extract_all({record} || ',', {literal(_NEXT_FIELD)}, 1)"


def unquote_field(field: str) -> str:
    quoted_pattern = literal(f'^"({_QUOTED_CONTENT})"')
    unescaped = f"""replace(regexp_extract({field}, {quoted_pattern}, 1), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped} || regexp_replace({field}, {quoted_pattern}, ''), {field})"""


def ends_inside_quotes(line: str, starts_inside: bool = False) -> str:
    """Check whether a line ends inside a quoted field."""
    has_open_quote = matches(
        f"""'"' || {line}""" if starts_inside else line,
        rf'(?:{_FIELD}[,\r])*+"{_QUOTED_CONTENT}',
    )
    return f"""IF(contains({line}, '"'), {has_open_quote}, {starts_inside})"""


def is_strictly_quoted(text: str) -> str:
    """Check that every quoted field is terminated and has no characters after its closing quote."""
    return matches(text, rf"{_STRICT_FIELD}(?:[,\r]{_STRICT_FIELD})*+")


def split_on_carriage_returns(text: str) -> str:
    """Split text into records on unquoted carriage returns. The result may include extra empty records."""
    records = f"regexp_extract_all({text}, {literal(f'{_FIELD}(?:,{_FIELD})*+')}, 0)"
    return rf"IF(contains({text}, '\r'), {records}, array({text}))"
