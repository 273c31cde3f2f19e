"""Strict parsing of JSON objects whose keys are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from lendprint.functions.sql import literal, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_KEY = "__end"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# Matches the next number outside a string that the parser would reformat or reject as too long, and the text before it.
_LOSSY_NUMBER = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)

# Keys of the single-key objects that wrap ids and timestamps in MongoDB Extended JSON exports.
_EXTENDED_JSON_KEYS = ("$oid", "$date")
_WRAPPED_NUMBER = r'\A\{"[$a-z]++":(-?[0-9][-+.0-9eE]*+)\}\z'


def parse_object(text: str) -> str:
    """Parse exactly one JSON object into a map of strings, or return null. Duplicate keys are preserved."""
    values = f"transform_values(items[0], (key, item) -> {_strip_sentinel('item')})"
    return _parse_complete_object(
        text, "map<string,string>", "map<string,string>", values
    )


def parse_fields(text: str, keys: Sequence[str]) -> str:
    """Extract ``keys``, in order, as an array of strings. Return null unless the input is exactly one JSON object.

    Keys are case-sensitive, and a duplicate key resolves to its last value. Non-string values are returned as JSON
    text, with the original formatting of numbers preserved.
    """
    aliases = [f"slot_{position}" for position in range(len(keys))]
    parse_schema, cast_schema = (
        "struct<"
        + ", ".join(f"{quoted(name)}: string" for name in (*names, _SENTINEL_KEY))
        + ">"
        for names in (keys, aliases)
    )
    values = f"transform(array({', '.join(f'items[0].{alias}' for alias in aliases)}), item -> {_strip_sentinel('item')})"
    return _parse_complete_object(
        text, parse_schema, cast_schema, f"IF(items[0] IS NULL, NULL, {values})"
    )


def parse_type_tagged_object(text: str) -> str:
    """Like ``parse_object``, but prefix every key and string with 's' to distinguish "1" from 1."""
    return parse_object(
        f"""regexp_replace({text}, {literal(_STRING_TOKEN)}, '"s$1"')"""
    )


def unwrap_extended_json(value: str) -> str:
    """Extract ``x`` from the JSON text ``{"$oid": x}`` or ``{"$date": x}``. Return any other text unchanged."""
    has_wrapper_prefix = " OR ".join(
        f"""startswith({value}, '{{"{key}":')""" for key in _EXTENDED_JSON_KEYS
    )
    number_matches = f"regexp_extract_all({value}, {literal(_WRAPPED_NUMBER)}, 1)"
    inner_values = f"IF(size({number_matches}) = 1, {number_matches}, map_values(from_json({value}, 'map<string,string>')))"
    return f"IF({has_wrapper_prefix}, transform(array({inner_values}), held -> IF(size(held) = 1, held[0], {value}))[0], {value})"


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({data} AS string))"


def _parse_complete_object(
    text: str, parse_schema: str, cast_schema: str, result_expr: str
) -> str:
    # from_json ignores trailing content. To detect it, parse the text as the first element of an array whose second
    # element holds a sentinel, the hash of the text. The sentinel stays in place only for a single complete value.
    # Numbers are passed through as sentinel-delimited strings, because from_json would turn 13.10 into 13.1.
    sentinel = f"concat('<', xxhash64({text}), '>')"
    escaped_json = f"""regexp_replace({text}, {literal(_LOSSY_NUMBER)}, concat('$1"', seal, '$2', seal, '"'))"""
    wrapped_json = (
        f"""concat('[', {escaped_json}, ',{{"{_SENTINEL_KEY}":"', seal, '"}}]')"""
    )
    items = f"CAST(from_json({wrapped_json}, {literal(f'array<{parse_schema}>')}, {_STRICT_JSON_OPTIONS}) AS array<{cast_schema}>)"
    is_complete = f"size(items) = 2 AND get(items, 1).{_SENTINEL_KEY} = seal"
    return f"transform(array({sentinel}), seal -> transform(array({items}), items -> IF({is_complete}, {result_expr}, NULL))[0])[0]"


def _strip_sentinel(value: str) -> str:
    stripped = f"""replace(replace(replace({value}, '"' || seal, ''), seal || '"', ''), seal, '')"""
    return f"IF(contains({value}, seal), {stripped}, {value})"
