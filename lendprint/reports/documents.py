"""Field profiling and alias resolution reports for schemaless documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.functions.json_text import parse_type_tagged_object
from lendprint.functions.sql import literal
from lendprint.operators.frames import aggregate, project
from lendprint.sources.documents import DOCUMENT, spelled_as, with_field_values
from lendprint.vocabulary import FIELD_SPELLINGS


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the distinct documents containing each top-level key, broken down by the JSON type of its last value."""
    objects = project(
        lines.select("doc").distinct(),
        [],
        {"fields": f"map_entries({parse_type_tagged_object(DOCUMENT)})"},
    )
    is_last = "array_position(reverse(fields.key), field.key) = size(fields) - position"
    has_duplicate_keys = "size(array_distinct(fields.key)) < size(fields)"
    last_values = f"IF({has_duplicate_keys}, filter(fields, (field, position) -> {is_last}), fields)"
    # Strings start with their type tag; objects, arrays and booleans start with one of these characters.
    other_prefixes = "'{', '[', 't', 'f'"
    return aggregate(
        objects.selectExpr(f"inline({last_values})"),
        ["substring(key, 2) AS field"],
        {
            "n_docs": "count(*)",
            "n_null": "count_if(value IS NULL)",
            "n_blank": "count_if(value = 's')",
            "n_string": "count_if(startswith(value, 's') AND value != 's')",
            "n_number": f"count_if(left(value, 1) NOT IN ('s', {other_prefixes}))",
            "n_other": f"count_if(left(value, 1) IN ({other_prefixes}))",
        },
    )


def alias_usage(lines: DataFrame) -> DataFrame:
    """Count how often each column alias is present, chosen, shadowed, or shadows a non-empty value with ''."""
    alias_arrays = ", ".join(
        f"array({', '.join(map(spelled_as, aliases))})"
        for aliases in FIELD_SPELLINGS.values()
    )
    # Encode each document as one character per alias, so only a few distinct patterns are counted and shuffled.
    state_code = "CASE WHEN text = '' THEN 'b' WHEN text != '' THEN 'v' ELSE '-' END"
    pattern_expr = f"array_join(transform(texts, text -> {state_code}), '')"
    documents = with_field_values(project(lines, ["doc"]).distinct())
    pattern_counts = aggregate(
        documents.selectExpr(
            f"posexplode(transform(array({alias_arrays}), texts -> {pattern_expr})) AS (column_no, pattern)"
        ),
        ["column_no", "pattern"],
        {"n": "count(*)"},
    )
    alias_rows = ", ".join(
        f"({column_index}, {literal(column)}, {position}, {literal(alias)})"
        for column_index, (column, aliases) in enumerate(FIELD_SPELLINGS.items())
        for position, alias in enumerate(aliases, start=1)
    )
    aliases = lines.sparkSession.sql(
        f"SELECT * FROM VALUES {alias_rows} AS t(column_no, column_name, place, spelling)"
    )
    current_code = "substring(pattern, place, 1)"
    earlier_codes = "left(pattern, place - 1)"
    later_codes = "substring(pattern, place + 1)"
    has_precedence = f"{earlier_codes} NOT RLIKE '[bv]'"
    conditions = {
        "n_present": f"{current_code} != '-'",
        "n_chosen": f"{current_code} != '-' AND {has_precedence}",
        "n_hidden": f"{current_code} != '-' AND NOT ({has_precedence})",
        "n_blank_hides": f"{current_code} = 'b' AND {has_precedence} AND contains({later_codes}, 'v')",
    }
    aggregations = {
        name: f"sum(IF({condition}, n, 0))" for name, condition in conditions.items()
    }
    return aggregate(
        aliases.join(pattern_counts, "column_no", "left"),
        ["column_name", "spelling"],
        aggregations,
    )
