"""DuckDB reference SQL for the queries in ``documents``."""

from lendprint import schemas
from lendprint.queries.common_sql import (
    ARCHIVED_EVENTS,
    DAY_PERIOD,
    EVENT_COLUMNS,
    PARSE_NUMBER,
    PAGE,
)
from lendprint.vocabulary import FIELD_SPELLINGS

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
)
_TIMESTAMP_EXPR = rf"""CASE
    WHEN regexp_full_match(updated_at, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST(regexp_extract(updated_at, '{_ISO_TIMESTAMP_PATTERN}') AS TIMESTAMP)
    WHEN regexp_full_match(updated_at, '\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(updated_at, '%m/%d/%Y %H:%M:%S')
END"""
_CAST_TEMPLATES = {
    "string": "nullif({0}, '')",
    "double": PARSE_NUMBER,
    "bigint": "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({0} AS BIGINT) END",
}
_TYPED_COLUMNS = ", ".join(
    f"{_CAST_TEMPLATES[dtype].format(name) if dtype in _CAST_TEMPLATES else _TIMESTAMP_EXPR} AS {name}"
    for name, dtype in schemas.EVENT.items()
)
_COALESCED_ALIAS_COLUMNS = ", ".join(
    "coalesce({}) AS {}".format(
        ", ".join(f"texts['{alias}']" for alias in FIELD_SPELLINGS.get(name, [name])),
        name,
    )
    for name in schemas.EVENT
)
_ALIAS_VALUES = ", ".join(
    f"('{column}', '{alias}', {priority})"
    for column, aliases in FIELD_SPELLINGS.items()
    for priority, alias in enumerate(aliases)
)

DOCUMENT_CTES = f"""
objects AS (
    SELECT min(line_id) AS doc_id, doc, body FROM (SELECT *, ltrim(doc, chr(65279)) AS body FROM request_docs)
    WHERE try(json_type(body)) = 'OBJECT' GROUP BY doc, body
),
fields AS (
    SELECT doc_id, field, json_type(held) AS kind,
        CASE WHEN json_keys(held) IN (['$oid'], ['$date']) THEN (held ->> '$.*')[1] ELSE held ->> '$' END AS content
    FROM (
        SELECT doc_id, unnest(json_keys(body)) AS field, unnest(json_extract(body, '$.*')) AS held,
            generate_subscripts(json_keys(body), 1) AS place
        FROM objects
    )
    QUALIFY row_number() OVER (PARTITION BY doc_id, field ORDER BY place DESC) = 1
),
line_texts AS (
    SELECT line_id, export_file, doc, doc_id, {_COALESCED_ALIAS_COLUMNS}
    FROM request_docs LEFT JOIN objects USING (doc)
    LEFT JOIN (SELECT doc_id, map(list(field), list(content)) AS texts FROM fields GROUP BY doc_id) USING (doc_id)
),
typed_lines AS (
    SELECT line_id, export_file, doc, {_TYPED_COLUMNS},
        CASE
            WHEN doc_id IS NULL THEN 'not_object'
            WHEN coalesce(line_texts.event_id, '') = '' THEN 'no_id'
            WHEN coalesce(line_texts.updated_at, '') = '' THEN 'no_time'
            WHEN {_TIMESTAMP_EXPR} IS NULL THEN 'bad_time'
        END AS reason
    FROM line_texts
),
document_events AS (
    SELECT {EVENT_COLUMNS} FROM typed_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, line_id DESC) = 1
)
"""

CLEAN_TELEMETRY = f"WITH {DOCUMENT_CTES} SELECT *, {DAY_PERIOD} AS day_period, {PAGE} AS page FROM document_events"

DOCUMENT_REJECTS = f"""WITH {DOCUMENT_CTES}
SELECT line_id, export_file, reason, doc FROM typed_lines WHERE reason IS NOT NULL
"""

DOCUMENT_FIELD_CENSUS = f"""WITH {DOCUMENT_CTES}
SELECT field, count(*) AS n_docs,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind = 'VARCHAR' AND content = '') AS n_blank,
    count(*) FILTER (kind = 'VARCHAR' AND content <> '') AS n_string,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM fields GROUP BY field
"""

ALIAS_USAGE_REPORT = f"""WITH {DOCUMENT_CTES},
spellings(column_name, spelling, place) AS (VALUES {_ALIAS_VALUES}),
present AS (
    SELECT spelling, content,
        place = min(place) OVER same_column AS chosen, bool_or(content <> '') OVER same_column AS has_value
    FROM fields JOIN spellings ON field = spelling WHERE content IS NOT NULL
    WINDOW same_column AS (PARTITION BY doc_id, column_name)
)
SELECT column_name, spelling, count(content) AS n_present, count(*) FILTER (chosen) AS n_chosen,
    n_present - n_chosen AS n_hidden, count(*) FILTER (chosen AND content = '' AND has_value) AS n_blank_hides
FROM spellings LEFT JOIN present USING (spelling) GROUP BY column_name, spelling
"""

TELEMETRY_ARCHIVE_MERGE = f"""WITH {DOCUMENT_CTES}, {ARCHIVED_EVENTS}
SELECT {EVENT_COLUMNS},
    CASE WHEN archived THEN 'kept' WHEN count(*) OVER (PARTITION BY event_id) = 2 THEN 'updated' ELSE 'inserted' END
        AS action
FROM (SELECT {EVENT_COLUMNS}, true AS archived FROM source_events UNION ALL SELECT *, false FROM document_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, archived DESC) = 1
"""
