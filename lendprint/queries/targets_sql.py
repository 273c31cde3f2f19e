"""DuckDB statements for the queries in ``targets``."""

from lendprint.queries.common_sql import (
    EVENT_COLUMNS,
    PARSE_NUMBER,
    PERCENTAGE,
    WITH_EVENTS,
)

NARROW_TARGET_LIST = """
SELECT * REPLACE (nullif(channel, '') AS channel) FROM target_list
WHERE user_id IN (SELECT user_id FROM earlier_features)
"""

_FIELD = '("(?:[^"]|"")*"|[^,"]*),'

TARGET_CSV_LOAD = f"""
WITH records AS (
    SELECT *, regexp_full_match(line_text || ',', '({_FIELD})*') AS closed,
        [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)]
            AS fields
    FROM target_uploads
),
checked AS (
    SELECT body.file_name, body.line_no,
        trim(body.fields[list_position(head.fields, 'user_id')]) AS id_text,
        trim(body.fields[list_position(head.fields, 'profitable')]) AS label_text,
        body.fields[list_position(head.fields, 'profit')] AS profit_text,
        body.fields[list_position(head.fields, 'channel')] AS channel_text,
        CASE
            WHEN list_position(head.fields, 'user_id') IS NULL THEN 'no_user_id_column'
            WHEN NOT body.closed OR len(body.fields) <> len(head.fields) THEN 'bad_shape'
            WHEN NOT regexp_full_match(id_text, '[0-9]{{1,18}}([.]0)?') THEN 'bad_user_id'
            ELSE 'ok'
        END AS status
    FROM records body LEFT JOIN records head ON head.file_name = body.file_name AND head.line_no = 1
    WHERE body.line_no > 1 AND body.line_text <> ''
)
SELECT file_name, line_no, status, split_part(id_text, '.', 1)::BIGINT AS user_id,
    CASE label_text WHEN '0' THEN 0 WHEN '1' THEN 1 END AS profitable,
    {PARSE_NUMBER.format('profit_text')} AS profit, nullif(channel_text, '') AS channel
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM checked WHERE status <> 'ok'
"""

TARGET_STATUS = f"""{WITH_EVENTS}
SELECT user_id, n_listed, count(event_id) AS n_events, count(DISTINCT device) AS n_devices,
    CASE
        WHEN user_id = 1 THEN 'excluded' WHEN n_events = 0 THEN 'no_events' WHEN n_devices = 0 THEN 'no_devices'
        ELSE 'ok'
    END AS status
FROM (SELECT user_id, count(*) AS n_listed FROM target_list WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN plain USING (user_id) GROUP BY user_id, n_listed
"""

PENDING_TARGETS = """
SELECT user_id, count(*) AS n_listed, max(decided_at) AS last_decided_at FROM target_list
WHERE user_id <> 1 AND user_id NOT IN (SELECT user_id FROM earlier_features) GROUP BY user_id
"""

TARGET_TELEMETRY_EXTRACT = f"""{WITH_EVENTS}
SELECT {EVENT_COLUMNS}, CASE WHEN user_id IN (SELECT user_id FROM targets) THEN 'own' ELSE 'device' END AS reason
FROM plain
WHERE user_id IN (SELECT user_id FROM targets) OR device IN (SELECT device FROM pairs JOIN targets USING (user_id))
"""

FEATURES_AT_DECISION_TIME = f"""{WITH_EVENTS},
known AS (
    SELECT decisions.*, plain.* EXCLUDE (user_id)
    FROM (SELECT DISTINCT user_id, decided_at FROM target_list WHERE user_id <> 1 AND decided_at IS NOT NULL) decisions
    LEFT JOIN plain ON plain.user_id = decisions.user_id AND updated_at < decided_at AND archived_at <= decided_at
),
crowding AS (
    SELECT device, decided_at, count(DISTINCT user_id) AS device_users
    FROM (SELECT DISTINCT device, decided_at FROM known) JOIN plain USING (device)
    WHERE updated_at < decided_at AND archived_at <= decided_at GROUP BY ALL
)
SELECT user_id, decided_at, count(event_id) AS n_events, count(*) FILTER (day_period = 'Night') AS n_night_events,
    count(DISTINCT device) AS n_devices, {PERCENTAGE.format('disk_available', 'disk_total')} AS disk_pct,
    coalesce(max(device_users), 0) AS max_device_users
FROM known LEFT JOIN crowding USING (device, decided_at) GROUP BY user_id, decided_at
"""

TELEMETRY_LOOKUP_STORE = f"""{WITH_EVENTS},
asked AS (SELECT DISTINCT decided_at::DATE AS decided_on, user_id FROM target_list WHERE user_id <> 1),
days AS (
    SELECT decided_on, list(DISTINCT user_id) AS user_ids, list(device) AS devices, count(DISTINCT device) AS n_devices,
        coalesce(list(user_id ORDER BY user_id) FILTER (device IS NULL), []) AS skipped_users
    FROM asked LEFT JOIN pairs USING (user_id) WHERE decided_on IS NOT NULL GROUP BY decided_on
)
SELECT decided_on, len(user_ids) AS n_users, n_devices,
    (SELECT count(*) FROM plain WHERE list_contains(user_ids, user_id) OR list_contains(devices, device)) AS n_events,
    (SELECT count(*) FROM plain WHERE list_contains(user_ids, user_id)) AS n_own_events, skipped_users
FROM days
"""

OPEN_APPLICANT_HISTORY = f"""{WITH_EVENTS}
SELECT * FROM source_events
WHERE user_id IN (SELECT user_id FROM targets EXCEPT SELECT user_id FROM target_list WHERE profitable IN (0, 1))
"""

LOSS_DEVICE_EVENTS = f"""{WITH_EVENTS}
SELECT * FROM source_events
WHERE device IN (SELECT device FROM pairs JOIN target_list USING (user_id) WHERE profitable = 0 AND user_id <> 1)
"""
