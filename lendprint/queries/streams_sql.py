"""DuckDB statements for the final output tables of the queries in ``streams``."""

from lendprint.queries.common_sql import ADDRESS_FLAGS, WITH_EVENTS
from lendprint.queries.documents_sql import CLEAN_TELEMETRY
from lendprint.queries.places_sql import PLACE_CTES, SESSIONS_TEMPLATE
from lendprint.queries.sharing_sql import PERIOD_COUNTS
from lendprint.queries.usage_sql import HEALTH_METRICS

STREAM_CLEAN_TELEMETRY = CLEAN_TELEMETRY

STREAM_ADDRESS_ENRICHMENT = f"""{WITH_EVENTS}, {PLACE_CTES}
SELECT event_id, user_id, lat_e4, lon_e4, entry_id IS NOT NULL AS cache_hit, {ADDRESS_FLAGS}
FROM plain LEFT JOIN winners USING (lat_e4, lon_e4) WHERE lat_e4 + lon_e4 IS NOT NULL
"""

STREAM_DAY_PERIOD_COUNTS = f"""{WITH_EVENTS}
SELECT user_id, {PERIOD_COUNTS}, count(*) AS n_events, max(updated_at) AS last_at
FROM plain WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_HANDSET_HEALTH_UPSERT = f"""{WITH_EVENTS}
SELECT user_id, count(*) AS n_events, {HEALTH_METRICS} FROM plain WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_HOURLY_PAGE_VISITS = f"""{WITH_EVENTS}
SELECT date_trunc('hour', updated_at) AS hour_start, page,
    count(*) FILTER (archived_at <= updated_at + INTERVAL 24 HOUR) AS n_on_time, count(*) - n_on_time AS n_late
FROM plain GROUP BY hour_start, page
"""

STREAM_USAGE_SESSIONS = f"""{WITH_EVENTS}
SELECT * EXCLUDE (session_no, anywhere)
FROM ({SESSIONS_TEMPLATE.format(rows='(SELECT *, true AS anywhere FROM plain WHERE user_id IS NOT NULL)', state='anywhere')})
"""

STREAM_SHARED_DEVICE_ALERTS = f"""{WITH_EVENTS}
SELECT device, user_id, min(updated_at) AS first_at,
    row_number() OVER arrivals AS user_rank, first_value(user_id) OVER arrivals AS first_user_id
FROM plain WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY device, user_id
WINDOW arrivals AS (PARTITION BY device ORDER BY min(updated_at), user_id)
QUALIFY user_rank > 1
"""
