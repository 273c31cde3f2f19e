"""DuckDB reference SQL for the queries in ``events``."""

from lendprint.queries.common_sql import (
    GROUP_MODE,
    URL_TOKEN,
    PARSE_VERSION,
    WITH_EVENTS,
)

USER_TIMELINE_EXPORT = f"""{WITH_EVENTS}
SELECT event_id, user_id, device, updated_at,
    row_number() OVER timeline AS seq,
    (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER timeline)) / 1e6 AS gap_seconds,
    second_of_day, second_of_day // 60 AS minute_of_day, day_period
FROM plain WHERE user_id IS NOT NULL
WINDOW timeline AS (PARTITION BY user_id ORDER BY updated_at, event_id)
"""

EVENT_PAGES = f"{WITH_EVENTS} SELECT event_id, {URL_TOKEN} AS token, page FROM plain"

FILL_SPEED_ALTITUDE = f"""{WITH_EVENTS}
SELECT event_id, user_id, filled_speed AS speed, filled_altitude AS altitude FROM filled
"""

FILL_COORDINATES = f"""{WITH_EVENTS}
SELECT event_id, user_id, device, lat_e3, lon_e3,
    lat_e3 IS DISTINCT FROM own_lat OR lon_e3 IS DISTINCT FROM own_lon AS was_filled
FROM by_device
"""

FILL_HANDSET_LABELS = f"""{WITH_EVENTS}
SELECT event_id, user_id, device,
    filled_carrier AS carrier, filled_os AS os_version, coalesce(locale_text, usual) AS locale
FROM kept_on_device
LEFT JOIN ({GROUP_MODE.format(key='user_id', column='locale_text', rows='kept_on_device')}) USING (user_id)
"""

FILL_OS_RECENT_MODE = f"""{WITH_EVENTS},
versions AS (
    SELECT *, {PARSE_VERSION.format('os_version')} AS own FROM plain WHERE user_id IS NOT NULL AND device IS NOT NULL
),
recent AS (
    SELECT * FROM versions WHERE own IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY user_id DESC, updated_at DESC, event_id DESC) <= 5
)
SELECT event_id, device, coalesce(own, usual) AS os_version, own IS NULL AND usual IS NOT NULL AS was_filled
FROM versions LEFT JOIN ({GROUP_MODE.format(key='device', column='own', rows='recent')}) USING (device)
"""
