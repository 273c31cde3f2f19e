"""DuckDB statements for the queries in ``places``. ``BLOCKS`` holds those that are part of the feature table."""

from lendprint.functions.sql import is_one_of
from lendprint.queries.common_sql import ADDRESS_FLAGS, WITH_EVENTS
from lendprint.vocabulary import ADDRESS_KEYS

_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *"
_LAT_LONG_EXPR = "printf('%.4f,%.4f', lat_e4 / 10000, lon_e4 / 10000)"

# Aggregate the pairwise distances between the distinct {points} of each {key}.
_MOVEMENT_TEMPLATE = """
    SELECT {key}, count(DISTINCT (lat_e3, lon_e3)) AS n_points, coalesce(max(distance), 0) AS max_movement,
        coalesce(avg(distance), 0) AS average_movement, coalesce(sum(distance), 0) AS total_movement
    FROM (
        SELECT a.*, sqrt(pow(a.lat_e3 - b.lat_e3, 2) + pow(a.lon_e3 - b.lon_e3, 2)) / 1000 AS distance
        FROM {points} a LEFT JOIN {points} b ON a.{key} = b.{key} AND (a.lat_e3, a.lon_e3) < (b.lat_e3, b.lon_e3)
    )
    GROUP BY {key}
"""

# Sessionize {rows}: a new session starts when {state} changes or after a gap of at least 1801 seconds.
SESSIONS_TEMPLATE = """
    SELECT user_id, session_no, {state}, min(updated_at) AS started_at, max(updated_at) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_minutes, count(*) AS n_events
    FROM (
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER timeline AS session_no
        FROM (
            SELECT *, lag([{state}]) OVER timeline = [{state}]
                AND epoch_us(updated_at) - epoch_us(lag(updated_at) OVER timeline) < 1801000000 AS continues
            FROM {rows} WINDOW timeline AS (PARTITION BY user_id ORDER BY updated_at, event_id)
        )
        WINDOW timeline AS (PARTITION BY user_id ORDER BY updated_at, event_id)
    )
    GROUP BY user_id, session_no, {state}
"""

# Find the nearest gazetteer entry for each of the distinct {points}.
_NEAREST_PLACE_TEMPLATE = """
    SELECT * FROM (
        SELECT asked.*, (
            SELECT min((
                pow(round_even(latitude * 10000, 0) - lat_e4, 2) + pow(round_even(longitude * 10000, 0) - lon_e4, 2),
                place_id
            ))[2]
            FROM gazetteer WHERE isfinite(latitude) AND isfinite(longitude)
        ) AS place_id
        FROM {points} asked
    ) LEFT JOIN gazetteer USING (place_id)
"""

PLACE_CTES = f"""
homes AS (
    SELECT user_id, lat_e4, lon_e4, count(*) AS n_at_point,
        (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS n_with_point
    FROM plain WHERE user_id + lat_e4 + lon_e4 IS NOT NULL GROUP BY user_id, lat_e4, lon_e4
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, lat_e4, lon_e4) = 1
),
user_points AS (
    SELECT user_id, lat_e3, lon_e3, count(device) AS n_events
    FROM filled WHERE user_located AND lat_e3 + lon_e3 IS NOT NULL GROUP BY ALL
),
device_points AS (SELECT DISTINCT device, lat_e3, lon_e3 FROM filled WHERE located),
device_moves AS (
    SELECT device, coalesce(n_points, 0) AS n_points, coalesce(max_movement, 0) AS max_movement,
        coalesce(average_movement, 0) AS average_movement, coalesce(total_movement, 0) AS total_movement
    FROM (SELECT DISTINCT device FROM pairs)
    LEFT JOIN ({_MOVEMENT_TEMPLATE.format(key='device', points='device_points')}) USING (device)
),
entries AS (
    SELECT entry_id, lat_long, try(decode(address)) AS address_text,
        CASE WHEN try(json_type(address_text)) = 'OBJECT' THEN json_keys(address_text) END AS listed_keys,
        list_filter(listed_keys, lambda name, place: list_position(listed_keys, name) = place) AS address_keys
    FROM address_cache
),
winners AS (
    SELECT *,
        round_even(TRY_CAST(split_part(lat_long, ',', 1) AS DOUBLE) * 10000, 0)::BIGINT AS lat_e4,
        round_even(TRY_CAST(split_part(lat_long, ',', 2) AS DOUBLE) * 10000, 0)::BIGINT AS lon_e4
    FROM entries WHERE address_keys IS NOT NULL AND regexp_full_match(lat_long, '{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}')
    QUALIFY row_number() OVER (PARTITION BY lat_e4, lon_e4 ORDER BY entry_id) = 1
),
backlog AS (
    SELECT lat_e4, lon_e4, {_LAT_LONG_EXPR} AS lat_long, count(*) AS n_targets
    FROM homes JOIN targets USING (user_id) ANTI JOIN winners USING (lat_e4, lon_e4) GROUP BY lat_e4, lon_e4
)
"""
_WITH_PLACES = f"{WITH_EVENTS}, {PLACE_CTES}"

BLOCKS = {
    "address": f"""
        SELECT user_id, {ADDRESS_FLAGS}
        FROM users LEFT JOIN homes USING (user_id) LEFT JOIN winners USING (lat_e4, lon_e4)
    """,
    "user_movement": f"""
        SELECT user_id, coalesce(n_points, 0) AS user_different_locations_visited,
            coalesce(max_movement, 0) AS User_Max_Movement,
            coalesce(average_movement, 0) AS User_Average_Movement,
            coalesce(total_movement, 0) AS User_Total_Movement
        FROM users LEFT JOIN ({_MOVEMENT_TEMPLATE.format(key='user_id', points='user_points')}) USING (user_id)
    """,
    "device_movement": """
        SELECT user_id, sum(n_points)::BIGINT AS associated_device_different_locations_visited,
            max(max_movement) AS Associated_Device_Max_Movement,
            max(average_movement) AS Associated_Device_Average_Movement,
            max(total_movement) AS Associated_Device_Total_Movement
        FROM filled JOIN device_moves USING (device) GROUP BY user_id
    """,
}

ADDRESS_FEATURES = _WITH_PLACES + BLOCKS["address"]
USER_MOVEMENT_FEATURES = _WITH_PLACES + BLOCKS["user_movement"]
DEVICE_MOVEMENT_FEATURES = _WITH_PLACES + BLOCKS["device_movement"]
MODAL_LOCATION = f"{_WITH_PLACES} SELECT * FROM homes"
DEVICE_MOVEMENT = f"{_WITH_PLACES} SELECT * FROM device_moves"
GEOCODE_BACKLOG = f"{_WITH_PLACES} SELECT * FROM backlog"

PLACE_DWELL_TIMES = f"""{WITH_EVENTS}
SELECT user_id, lat_e3, lon_e3, sum(n_events)::BIGINT AS n_events, count(*) AS n_sessions,
    sum(duration_minutes) AS total_minutes, median(DISTINCT duration_minutes) AS median_minutes
FROM ({SESSIONS_TEMPLATE.format(rows='filled WHERE located', state='lat_e3, lon_e3')}) GROUP BY user_id, lat_e3, lon_e3
"""

ADDRESS_FLAG_TABLE = f"""{_WITH_PLACES}
SELECT entry_id, lat_long, listed_keys IS NOT NULL AS decoded, coalesce(address_keys, []) AS address_keys,
    {ADDRESS_FLAGS}
FROM entries
"""

ADDRESS_KEY_CENSUS = f"""{_WITH_PLACES}
SELECT address_key, count(*) AS n_entries, count(*) / (SELECT count(address_keys) FROM entries) AS entry_share,
    {is_one_of('address_key', ADDRESS_KEYS)} AS is_flag
FROM (SELECT unnest(address_keys) AS address_key FROM entries) GROUP BY address_key
"""

ADDRESS_RESOLVE = f"""{_WITH_PLACES},
visited AS (SELECT lat_e4, lon_e4, count(*) AS n_events FROM plain WHERE lat_e4 + lon_e4 IS NOT NULL GROUP BY ALL),
missed AS (SELECT * FROM visited ANTI JOIN winners USING (lat_e4, lon_e4))
SELECT lat_e4, lon_e4, n_events, 'cache' AS source, entry_id AS source_id, address_text AS address
FROM visited JOIN winners USING (lat_e4, lon_e4)
UNION ALL
SELECT lat_e4, lon_e4, n_events, 'gazetteer', place_id, address FROM ({_NEAREST_PLACE_TEMPLATE.format(points='missed')})
"""

ADDRESS_CACHE_UPSERT = f"""{_WITH_PLACES}
SELECT lat_e4, lon_e4, {_LAT_LONG_EXPR} AS lat_long, address_text AS address, 'kept' AS action, entry_id AS source_id
FROM winners
UNION ALL
SELECT lat_e4, lon_e4, lat_long, address, 'inserted', place_id FROM ({_NEAREST_PLACE_TEMPLATE.format(points='backlog')})
"""

REMOTE_GEOCODE_BACKFILL = f"""{_WITH_PLACES},
replies AS (
    SELECT *, row_number() OVER (PARTITION BY lat_e4, lon_e4 ORDER BY attempt, reply_id) AS turn,
        CASE WHEN error IS NULL AND json_valid(address) THEN json_type(address) = 'OBJECT' ELSE false END AS succeeds
    FROM backlog LEFT JOIN geocoder_replies USING (lat_e4, lon_e4)
)
SELECT lat_e4, lon_e4, lat_long, n_targets, CASE WHEN succeeds THEN address END AS address,
    CASE WHEN succeeds THEN 'fetched' ELSE 'failed' END AS status, coalesce(attempt, 0) AS attempts, error
FROM replies
QUALIFY row_number() OVER (PARTITION BY lat_e4, lon_e4 ORDER BY CASE WHEN succeeds THEN turn END, turn DESC) = 1
"""
