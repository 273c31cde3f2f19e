"""Shared CTEs and expressions for the DuckDB reference SQL, written for clarity rather than scalability."""

from lendprint import schemas
from lendprint.functions.sql import is_one_of
from lendprint.vocabulary import ADDRESS_KEYS, BRANDS, HOME_TOKENS

EVENT_COLUMNS = ", ".join(schemas.EVENT)
_CLEANING_TEMPLATES = {
    "string": "nullif({0}, '') AS {0}",
    "double": "CASE WHEN isfinite({0}) THEN {0} END AS {0}",
}
_CLEANED_COLUMNS = ", ".join(
    _CLEANING_TEMPLATES.get(dtype, "{0}").format(name)
    for name, dtype in schemas.REQUEST.items()
)

DAY_PERIOD = """CASE
    WHEN hour(updated_at) BETWEEN 7 AND 11 THEN 'Morning'
    WHEN hour(updated_at) BETWEEN 12 AND 16 THEN 'Afternoon'
    WHEN hour(updated_at) BETWEEN 17 AND 21 THEN 'Evening'
    ELSE 'Night'
END"""

URL_TOKEN = """CASE
    WHEN array_to_string(string_split(url, '/')[3:], '/') <> '' THEN split_part(split_part(url, '/', 3), '?', 1)
END"""

PAGE = f"CASE WHEN {URL_TOKEN} IS NULL OR {is_one_of(URL_TOKEN, HOME_TOKENS)} THEN 'home' ELSE {URL_TOKEN} END"

PARSE_VERSION = "TRY_CAST(array_to_string(string_split(regexp_replace({}, '[^0-9.]', '', 'g'), '.')[:2], '.') AS DOUBLE)"

CANONICAL_CARRIER = """CASE
    WHEN {0} LIKE '%JIO%' THEN 'JIO'
    WHEN {0} LIKE '%AIRT%' THEN 'AIRTEL'
    WHEN {0} LIKE '%VODA%' OR {0} LIKE '%IDEA%' OR ({0} LIKE '%VI%' AND {0} NOT LIKE '%SERVICE%') THEN 'VODAFONE'
    WHEN {0} LIKE '%BSNL%' THEN 'BSNL'
    WHEN {0} LIKE '%MTNL%' THEN 'MTNL'
    ELSE {0}
END"""

PARSE_NUMBER = """CASE
    WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({0} AS DOUBLE))
    THEN TRY_CAST({0} AS DOUBLE)
END"""

PERCENTAGE = "100 * sum({0}) FILTER ({1} IS NOT NULL) / nullif(sum({1}) FILTER ({0} IS NOT NULL), 0)"

ADDRESS_FLAGS = ", ".join(
    f"coalesce(list_contains(address_keys, '{key}'), false)::BIGINT AS address_{key}_specific"
    for key in ADDRESS_KEYS
)

# Mode of {column} per {key} in {rows}. Ties are broken by the smallest value.
GROUP_MODE = """
    SELECT {key}, {column} AS usual FROM {rows} WHERE {key} IS NOT NULL AND {column} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1
"""

ARCHIVED_EVENTS = (
    f"source_events AS (SELECT DISTINCT {_CLEANED_COLUMNS} FROM app_requests)"
)

# These CTEs require a preceding CTE named source_events.
PREPARED_EVENTS = f"""
targets AS (SELECT DISTINCT user_id FROM target_list WHERE user_id <> 1),
plain AS (
    SELECT *,
        {DAY_PERIOD} AS day_period,
        {PAGE} AS page,
        CASE WHEN {is_one_of('brand', BRANDS)} THEN brand ELSE 'Other' END AS brand_bucket,
        nullif(os_version, 'nan') AS os_text,
        nullif(locale, 'nan') AS locale_text,
        (hour(updated_at) * 3600 + minute(updated_at) * 60 + second(updated_at))::INT AS second_of_day,
        TRY_CAST(round_even(latitude * 10000, 0) AS BIGINT) AS lat_e4,
        TRY_CAST(round_even(longitude * 10000, 0) AS BIGINT) AS lon_e4,
        TRY_CAST(round_even(round_even(latitude * 10000, 0) / 10000 * 1000, 0) AS BIGINT) AS own_lat,
        TRY_CAST(round_even(round_even(longitude * 10000, 0) / 10000 * 1000, 0) AS BIGINT) AS own_lon
    FROM source_events
),
users AS (SELECT DISTINCT user_id FROM plain WHERE user_id IS NOT NULL),
pairs AS (SELECT DISTINCT user_id, device FROM plain WHERE user_id IS NOT NULL AND device IS NOT NULL),
by_device AS (
    SELECT plain.*,
        coalesce(own_lat, lat.usual) AS lat_e3,
        coalesce(own_lon, lon.usual) AS lon_e3,
        lat.usual IS NOT NULL AND lon.usual IS NOT NULL AS located,
        coalesce(carrier, carriers.usual) AS filled_carrier,
        coalesce(os_text, systems.usual) AS filled_os,
        CASE WHEN device IS NOT NULL THEN coalesce(speed, avg(speed) OVER handset) END AS device_speed,
        CASE WHEN device IS NOT NULL THEN coalesce(altitude, avg(altitude) OVER handset) END AS device_altitude
    FROM plain
    LEFT JOIN ({GROUP_MODE.format(key='device', column='own_lat', rows='plain')}) lat USING (device)
    LEFT JOIN ({GROUP_MODE.format(key='device', column='own_lon', rows='plain')}) lon USING (device)
    LEFT JOIN ({GROUP_MODE.format(key='device', column='carrier', rows='plain JOIN users USING (user_id)')}) carriers
        USING (device)
    LEFT JOIN ({GROUP_MODE.format(key='device', column='os_text', rows='plain JOIN users USING (user_id)')}) systems
        USING (device)
    WINDOW handset AS (PARTITION BY device)
),
filled AS (
    SELECT *,
        bool_or(located) OVER person AS user_located,
        coalesce(device_speed, avg(device_speed) OVER person, 0) AS filled_speed,
        coalesce(device_altitude, avg(device_altitude) OVER person, 0) AS filled_altitude
    FROM by_device WHERE user_id IS NOT NULL
    WINDOW person AS (PARTITION BY user_id)
),
kept AS (SELECT * FROM filled WHERE located OR NOT user_located),
kept_on_device AS (SELECT * FROM kept WHERE device IS NOT NULL)
"""

WITH_EVENTS = f"WITH RECURSIVE {ARCHIVED_EVENTS}, {PREPARED_EVENTS}"
