"""DuckDB reference SQL for the queries in ``audits``, including exact baselines for the approximate queries."""

from lendprint import schemas
from lendprint.functions.sql import is_one_of
from lendprint.queries.common_sql import CANONICAL_CARRIER, WITH_EVENTS
from lendprint.vocabulary import CARRIERS, PAGES

_NON_NUMERIC_PREDICATES = {
    **{
        name: f"NOT isfinite({name})"
        for name, dtype in schemas.EVENT.items()
        if dtype == "double"
    },
    **{name: f"{name} = 'nan'" for name in ("os_version", "locale")},
}

TELEMETRY_COMPLETENESS = "WITH requests AS (SELECT DISTINCT * FROM app_requests)" + "UNION ALL".join(
    f"""
    SELECT date_trunc('month', updated_at)::DATE AS month_start, '{name}' AS column_name,
        count(*) AS n_events,
        count(*) FILTER ({name} IS NULL) AS n_null,
        count(*) FILTER ({name}::VARCHAR = '') AS n_blank,
        count(*) FILTER ({_NON_NUMERIC_PREDICATES.get(name, 'false')}) AS n_not_a_number,
        n_events - n_null - n_blank - n_not_a_number AS n_usable
    FROM requests GROUP BY 1
    """ for name in schemas.EVENT if name not in ("event_id", "updated_at")
)

ROW_LOSS_AUDIT = f"""{WITH_EVENTS}
SELECT user_id, user_located AS located,
    (SELECT count(*) FROM app_requests WHERE app_requests.user_id = filled.user_id) AS n_rows,
    count(*) AS n_events,
    count(lat_e3 + lon_e3) AS n_with_point,
    count(*) FILTER (filled.located OR NOT user_located) AS n_kept,
    count(device) FILTER (filled.located OR NOT user_located) AS n_kept_with_device
FROM filled GROUP BY user_id, user_located
"""

PAGE_VOCABULARY_REPORT = f"""{WITH_EVENTS}
SELECT page, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT device) AS n_devices,
    count(*) / (SELECT count(*) FROM plain) AS event_share, {is_one_of('page', PAGES)} AS in_vocabulary
FROM plain GROUP BY page
"""

CARRIER_LABEL_AUDIT = f"""{WITH_EVENTS}
SELECT carrier,
    trim(regexp_replace(upper(carrier), '[^A-Z]+', ' ', 'g')) AS cleaned,
    {CANONICAL_CARRIER.format('cleaned')} AS canonical,
    CASE WHEN {is_one_of('canonical', CARRIERS)} THEN canonical ELSE 'Other' END AS bucket,
    count(*) AS n_events, count(DISTINCT device) AS n_devices
FROM plain WHERE carrier IS NOT NULL GROUP BY carrier
"""

USER_MOST_FREQUENT_VALUES = f"""{WITH_EVENTS},
counts AS (
    SELECT user_id, attribute, val, count(*) AS n
    FROM (
        SELECT user_id,
            unnest(['device', 'brand', 'carrier', 'os_version', 'locale']) AS attribute,
            unnest([device, brand, carrier, os_text, locale_text]) AS val
        FROM plain
    )
    WHERE user_id IS NOT NULL AND val IS NOT NULL GROUP BY ALL
)
SELECT user_id, attribute, first(val ORDER BY n DESC, val) AS top_value, max(n) AS top_count,
    sum(n)::BIGINT AS n_values, count(*) AS n_distinct
FROM counts GROUP BY ALL
"""

EXACT_DEVICE_CARDINALITIES = f"""{WITH_EVENTS}
SELECT device, count(DISTINCT user_id) AS users,
    count(DISTINCT (lat_e4, lon_e4)) FILTER (lat_e4 + lon_e4 IS NOT NULL) AS points,
    count(DISTINCT second_of_day // 60) AS minutes, max(updated_at) AS last_at
FROM plain WHERE device IS NOT NULL GROUP BY device
"""

PERIOD_BATTERY_READINGS = f"""{WITH_EVENTS}
SELECT user_id, day_period, list(battery) AS readings
FROM plain WHERE user_id IS NOT NULL AND battery IS NOT NULL GROUP BY ALL
"""

APPROX_HEAVY_DEVICES = """
SELECT device, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM app_requests WHERE device <> '' GROUP BY device
QUALIFY approx_rows * 500 >= total_rows
"""
