"""DuckDB statements for the queries in ``usage``. ``FEATURE_QUERIES`` holds those used in the feature table."""

from lendprint import layout
from lendprint.functions.sql import is_one_of
from lendprint.queries.common_sql import (
    CANONICAL_CARRIER,
    PERCENTAGE,
    PARSE_VERSION,
    WITH_EVENTS,
)
from lendprint.vocabulary import (
    BRAND_BUCKETS,
    CARRIER_BUCKETS,
    CARRIERS,
    DAY_PERIODS,
    PAGES,
)


def _format_per_period(template: str) -> str:
    return ", ".join(template.format(period) for period in DAY_PERIODS)


def _build_rollup_sql(
    agg_exprs: list[str], user_columns: tuple[str, ...], device_columns: tuple[str, ...]
) -> str:
    """Build SQL that aggregates ``kept`` events per user and sums the device-level aggregates joined to each event."""
    device_aggs = ", ".join(
        f"{expr} AS of_device_{index}" for index, expr in enumerate(agg_exprs)
    )
    user_aggs = [
        f"({expr})::BIGINT AS {name}" for expr, name in zip(agg_exprs, user_columns)
    ]
    device_sums = [
        f"sum(of_device_{index})::BIGINT AS {name}"
        for index, name in enumerate(device_columns)
    ]
    return f"""
    SELECT user_id, {', '.join(user_aggs + device_sums)}
    FROM kept JOIN (SELECT device, {device_aggs} FROM filled GROUP BY device) USING (device) GROUP BY user_id
    """


def _count_exprs(category_expr: str, values: tuple[str, ...]) -> list[str]:
    return [
        *(f"count(*) FILTER ({category_expr} = '{value}')" for value in values),
        "count(*)",
    ]


def _flag_exprs(category_expr: str, values: tuple[str, ...]) -> list[str]:
    return [
        *(f"bool_or({category_expr} = '{value}')::INT" for value in values),
        f"count(DISTINCT {category_expr})",
    ]


_OPERATOR = CANONICAL_CARRIER.format("upper(filled_carrier)")
_CARRIER_BUCKET = (
    f"CASE WHEN {is_one_of(_OPERATOR, CARRIERS)} THEN {_OPERATOR} ELSE 'Other' END"
)

HEALTH_METRICS = f"""
    {PERCENTAGE.format('memory_used', 'memory_total')} AS memory_pct,
    {PERCENTAGE.format('disk_available', 'disk_total')} AS disk_pct,
    coalesce(avg((pin_or_fingerprint_set = 'yes')::INT), 0) AS pin_or_fingerprint_ratio
"""

FEATURE_QUERIES = {
    "activity": f"""
        SELECT user_id, count(*) AS Total_Entries, count(DISTINCT strftime(updated_at, '%H:%M')) AS total_timings,
            {_format_per_period("count(*) FILTER (day_period = '{0}') AS Associated_User_{0}_Count")}
        FROM kept GROUP BY user_id
    """,
    "first_event": """
        SELECT user_id, battery_state, filled_speed AS speed, filled_altitude AS altitude FROM kept_on_device
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at, event_id) = 1
    """,
    "health": f"SELECT user_id, {HEALTH_METRICS} FROM plain WHERE user_id IS NOT NULL GROUP BY user_id",
    "build": """
        SELECT user_id, median(device_build) AS Phone_Build_Median
        FROM plain LEFT JOIN (SELECT device, median(build) AS device_build FROM plain GROUP BY device) USING (device)
        WHERE user_id IS NOT NULL GROUP BY user_id
    """,
    "os_locale": f"""
        SELECT user_id,
            count(DISTINCT {PARSE_VERSION.format('filled_os')}) AS different_os_versions,
            max({PARSE_VERSION.format('filled_os')}) AS latest_os_version,
            greatest(count(DISTINCT regexp_replace(left(locale_text, 2), '^(na|un)$', 'en')), 1) AS different_locales
        FROM kept_on_device GROUP BY user_id
    """,
    "sharing": """
        SELECT user_id, count(DISTINCT device) AS associated_devices, sum(n_users)::BIGINT AS associated_users
        FROM kept JOIN (SELECT device, count(*) AS n_users FROM pairs GROUP BY device) USING (device) GROUP BY user_id
    """,
    "device_activity": _build_rollup_sql(
        _count_exprs("day_period", DAY_PERIODS), (), layout.DEVICE_PERIODS
    ),
    "brands": _build_rollup_sql(
        _flag_exprs("brand_bucket", BRAND_BUCKETS),
        layout.USER_BRANDS,
        layout.DEVICE_BRANDS,
    ),
    "carriers": _build_rollup_sql(
        _flag_exprs(_CARRIER_BUCKET, CARRIER_BUCKETS),
        layout.USER_CARRIERS,
        layout.DEVICE_CARRIERS,
    ),
    "pages": _build_rollup_sql(
        _count_exprs("page", PAGES), layout.USER_PAGES, layout.DEVICE_PAGES
    ),
    "period_battery": f"""
        SELECT user_id, {_format_per_period('''
            CASE WHEN bool_or(day_period = '{0}') THEN coalesce(
                max(vote) FILTER (day_period = '{0}' AND peer = user_id),
                median(vote) FILTER (day_period = '{0}' AND peer <> user_id)
            ) ELSE 0 END AS {0}_Battery
        ''')}
        FROM (
            SELECT mine.user_id, filled.user_id AS peer, day_period, median(battery) AS vote
            FROM (SELECT DISTINCT user_id, device FROM kept) mine JOIN filled USING (device) GROUP BY ALL
        )
        GROUP BY user_id
    """,
}

ACTIVITY_FEATURES = WITH_EVENTS + FEATURE_QUERIES["activity"]
FIRST_EVENT_FEATURES = WITH_EVENTS + FEATURE_QUERIES["first_event"]
HANDSET_HEALTH_FEATURES = WITH_EVENTS + FEATURE_QUERIES["health"]
BUILD_MEDIAN_FEATURE = WITH_EVENTS + FEATURE_QUERIES["build"]
OS_LOCALE_FEATURES = WITH_EVENTS + FEATURE_QUERIES["os_locale"]
SHARING_FEATURES = WITH_EVENTS + FEATURE_QUERIES["sharing"]
DEVICE_ACTIVITY_FEATURES = WITH_EVENTS + FEATURE_QUERIES["device_activity"]
BRAND_FEATURES = WITH_EVENTS + FEATURE_QUERIES["brands"]
CARRIER_FEATURES = WITH_EVENTS + FEATURE_QUERIES["carriers"]
PAGE_FEATURES = WITH_EVENTS + FEATURE_QUERIES["pages"]
PERIOD_BATTERY_FEATURES = WITH_EVENTS + FEATURE_QUERIES["period_battery"]

PERIOD_BATTERY_ROW_FILL = f"""{WITH_EVENTS}
SELECT user_id,
    {_format_per_period("coalesce(max(own) FILTER (day_period = '{0}'), median(own)) AS {0}_Battery")},
    ((4 - count(own)) % 4)::INT AS n_filled
FROM (SELECT user_id, day_period, median(battery) AS own FROM kept_on_device GROUP BY ALL) GROUP BY user_id
"""
