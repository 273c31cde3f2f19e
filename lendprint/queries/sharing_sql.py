"""DuckDB statements for the queries in ``sharing``."""

from lendprint.queries.common_sql import WITH_EVENTS
from lendprint.vocabulary import DAY_PERIODS

PERIOD_COUNTS = ", ".join(
    f"count(*) FILTER (day_period = '{period}') AS n_{period.lower()}"
    for period in DAY_PERIODS
)

_WITH_LINKS = f"""{WITH_EVENTS},
links AS (
    SELECT DISTINCT mine.user_id, theirs.user_id AS peer
    FROM pairs mine JOIN pairs theirs ON mine.device = theirs.device AND mine.user_id <> theirs.user_id
),
outcomes AS (
    SELECT user_id, CASE WHEN bool_or(profitable = 0) THEN 0 WHEN bool_or(profitable = 1) THEN 1 END AS outcome
    FROM target_list WHERE user_id <> 1 AND user_id IN (SELECT user_id FROM pairs) GROUP BY user_id
)"""

USER_DEVICE_EDGES = f"""{WITH_EVENTS}
SELECT user_id, device, count(*) AS n_events, min(updated_at) AS first_at, max(updated_at) AS last_at,
    count(*) OVER (PARTITION BY user_id) AS user_devices, count(*) OVER (PARTITION BY device) AS device_users
FROM plain WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY user_id, device
"""

DEVICE_PROFILE_TABLE = f"""{WITH_EVENTS}
SELECT device, count(*) AS n_events, count(DISTINCT user_id) AS n_users, {PERIOD_COUNTS},
    list_sort(list(DISTINCT brand_bucket)) AS brands, median_build
FROM plain JOIN (SELECT device, median(build) AS median_build FROM plain GROUP BY device) USING (device)
WHERE user_id IS NOT NULL GROUP BY device, median_build
"""

DEVICE_NEIGHBORHOOD_SUMMARY = f"""{_WITH_LINKS},
neighborhoods AS (
    SELECT user_id AS target, user_id, event_id, updated_at FROM plain
    UNION
    SELECT pairs.user_id, plain.user_id, event_id, updated_at FROM pairs JOIN plain USING (device)
)
SELECT target AS user_id,
    coalesce((SELECT list(device ORDER BY device) FROM pairs WHERE pairs.user_id = target), []) AS devices,
    count(*) AS n_events,
    count(*) FILTER (neighborhoods.user_id = target) AS n_own_events,
    count(*) FILTER (neighborhoods.user_id IS NULL) AS n_userless_events,
    (SELECT count(*) FROM links WHERE links.user_id = target) AS n_co_users,
    min(updated_at) AS first_at, max(updated_at) AS last_at
FROM neighborhoods WHERE target IN (SELECT user_id FROM targets) GROUP BY target
"""

SHARED_DEVICE_LABEL_EXPOSURE = f"""{_WITH_LINKS}
SELECT mine.user_id, count(theirs.outcome) AS n_labelled, count(*) FILTER (theirs.outcome = 0) AS n_unprofitable,
    n_unprofitable / nullif(n_labelled, 0) AS unprofitable_share
FROM outcomes mine LEFT JOIN links USING (user_id) LEFT JOIN outcomes theirs ON theirs.user_id = links.peer
GROUP BY mine.user_id
"""

SHARED_DEVICE_COMPONENTS = f"""{_WITH_LINKS},
reach(user_id, reached) AS (
    SELECT user_id, user_id FROM pairs
    UNION
    SELECT reach.user_id, links.peer FROM reach JOIN links ON links.user_id = reach.reached
),
members AS (SELECT user_id, min(reached) AS ring_id FROM reach GROUP BY user_id)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device) AS ring_devices
    FROM members JOIN pairs USING (user_id) GROUP BY ring_id
) USING (ring_id)
"""

HOPS_TO_UNPROFITABLE_USER = f"""{_WITH_LINKS},
reached(user_id, hops, nearest_user_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM outcomes WHERE outcome = 0
    UNION ALL
    SELECT peer, min(hops) + 1, min(nearest_user_id) FROM reached JOIN links USING (user_id)
    WHERE peer NOT IN (SELECT user_id FROM recurring.reached) GROUP BY peer
)
SELECT * FROM (SELECT DISTINCT user_id FROM pairs) LEFT JOIN reached USING (user_id)
"""
