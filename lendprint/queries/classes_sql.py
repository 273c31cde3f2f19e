"""DuckDB reference SQL for the queries in ``classes``. ``BLOCKS`` holds the queries used in the feature table."""

from itertools import product

from lendprint.queries.common_sql import WITH_EVENTS
from lendprint.queries.places_sql import PLACE_CTES, SESSIONS_TEMPLATE
from lendprint.vocabulary import CLASSES

CLASS_CTES = f"""
fits(user_id, points, centers, converged) AS (
    SELECT user_id, points, [points[1], points[1], points[1]], false
    FROM (SELECT user_id, list_sort(list([lat_e3, lon_e3]::DOUBLE[])) AS points FROM user_points GROUP BY user_id)
    UNION ALL
    SELECT user_id, points, moved, moved = centers
    FROM (
        SELECT *, CASE
            WHEN vacant IS NULL
                THEN [[list_avg([p[1] FOR p IN own]), list_avg([p[2] FOR p IN own])] FOR own IN members]
            WHEN list_max(gaps) > 0
                THEN [IF(i = vacant, points[list_position(gaps, list_max(gaps))], centers[i]) FOR i IN [1, 2, 3]]
            ELSE centers
        END AS moved
        FROM (
            SELECT *,
                [list_filter(points, lambda p, place: nearest[place] = i) FOR i IN [1, 2, 3]] AS members,
                list_min([i FOR i IN [1, 2, 3] IF NOT list_contains(nearest, i)]) AS vacant
            FROM (
                SELECT *, [list_min(d) FOR d IN distances] AS gaps,
                    [list_position(d, list_min(d)) FOR d IN distances] AS nearest
                FROM (
                    SELECT *,
                        [[pow(p[1] - c[1], 2) + pow(p[2] - c[2], 2) FOR c IN centers] FOR p IN points] AS distances
                    FROM fits WHERE NOT converged
                )
            )
        )
    )
),
clustered AS (
    SELECT user_points.*, [pow(lat_e3 - c[1], 2) + pow(lon_e3 - c[2], 2) FOR c IN centers] AS distances,
        list_position(distances, list_min(distances)) AS center
    FROM user_points JOIN fits USING (user_id) WHERE converged
),
place_classes AS (
    SELECT user_id, lat_e3, lon_e3, n_events, location_class
    FROM clustered JOIN (
        SELECT user_id, center,
            (row_number() OVER (PARTITION BY user_id ORDER BY sum(n_events) DESC, min([lat_e3, lon_e3])) - 1)::INT
                AS location_class
        FROM clustered GROUP BY user_id, center
    ) USING (user_id, center)
),
user_seconds AS (
    SELECT user_id, second_of_day, count(*) AS n_events,
        sum(count(*)) OVER so_far AS w,
        sum(count(*) * second_of_day) OVER so_far AS s,
        sum(count(*) * second_of_day * second_of_day) OVER so_far AS q
    FROM kept GROUP BY user_id, second_of_day WINDOW so_far AS (PARTITION BY user_id ORDER BY second_of_day)
),
day_totals AS (
    SELECT user_id, max(w) AS w, max(s) AS s, max(q) AS q FROM user_seconds
    GROUP BY user_id HAVING count(DISTINCT second_of_day // 60) > 2
),
splits AS NOT MATERIALIZED (
    SELECT user_id, a.second_of_day AS first_end, b.second_of_day AS second_end,
        (a.q * a.w - a.s * a.s) / a.w
        + ((b.q - a.q) * (b.w - a.w) - (b.s - a.s) * (b.s - a.s)) / (b.w - a.w)
        + ((c.q - b.q) * (c.w - b.w) - (c.s - b.s) * (c.s - b.s)) / (c.w - b.w) AS error
    FROM user_seconds a JOIN user_seconds b USING (user_id) JOIN day_totals c USING (user_id)
    WHERE a.w < b.w AND b.w < c.w
),
best_splits AS (
    SELECT user_id, min([first_end, second_end]) AS ends
    FROM splits JOIN (SELECT user_id, min(error) AS least_error FROM splits GROUP BY user_id) USING (user_id)
    WHERE error <= least_error * (1 + 1e-14) GROUP BY user_id
),
second_classes AS (
    SELECT user_id, second_of_day, n_events,
        coalesce((second_of_day > ends[1])::INT + (second_of_day > ends[2])::INT, minute_rank - 1)::INT AS timing_class
    FROM (SELECT *, second_of_day // 60 AS minute_no FROM user_seconds)
    JOIN (
        SELECT user_id, second_of_day // 60 AS minute_no,
            row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, minute_no) AS minute_rank
        FROM kept GROUP BY user_id, minute_no
    ) USING (user_id, minute_no)
    LEFT JOIN best_splits USING (user_id)
),
placed AS (
    SELECT events.*, location_class
    FROM (SELECT * REPLACE (IF(located, lat_e3, NULL) AS lat_e3, IF(located, lon_e3, NULL) AS lon_e3) FROM kept) events
    LEFT JOIN place_classes USING (user_id, lat_e3, lon_e3)
),
classified AS (SELECT placed.*, timing_class FROM placed JOIN second_classes USING (user_id, second_of_day)),
stays AS ({SESSIONS_TEMPLATE.format(rows='placed WHERE located', state='location_class')})
"""
_WITH_CLASSES = f"{WITH_EVENTS}, {PLACE_CTES}, {CLASS_CTES}"


def _class_features_sql(class_type: str, from_clause: str) -> str:
    agg_exprs = {
        "entries": "count(*)",
        "battery": "median(battery)",
        "speed": "median(filled_speed)",
        "altitude": "median(filled_altitude)",
    }
    feature_columns = ", ".join(
        f"coalesce({agg_exprs[metric]} FILTER ({class_type}_class = {class_id}), 0) AS {metric}_{class_type}_class_{class_id}"
        for metric, class_id in product(agg_exprs, CLASSES)
    )
    return f"SELECT user_id, {feature_columns} FROM {from_clause} GROUP BY user_id"


_DWELL_TIME_COLUMNS = ", ".join(
    f"coalesce(median(DISTINCT duration_minutes) FILTER (location_class = {i}), 0) AS time_spent_location_class_{i}"
    for i in CLASSES
)
_BATTERY_GRID_COLUMNS = ", ".join(f"""CASE
        WHEN bool_or(location_class = {i} AND timing_class = {j})
            THEN coalesce(median(battery) FILTER (location_class = {i} AND timing_class = {j}), 0)
        WHEN bool_or(location_class = {i}) AND bool_or(timing_class = {j}) THEN NULL
        ELSE 0
    END AS battery_location_{i}_timing_{j}""" for i, j in product(CLASSES, CLASSES))

BLOCKS = {
    "dwell_times": f"SELECT user_id, {_DWELL_TIME_COLUMNS} FROM users LEFT JOIN stays USING (user_id) GROUP BY user_id",
    "location_classes": _class_features_sql("location", "placed"),
    "timing_classes": _class_features_sql(
        "timing", "kept JOIN second_classes USING (user_id, second_of_day)"
    ),
    "battery_grid": f"SELECT user_id, {_BATTERY_GRID_COLUMNS} FROM classified GROUP BY user_id",
}

DWELL_TIME_FEATURES = _WITH_CLASSES + BLOCKS["dwell_times"]
LOCATION_CLASS_FEATURES = _WITH_CLASSES + BLOCKS["location_classes"]
TIMING_CLASS_FEATURES = _WITH_CLASSES + BLOCKS["timing_classes"]
BATTERY_GRID_FEATURES = _WITH_CLASSES + BLOCKS["battery_grid"]
LOCATION_CLASSES = f"{_WITH_CLASSES} SELECT * FROM place_classes"
TIMING_CLASSES = f"{_WITH_CLASSES} SELECT * FROM second_classes"
LOCATION_SESSIONS = f"{_WITH_CLASSES} SELECT * FROM stays"

CLASSIFIED_EVENTS = f"""{_WITH_CLASSES}
SELECT event_id, user_id, lat_e3, lon_e3, second_of_day, timing_class, location_class FROM classified
"""

LOCATION_CLASS_CENTERS = f"""{_WITH_CLASSES}
SELECT user_id, location_class, count(*) AS n_places, sum(n_events)::BIGINT AS n_events,
    x / 1000 AS latitude, y / 1000 AS longitude, sqrt(avg(pow(lat_e3 - x, 2) + pow(lon_e3 - y, 2))) / 1000 AS radius
FROM place_classes
JOIN (SELECT user_id, location_class, avg(lat_e3) AS x, avg(lon_e3) AS y FROM place_classes GROUP BY ALL)
    USING (user_id, location_class)
GROUP BY user_id, location_class, x, y
"""

TIMING_CLASS_RANGES = f"""{_WITH_CLASSES}
SELECT user_id, timing_class, count(*) AS n_events,
    min(second_of_day) AS first_second, avg(second_of_day) AS mean_second, max(second_of_day) AS last_second
FROM kept JOIN second_classes USING (user_id, second_of_day) GROUP BY user_id, timing_class
"""
