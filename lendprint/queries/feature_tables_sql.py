"""DuckDB reference SQL for the queries in ``feature_tables``."""

from lendprint.layout import (
    FEATURE_ARRAYS,
    FEATURE_TABLE,
    LEGACY_ZERO_FEATURES,
    WEIGHTED_SUMS,
)
from lendprint.queries import classes_sql, places_sql, usage_sql
from lendprint.queries.common_sql import ARCHIVED_EVENTS, PREPARED_EVENTS
from lendprint.queries.documents_sql import DOCUMENT_CTES

_FEATURE_TYPES = FEATURE_TABLE | dict.fromkeys(WEIGHTED_SUMS, "bigint")
_BLOCKS = {**usage_sql.FEATURE_QUERIES, **places_sql.BLOCKS, **classes_sql.BLOCKS}
_ARRAY_MEMBERS = {name for columns in FEATURE_ARRAYS.values() for name in columns}
_SCALAR_COLUMNS = ", ".join(
    name for name in FEATURE_TABLE if name not in _ARRAY_MEMBERS
)
_ARRAY_COLUMNS = ", ".join(
    f"[{', '.join(columns)}] AS {name}" for name, columns in FEATURE_ARRAYS.items()
)
_LEGACY_ZERO_COLUMNS = ", ".join(
    f"0::{_FEATURE_TYPES[name]} AS {name}" for name in LEGACY_ZERO_FEATURES
)

_LEGACY_COLUMN_MAP = {
    "user_id": "user_id",
    "Total_Entries": "total_entries",
    "associated_devices": "associated_devices",
    "disk_pct": "disk_pct",
    "pin_or_fingerprint_ratio": "pin_or_fingerprint_ratio",
    "latest_os_version": "latest_os_version",
    "battery_state": "nullif(battery_state, '')",
}
_CONFORMED_COLUMNS = ", ".join(
    f"{_LEGACY_COLUMN_MAP.get(name, f'0::{dtype}')} AS {name}"
    for name, dtype in _FEATURE_TYPES.items()
)
_CONFORMED_CTE = f"""conformed AS (
    SELECT {_CONFORMED_COLUMNS} FROM earlier_features
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id DESC) = 1
)"""

_FEATURE_CTES = f"""{PREPARED_EVENTS}, {places_sql.PLACE_CTES}, {classes_sql.CLASS_CTES},
{', '.join(f'{name}_block AS MATERIALIZED ({query})' for name, query in _BLOCKS.items())},
features AS (SELECT * FROM targets {' '.join(f'JOIN {name}_block USING (user_id)' for name in _BLOCKS)})
"""
WITH_FEATURES = f"WITH RECURSIVE {ARCHIVED_EVENTS}, {_FEATURE_CTES}"

USER_FEATURE_TABLE = (
    f"{WITH_FEATURES} SELECT {_SCALAR_COLUMNS}, {_ARRAY_COLUMNS} FROM features"
)

USER_FEATURE_TABLE_COMPAT = f"""{WITH_FEATURES}
SELECT {_SCALAR_COLUMNS}, {_ARRAY_COLUMNS} FROM (SELECT * REPLACE ({_LEGACY_ZERO_COLUMNS}) FROM features)
"""

USER_FEATURE_TABLE_FROM_DOCS = f"""
WITH RECURSIVE {DOCUMENT_CTES}, source_events AS (SELECT * FROM document_events), {_FEATURE_CTES}
SELECT {_SCALAR_COLUMNS}, {_ARRAY_COLUMNS} FROM features
"""

USER_FEATURE_TABLE_FROM_STORE = USER_FEATURE_TABLE

APPLICANT_FEATURES = f"""{USER_FEATURE_TABLE}
WHERE user_id = (
    SELECT user_id FROM pairs JOIN targets USING (user_id) GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
"""

CONFORM_EARLIER_FEATURES = (
    f"WITH {_CONFORMED_CTE} SELECT {_SCALAR_COLUMNS}, {_ARRAY_COLUMNS} FROM conformed"
)

FEATURE_RUN_RESUME = f"""{WITH_FEATURES}, {_CONFORMED_CTE}
SELECT {_SCALAR_COLUMNS}, 'earlier' AS origin, {_ARRAY_COLUMNS} FROM conformed
UNION ALL
SELECT {_SCALAR_COLUMNS}, 'computed', {_ARRAY_COLUMNS} FROM features WHERE user_id NOT IN (SELECT user_id FROM conformed)
"""

FEATURE_TABLE_REFRESH = f"""{WITH_FEATURES},
aged AS (SELECT user_id, device, archived_at >= TIMESTAMP '2024-06-28' AS is_new FROM plain)
SELECT {_SCALAR_COLUMNS},
    CASE
        WHEN user_id NOT IN (SELECT user_id FROM aged WHERE NOT is_new AND device IS NOT NULL AND user_id IS NOT NULL)
            THEN 'inserted'
        WHEN user_id IN (SELECT user_id FROM aged WHERE is_new OR device IN (SELECT device FROM aged WHERE is_new))
            THEN 'updated'
        ELSE 'untouched'
    END AS change,
    {_ARRAY_COLUMNS}
FROM features
"""

FEATURE_PROFILE = f"""{WITH_FEATURES}
SELECT feature, count(*) AS n_users, n_users - count(val) AS n_null, count(*) FILTER (val = 0) AS n_zero,
    min(val) AS min_value, avg(val) AS mean_value, max(val) AS max_value, count(DISTINCT val) <= 1 AS is_constant
FROM (SELECT COLUMNS(* EXCLUDE (user_id, battery_state))::DOUBLE FROM features)
UNPIVOT INCLUDE NULLS (val FOR feature IN (COLUMNS(*)))
GROUP BY feature
"""

_FEATURE_VALUES_CTE = f"""feature_values AS (
    SELECT *, round(val, 6) AS rounded, feature IN {FEATURE_ARRAYS["location_values"]} AS clustered
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id, battery_state))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (val FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
)"""

FEATURE_OUTCOME_SCREEN = f"""{WITH_FEATURES}, {_FEATURE_VALUES_CTE},
labelled AS (
    SELECT * FROM feature_values
    LEFT JOIN (SELECT user_id, min(profitable) AS label FROM target_list WHERE profitable IN (0, 1) GROUP BY user_id)
    USING (user_id)
),
areas AS (
    SELECT feature, avg((sign(good.rounded - bad.rounded) + 1) / 2) AS area
    FROM labelled good JOIN labelled bad USING (feature) WHERE good.label = 1 AND bad.label = 0 GROUP BY feature
),
measured AS (
    SELECT feature, count(label) AS n_labelled,
        [count(val) FILTER (label = 1), count(val) FILTER (label = 0), avg(val) FILTER (label = 1),
            avg(val) FILTER (label = 0), any_value(area)] AS stats,
        CASE WHEN NOT clustered THEN stats END AS plain, CASE WHEN clustered THEN stats ELSE [] END AS location_stats
    FROM labelled LEFT JOIN areas USING (feature) GROUP BY feature, clustered
)
SELECT feature, n_labelled, plain[1]::BIGINT AS n_profitable, plain[2]::BIGINT AS n_unprofitable,
    plain[3] AS mean_profitable, plain[4] AS mean_unprofitable, plain[5] AS auc, location_stats
FROM measured
"""

FEATURE_DRIFT_REPORT = f"""{WITH_FEATURES}, {_FEATURE_VALUES_CTE},
dated AS (
    SELECT *, month_start < DATE '2024-04-01' AS is_baseline FROM feature_values
    JOIN (SELECT user_id, date_trunc('month', min(decided_at))::DATE AS month_start FROM target_list GROUP BY user_id)
    USING (user_id)
),
cuts AS (
    SELECT feature, min(rounded) AS cut
    FROM (
        SELECT feature, rounded, count(*) OVER (PARTITION BY feature ORDER BY rounded) AS at_or_below,
            count(*) OVER (PARTITION BY feature) AS total
        FROM dated WHERE is_baseline AND rounded IS NOT NULL
    ), range(1, 10) AS tenths(k)
    WHERE 10 * at_or_below >= k * total GROUP BY feature, k
),
binned AS (
    SELECT *,
        CASE WHEN rounded IS NULL THEN 10 ELSE coalesce(len([c FOR c IN borders IF c < rounded]), 0) END AS own_bin
    FROM dated LEFT JOIN (SELECT feature, list(cut) AS borders FROM cuts GROUP BY feature) USING (feature),
        range(11) AS bins(bin)
),
months AS (
    SELECT feature, clustered, month_start, bin, count(*) AS n_users, greatest(avg((own_bin = bin)::INT), 1e-4) AS p
    FROM binned WHERE NOT is_baseline GROUP BY ALL
),
baseline AS (
    SELECT feature, bin, count(*) AS n, greatest(avg((own_bin = bin)::INT), 1e-4) AS q
    FROM binned WHERE is_baseline GROUP BY ALL
)
SELECT feature, month_start, n_users, coalesce(n, 0) AS n_baseline,
    sum((p - q) * ln(p / q)) FILTER (NOT clustered) AS psi, sum((p - q) * ln(p / q)) FILTER (clustered) AS location_psi
FROM months LEFT JOIN baseline USING (feature, bin) GROUP BY ALL
"""

FEATURE_CORRELATION_REPORT = f"""{WITH_FEATURES}, {_FEATURE_VALUES_CTE},
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.clustered OR b.clustered AS clustered,
        count(a.val + b.val) AS n,
        CASE WHEN count(DISTINCT a.rounded) FILTER (b.val IS NOT NULL) > 1
            AND count(DISTINCT b.rounded) FILTER (a.val IS NOT NULL) > 1 THEN corr(a.val, b.val) END AS exact
    FROM feature_values a JOIN feature_values b ON a.user_id = b.user_id AND a.feature < b.feature GROUP BY ALL
)
SELECT feature_a, feature_b, CASE WHEN NOT clustered THEN n END AS n_users,
    CASE WHEN NOT clustered THEN r END AS correlation, CASE WHEN clustered THEN [n, r] ELSE [] END AS location_stats
FROM (SELECT *, CASE WHEN abs(exact) < 1e-9 THEN 0 ELSE exact END AS r FROM paired)
"""

_DIFF_PREDICATES = (
    {
        name: f"""CASE WHEN isfinite(old.{name}) AND isfinite(new.{name})
        THEN abs(old.{name}::DOUBLE - new.{name}) > 1e-6 * greatest(abs(old.{name}), abs(new.{name}))
        ELSE isfinite(old.{name}) OR isfinite(new.{name}) END"""
        for name in _LEGACY_COLUMN_MAP.keys() - {"user_id"}
    }
    | {"battery_state": "old.battery_state IS DISTINCT FROM new.battery_state"}
)
_CHANGED_FEATURE_EXPRS = ", ".join(
    f"CASE WHEN {_DIFF_PREDICATES[name]} THEN '{name}' END"
    for name in sorted(_DIFF_PREDICATES)
)

FEATURE_RUN_DIFF = f"""{WITH_FEATURES}, {_CONFORMED_CTE},
compared AS (
    SELECT user_id, CASE WHEN old.user_id IS NULL THEN 'added' WHEN new.user_id IS NULL THEN 'dropped' END AS move,
        [name FOR name IN [{_CHANGED_FEATURE_EXPRS}] IF name IS NOT NULL] AS differing
    FROM conformed old FULL JOIN features new USING (user_id)
)
SELECT user_id, coalesce(move, CASE WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END) AS change,
    CASE WHEN move IS NULL THEN differing ELSE [] END AS changed_features
FROM compared
"""
