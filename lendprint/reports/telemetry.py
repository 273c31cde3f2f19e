"""Data quality reports on telemetry completeness and the normalization of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint import schemas
from lendprint.features.telemetry import EDGE_COLUMNS, SkewProfile, build_usage_edges
from lendprint.functions.labels import bucket_category, normalize_carrier, clean_label
from lendprint.functions.sql import is_one_of, literal
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize
from lendprint.sources.requests import distinct_events, select_event_columns
from lendprint.vocabulary import CARRIERS, PAGES

_FIELD_STATES = ("n_null", "n_blank", "n_not_a_number", "n_usable")
_ATTRIBUTES = {
    "device": "device",
    "brand": "brand",
    "carrier": "carrier",
    "os_version": "os_text",
    "locale": "locale_text",
}


def completeness(requests: DataFrame) -> DataFrame:
    """Count the events with a null, empty, non-finite or usable value, per month and field.

    Each event is encoded as two bits per field before deduplication, so field values are never shuffled.
    """
    fields = [name for name in schemas.EVENT if name not in ("event_id", "updated_at")]
    state_bitmask = " + ".join(
        f"shiftleft({_field_state_expr(name)}, {2 * position})"
        for position, name in enumerate(fields)
    )
    events = project(
        requests,
        ["event_id"],
        {"month_start": "trunc(date(updated_at), 'month')", "states": state_bitmask},
    )
    pattern_counts = aggregate(
        events.distinct(), ["month_start", "states"], {"n": "count(*)"}
    )
    by_field = pattern_counts.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(literal, fields))})) AS (place, column_name)",
    )
    aggregations = {
        name: f"sum(IF(shiftright(states, 2 * place) & 3 = {state}, n, 0))"
        for state, name in enumerate(_FIELD_STATES)
    }
    return aggregate(
        by_field, ["month_start", "column_name"], {"n_events": "sum(n)", **aggregations}
    )


def row_loss_report(requests: DataFrame) -> DataFrame:
    """Count each user's rows left after dropping duplicates, events without coordinates and events without a device."""
    columns = ["event_id", *EDGE_COLUMNS]
    events = aggregate(
        select_event_columns(requests, columns), columns, {"copies": "count(*)"}
    )
    aggregations = {
        "n_rows": "sum(copies)",
        "n_points": "count_if(has_lat AND has_lon)",
    }
    edges, _ = build_usage_edges(events, SkewProfile(requests), aggregations)
    return aggregate(
        edges,
        ["user_id"],
        {
            "located": "max(located)",
            "n_rows": "sum(n_rows)",
            "n_events": "sum(n_events)",
            "n_with_point": "sum(IF(located, n_events, n_points))",
            "n_kept": "sum(IF(kept, n_events, 0))",
            "n_kept_with_device": "sum(IF(kept AND device IS NOT NULL, n_events, 0))",
        },
    )


def page_traffic(requests: DataFrame) -> DataFrame:
    """Return event, user and device counts per page, and whether the page has dedicated features."""
    aggregations = {
        "n_events": "sum(n)",
        "n_users": "count(DISTINCT user_id)",
        "n_devices": "count(DISTINCT device)",
    }
    visit_keys = ["page", "user_id", "device"]
    visits = aggregate(
        distinct_events(requests, visit_keys), visit_keys, {"n": "count(*)"}
    )
    pages = materialize(aggregate(visits, ["page"], aggregations), "pages")
    page_shares = pages.withColumn(
        "event_share", pages["n_events"] / pages.selectExpr("sum(n_events)").scalar()
    )
    return with_columns(page_shares, {"in_vocabulary": is_one_of("page", PAGES)})


def carrier_labels(requests: DataFrame) -> DataFrame:
    """Return each raw carrier value with its cleaned form, canonical name, bucket, and event and device counts."""
    aggregations = {"n_events": "count(*)", "n_devices": "count(DISTINCT device)"}
    carrier_counts = aggregate(
        distinct_events(requests.filter("carrier != ''"), ["carrier", "device"]),
        ["carrier"],
        aggregations,
    )
    cleaned = clean_label("carrier")
    labels = {
        "cleaned": cleaned,
        "canonical": normalize_carrier(cleaned),
        "bucket": bucket_category(normalize_carrier(cleaned), CARRIERS),
    }
    return project(
        with_columns(carrier_counts, labels), ["carrier", *labels, *aggregations]
    )


def most_frequent_values(requests: DataFrame) -> DataFrame:
    """Return each user's most frequent device, brand, carrier, OS version and locale, with distinct value counts."""
    columns = ["user_id", *_ATTRIBUTES.values()]
    combination_counts = aggregate(
        distinct_events(requests.filter("user_id IS NOT NULL"), columns),
        columns,
        {"n": "count(*)"},
    )
    map_entries = ", ".join(
        f"{literal(attribute)}, {column}" for attribute, column in _ATTRIBUTES.items()
    )
    unpivoted = combination_counts.selectExpr(
        "user_id", "n", f"explode(map({map_entries})) AS (attribute, value)"
    )
    non_null_values = unpivoted.filter("value IS NOT NULL")
    return aggregate(
        aggregate(non_null_values, ["user_id", "attribute", "value"], {"n": "sum(n)"}),
        ["user_id", "attribute"],
        {
            "top_value": "min(struct(-n, value)).value",
            "top_count": "max(n)",
            "n_values": "sum(n)",
            "n_distinct": "count(*)",
        },
    )


def _field_state_expr(name: str) -> str:
    """Build a SQL expression that classifies a field's value as an index into ``_FIELD_STATES``."""
    sql_type = schemas.EVENT[name]
    is_blank = f"{name} = ''" if sql_type == "string" else "false"
    if sql_type == "double":
        is_non_finite = f"abs({name}) >= double('Infinity')"
    else:
        is_non_finite = (
            f"{name} = 'nan'" if name in ("os_version", "locale") else "false"
        )
    return f"CASE WHEN {name} IS NULL THEN 0L WHEN {is_blank} THEN 1L WHEN {is_non_finite} THEN 2L ELSE 3L END"
