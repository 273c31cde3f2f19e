"""Stateful aggregations: Spark keeps running totals in the state store, and each batch upserts the changed rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendprint.features.activity import PERIOD_COUNT_NAMES, day_period_count_exprs
from lendprint.features.handsets import HEALTH_COLUMNS, HEALTH_FEATURES
from lendprint.functions.clock import hour_start
from lendprint.operators.frames import aggregate
from lendprint.sources.keyed_table import KeyedTable
from lendprint.streaming.arrivals import Arrivals, start_upsert_stream

# An event is late if it is archived more than 24 hours after its event time.
_IS_LATE = "archived_at - updated_at > INTERVAL 24 HOURS"


def day_period_table(spark: SparkSession, path: str) -> KeyedTable:
    count_schema = dict.fromkeys(["user_id", *PERIOD_COUNT_NAMES, "n_events"], "bigint")
    return KeyedTable(
        spark, path, {**count_schema, "last_at": "timestamp_ntz"}, ["user_id"]
    )


def count_day_periods(table: KeyedTable, arrivals: Arrivals) -> StreamingQuery:
    """Start a query that maintains each user's request counts by day period and their latest request time."""
    events = arrivals.distinct_events(
        table.spark, ["user_id", "updated_at", "day_period"], "user_id IS NOT NULL"
    )
    agg_exprs = {
        **day_period_count_exprs(),
        "n_events": "count(*)",
        "last_at": "max(updated_at)",
    }
    return start_upsert_stream(
        table, aggregate(events, ["user_id"], agg_exprs), arrivals
    )


def handset_health_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        "user_id": "bigint",
        "n_events": "bigint",
        **dict.fromkeys(HEALTH_FEATURES, "double"),
    }
    return KeyedTable(spark, path, schema, ["user_id"])


def track_handset_health(table: KeyedTable, arrivals: Arrivals) -> StreamingQuery:
    """Start a query that maintains each user's memory, disk and screen-lock features."""
    events = arrivals.distinct_events(
        table.spark, ["user_id", *HEALTH_COLUMNS], "user_id IS NOT NULL"
    )
    return start_upsert_stream(
        table,
        aggregate(events, ["user_id"], {"n_events": "count(*)", **HEALTH_FEATURES}),
        arrivals,
    )


def page_visit_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        "hour_start": "timestamp_ntz",
        "page": "string",
        "n_on_time": "bigint",
        "n_late": "bigint",
    }
    # This table grows with time rather than traffic, so it starts with few buckets regardless of Spark session size.
    return KeyedTable(spark, path, schema, ["hour_start", "page"], first_buckets=4)


def count_page_visits(table: KeyedTable, arrivals: Arrivals) -> StreamingQuery:
    """Start a query that maintains visit counts per page and event-time hour, counting late events separately."""
    events = arrivals.distinct_events(
        table.spark, ["updated_at", "archived_at", "page"]
    )
    agg_exprs = {
        "n_on_time": f"count_if(NOT ({_IS_LATE}))",
        "n_late": f"count_if({_IS_LATE})",
    }
    hourly_counts = aggregate(
        events, [f"{hour_start('updated_at')} AS hour_start", "page"], agg_exprs
    )
    return start_upsert_stream(table, hourly_counts, arrivals)
