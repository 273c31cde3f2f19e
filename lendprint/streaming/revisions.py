"""Streaming jobs in which late events can update or delete existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendprint import schemas
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.operators.ordered import group_min, row_number, scan_groups
from lendprint.operators.sessions import merge_sessions
from lendprint.operators.skew import HeavyKeys
from lendprint.scratch import materialize
from lendprint.sources.keyed_table import KeyedTable
from lendprint.streaming.arrivals import Arrivals, start_upsert_stream
from lendprint.vocabulary import SESSION_GAP_SECONDS

# Sessions are partitioned by start date. The few that last over a day go in this sentinel partition instead.
_LONG_SESSIONS_SENTINEL = -(2**31)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "duration_minutes": "double",
        "n_events": "bigint",
    }
    partition_expr = f"IF(ended_at > started_at + INTERVAL 1 DAY, {_LONG_SESSIONS_SENTINEL}, unix_date(date(started_at)))"
    return KeyedTable(
        spark, path, schema, ["user_id", "started_at", "ended_at"], partition_expr
    )


def track_sessions(table: KeyedTable, arrivals: Arrivals) -> StreamingQuery:
    """Start a query that sessionizes each user's events. Late events can extend or merge stored sessions of any age.

    Each batch reads only the date partitions that its events could affect. Sessions are over 30 minutes apart, so a
    user has at most 48 per day.
    """
    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        intervals = project(
            events,
            ["user_id"],
            {"started_at": "updated_at", "ended_at": "updated_at", "n_events": "1L"},
        )
        new_df = materialize(intervals, "moments", table.spark)
        bounds = aggregate(
            new_df,
            ["user_id"],
            {"after": f"min(started_at) - {gap}", "before": f"max(ended_at) + {gap}"},
        )
        day_range_expr = f"sequence(unix_date(date(started_at - {gap})) - 1, unix_date(date(started_at + {gap})))"
        (days,) = (
            new_df.selectExpr(f"explode({day_range_expr}) AS day")
            .selectExpr("collect_set(day)")
            .first()
        )
        existing_df = table.read([*days, _LONG_SESSIONS_SENTINEL])
        affected_df = existing_df.join(bounds, "user_id").filter(
            "ended_at > after AND started_at < before"
        )
        affected_df = materialize(project(affected_df, new_df.columns), "touched")
        merged_df = materialize(
            merge_sessions(
                new_df.union(affected_df), HeavyKeys.find(new_df, ["user_id"])
            ),
            "merged",
        )
        changed_df = merged_df.join(affected_df, new_df.columns, "left_anti")
        table.upsert(
            changed_df,
            removed=affected_df.join(merged_df, list(table.keys), "left_anti"),
            version=batch_id,
        )

    events = arrivals.distinct_events(
        table.spark, ["user_id", "updated_at"], "user_id IS NOT NULL"
    )
    return start_upsert_stream(table, events, arrivals, apply_batch)


def device_user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of users per device, ranked by first use. ``shared_device_alerts`` derives alerts from it."""
    schema = {
        "device": "string",
        "user_id": "bigint",
        "first_at": "timestamp_ntz",
        "user_rank": "bigint",
        "first_user_id": "bigint",
    }
    return KeyedTable(spark, path, schema, ["device", "user_id"])


def shared_device_alerts(table: KeyedTable) -> DataFrame:
    """Return the active alerts: one row for each user of a device that someone else used first."""
    return table.read().filter("user_rank > 1")


def watch_shared_devices(table: KeyedTable, arrivals: Arrivals) -> StreamingQuery:
    """Start a query that ranks each device's users by first use, upserting only the changed rows.

    Duplicate events do not affect the minimum timestamp, so this stream needs no deduplication state.
    """
    rank_struct = "struct(first_at, user_rank, first_user_id)"

    def apply_batch(requests: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            aggregate(requests, table.keys, {"first_at": "min(updated_at)"}),
            "seen",
            table.spark,
        )
        existing_df = materialize(table.matching(new_df), "known_users")
        heavy_keys = HeavyKeys.find(union_all([new_df, existing_df]), ["device"])
        merged_df = aggregate(
            union_all([new_df, with_columns(existing_df, {"stored": rank_struct})]),
            table.keys,
            {"first_at": "min(first_at)", "stored": "max(stored)"},
        )
        window_functions = {
            "user_rank": row_number(),
            "earliest": group_min("struct(first_at, user_id)"),
        }
        ranked_df = scan_groups(
            merged_df, ["device"], ["first_at", "user_id"], heavy_keys, window_functions
        )
        ranked_df = with_columns(ranked_df, {"first_user_id": "earliest.user_id"})
        table.upsert(
            ranked_df.filter(f"NOT stored <=> {rank_struct}"), version=batch_id
        )

    requests = arrivals.read(table.spark, schemas.REQUEST).filter(
        "user_id IS NOT NULL AND device != ''"
    )
    return start_upsert_stream(
        table,
        project(requests, ["device", "user_id", "updated_at"]),
        arrivals,
        apply_batch,
    )
