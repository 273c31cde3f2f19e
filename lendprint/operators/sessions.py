"""Sessionize user events and merge sessions that are bridged by later events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendprint.functions.clock import seconds_between
from lendprint.operators.frames import aggregate, project
from lendprint.operators.ordered import preceding_max, lag, running_sum, scan_groups
from lendprint.operators.skew import HeavyKeys
from lendprint.vocabulary import SESSION_GAP_SECONDS

EVENT_ORDER = ("updated_at", "event_id")


def sessionize(
    events: DataFrame,
    state_cols: Sequence[str],
    heavy_users: HeavyKeys,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return one row per session, numbered from 1 for each user.

    A session starts at a user's first event, when any of ``state_cols`` changes, or after at least ``gap_seconds``
    of inactivity.
    """
    is_same_session = " AND ".join(
        [
            f"updated_at - _before.updated_at < INTERVAL {gap_seconds} SECONDS",
            *(f"{column} <=> _before.{column}" for column in state_cols),
        ]
    )
    numbered = scan_groups(
        project(events, ["user_id", *EVENT_ORDER, *state_cols]),
        ["user_id"],
        EVENT_ORDER,
        heavy_users,
        {"_before": lag(f"struct({', '.join(['updated_at', *state_cols])})")},
        {"session_no": running_sum(f"IF({is_same_session}, 0, 1)")},
    )
    return aggregate(
        numbered,
        ["user_id", "session_no", *state_cols],
        _session_totals("updated_at", "updated_at", "1"),
    )


def merge_sessions(
    spans: DataFrame, heavy_users: HeavyKeys, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each user's ``(started_at, ended_at, n_events)`` spans that overlap or are under ``gap_seconds`` apart."""
    numbered = scan_groups(
        aggregate(
            spans,
            ["user_id", "started_at"],
            {"ended_at": "max(ended_at)", "n_events": "sum(n_events)"},
        ),
        ["user_id"],
        ["started_at"],
        heavy_users,
        {"_reach": preceding_max("ended_at")},
        {
            "_session": running_sum(
                f"IF(started_at - _reach < INTERVAL {gap_seconds} SECONDS, 0, 1)"
            )
        },
    )
    agg_exprs = _session_totals("started_at", "ended_at", "n_events")
    return aggregate(numbered, ["user_id", "_session"], agg_exprs).drop("_session")


def _session_totals(start: str, end: str, event_count: str) -> dict[str, str]:
    return {
        "started_at": f"min({start})",
        "ended_at": f"max({end})",
        "duration_minutes": f"{seconds_between(f'min({start})', f'max({end})')} / 60",
        "n_events": f"sum({event_count})",
    }
