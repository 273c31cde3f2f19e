"""Prepare requests for the feature blocks: deduplicate, impute missing values and flag each user's usable events.

Two flags determine which events a feature uses:

* A device is **located** if its events, including those with a null user, contain some latitude and some longitude.
* A user's **kept** events are those on located devices or, if there are none, all their events.

Both flags and all imputed values depend only on the user and the device. They are therefore computed on the small
user-device edge table, and a block can aggregate its events first and impute the much smaller result afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.impute import group_modes
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize
from lendprint.session import MAX_GROUP_ROWS
from lendprint.sources.requests import EVENT_COLUMNS, select_event_columns

EDGE_KEY = ("user_id", "device")
EDGE_COLUMNS = (*EDGE_KEY, "has_lat", "has_lon")

# Columns imputed with the per-device mode, mapped to the condition that selects the contributing events.
_MODE_IMPUTE_CONDITIONS = {
    "lat_e3": "true",
    "lon_e3": "true",
    "carrier": "user_id IS NOT NULL",
    "os_text": "user_id IS NOT NULL",
}
# Columns imputed with the device mean, falling back to the user mean and then 0.
_MEAN_IMPUTED_COLUMNS = ("speed", "altitude")
# Null-safe join key, so events with a null device still match their edge.
_NULL_SAFE_JOIN_KEYS = {"device": "coalesce(device, '')"}
# Derived column -> source column. If the source is selected, the derived column need not be shuffled or materialized.
_SOURCE_COLUMNS = {
    "day_period": "updated_at",
    "second_of_day": "updated_at",
    "minute_of_day": "updated_at",
    "carrier_bucket": "carrier",
}
_EDGE_ATTRIBUTES = (
    *EDGE_KEY,
    "n_events",
    "device_users",
    "located",
    "user_located",
    "kept",
)


class SkewProfile:
    """Lazily computed heavy keys of a materialized table: the users and devices with too many rows for one task.

    ``weight`` gives the number of rows that a pre-aggregated row represents. Pass the total as ``n_rows`` to skip a count.
    """

    def __init__(self, rows: DataFrame, weight: str = "1", n_rows: int | None = None):
        self._rows, self._weight = rows, weight
        if n_rows is not None:
            self.n_rows = n_rows

    @cached_property
    def n_rows(self) -> int:
        return self._rows.selectExpr(f"coalesce(sum({self._weight}), 0)").first()[0]

    @property
    def users(self) -> HeavyKeys:
        return self._heavy[0]

    @property
    def devices(self) -> HeavyKeys:
        return self._heavy[1]

    def recount(self, aggregated: DataFrame) -> tuple[DataFrame, SkewProfile]:
        """Return an aggregate of this table with its own skew profile. Skew is rare, as heavy users have few devices."""
        if self._all_fit_one_task:
            return aggregated, self
        materialized = materialize(aggregated, "reduced")
        return materialized, SkewProfile(materialized)

    @property
    def _all_fit_one_task(self) -> bool:
        return self.n_rows <= MAX_GROUP_ROWS.of(self._rows.sparkSession)

    @cached_property
    def _heavy(self) -> list[HeavyKeys]:
        if self._all_fit_one_task:
            return [HeavyKeys(), HeavyKeys()]
        normalized = with_columns(self._rows, {"device": EVENT_COLUMNS["device"]})
        return HeavyKeys.find_each(
            normalized, [["user_id"], ["device"]], weight=self._weight
        )


def build_usage_edges(
    events: DataFrame,
    skew: SkewProfile,
    per_edge: Mapping[str, str] | None = None,
    per_device: Mapping[str, str] | None = None,
    per_user: Mapping[str, str] | None = None,
    tallies: Mapping[str, str] | None = None,
) -> tuple[DataFrame, SkewProfile]:
    """Build one row per user and (nullable) device, with ``n_events``, ``device_users``, ``located`` and ``kept``.

    ``events`` must contain the ``EDGE_COLUMNS``. Extra aggregates run in order: ``per_edge`` over an edge's events,
    ``per_device`` over a device's edges (including its null-user edge) and ``per_user`` over a user's edges. Each named
    condition in ``tallies`` adds a count of the edge's matching events and, as ``device_<name>``, the same count across
    all users of the device. Returns the edges and their skew profile.
    """
    edge_aggregates = {
        "n_events": "count(*)",
        "has_lat": "max(has_lat)",
        "has_lon": "max(has_lon)",
        **(per_edge or {}),
    }
    device_aggregates = {
        "device_has_lat": "max(has_lat)",
        "device_has_lon": "max(has_lon)",
        "device_users": "count(user_id)",
        "device_events": "sum(IF(user_id IS NULL, 0, n_events))",
        **(per_device or {}),
    }
    for name, condition in (tallies or {}).items():
        edge_aggregates[name] = f"sum(IF({condition}, 1, 0))"
        device_aggregates[f"device_{name}"] = f"sum(IF(user_id IS NULL, 0, {name}))"
    located = "coalesce(device_has_lat AND device_has_lon, false)"
    edges, skew = skew.recount(aggregate(events, EDGE_KEY, edge_aggregates))
    edges = with_group_totals(
        edges, ["device"], device_aggregates, skew.devices, "user_id"
    ).filter("user_id IS NOT NULL")
    user_aggregates = {"user_located": f"max({located})", **(per_user or {})}
    edges = with_group_totals(edges, ["user_id"], user_aggregates, skew.users, "device")
    return (
        with_columns(
            edges, {"located": located, "kept": f"{located} OR NOT user_located"}
        ),
        skew,
    )


def materialize_events(
    requests: DataFrame, columns: Iterable[str], skew: SkewProfile
) -> DataFrame:
    """Deduplicate and materialize events with the ``EDGE_COLUMNS`` and the requested ``EVENT_COLUMNS``.

    Events are partitioned by user, so later aggregations by user or device reduce map-side before the shuffle.
    Heavy users' events are distributed across partitions instead.
    """
    selected_columns = list(dict.fromkeys(["event_id", *EDGE_COLUMNS, *columns]))
    derived_exprs = {
        name: EVENT_COLUMNS[name]
        for name in selected_columns
        if _SOURCE_COLUMNS.get(name) in selected_columns
    }
    df = select_event_columns(
        requests, [name for name in selected_columns if name not in derived_exprs]
    )
    if skew.users:
        light_df, heavy_df = skew.users.split(df)
        events = light_df.repartition("user_id").distinct().union(heavy_df.distinct())
    else:
        events = df.repartition("user_id").distinct()
    return with_columns(materialize(events, "events"), derived_exprs)


@dataclass(frozen=True)
class Telemetry:
    """The materialized event and edge tables shared by the feature blocks, with their skew profiles.

    ``events`` holds the deduplicated events before imputation. ``edges`` holds the ``build_usage_edges`` rows with the
    ``wanted`` flag and a ``usual_<column>`` fill value per imputed column. ``tallied_edges`` adds the conditional counts.
    """

    events: DataFrame
    edges: DataFrame
    tallied_edges: DataFrame
    skew: SkewProfile
    edge_skew: SkewProfile
    heavy_edges: HeavyKeys
    # Users with too many events for one task. Unlike ``skew.users``, excludes null and out-of-scope users.
    heavy_users: HeavyKeys

    @classmethod
    def prepare(
        cls,
        requests: DataFrame,
        columns: Iterable[str],
        target_users: DataFrame | None = None,
        tallies: Mapping[str, str] | None = None,
        skew: SkewProfile | None = None,
    ) -> Telemetry:
        """Prepare only the requested ``EVENT_COLUMNS``. ``skew`` is computed from the requests if not provided.

        ``target_users`` is an optional table of distinct user ids. It sets the ``wanted`` flag without filtering rows,
        because other users' events on a target user's devices contribute to that user's features.
        """
        skew, tallies = skew or SkewProfile(requests), tallies or {}
        events = materialize_events(requests, columns, skew)
        sum_exprs, mean_exprs = _mean_imputation_exprs(
            [name for name in _MEAN_IMPUTED_COLUMNS if name in events.columns]
        )
        count_columns = [*tallies, *(f"device_{name}" for name in (*tallies, "events"))]
        edges, edge_skew = build_usage_edges(events, skew, *sum_exprs, tallies)
        edges = project(edges, [*_EDGE_ATTRIBUTES, *count_columns], mean_exprs)
        if target_users is None:
            edges = with_columns(edges, {"wanted": "true"})
        else:
            flags = project(target_users, ["user_id"], {"wanted": "true"})
            edges = skew_join(edges, flags, ["user_id"], edge_skew.users, "device")
        if mode_inputs := {
            name: f"IF({condition}, {name}, NULL)"
            for name, condition in _MODE_IMPUTE_CONDITIONS.items()
            if name in events.columns
        }:
            modes = group_modes(
                project(events, ["device"], mode_inputs), "device", list(mode_inputs)
            )
            edges = skew_join(edges, modes, ["device"], edge_skew.devices, "user_id")
        edges = materialize(edges, "edges")
        heavy_keys = [HeavyKeys(), HeavyKeys()]
        if skew.users:
            heavy_keys = HeavyKeys.find_each(
                with_columns(edges, _NULL_SAFE_JOIN_KEYS),
                [EDGE_KEY, ["user_id"]],
                weight="n_events",
            )
        return cls(
            events, edges.drop(*count_columns), edges, skew, edge_skew, *heavy_keys
        )

    @property
    def users(self) -> DataFrame:
        """The distinct users with at least one event."""
        return project(self.edges, ["user_id"]).distinct()

    def of_wanted(self, user_condition: str) -> Telemetry:
        """Filter to the ``wanted`` users matching a condition, for blocks that read only a user's own events."""
        edges = self.edges.filter(f"wanted AND {user_condition}")
        heavy_users = self.heavy_users and HeavyKeys.find(
            edges, ["user_id"], weight="n_events"
        )
        return replace(
            self,
            events=self.events.filter(user_condition),
            edges=edges,
            heavy_users=heavy_users,
        )

    def kept_with(self, user_tables: Iterable[DataFrame]) -> Telemetry:
        """Filter to ``kept`` edges and enrich them with per-user tables, so ``fill`` adds those columns in one join."""
        edges = self.edges.filter("kept")
        for table in user_tables:
            edges = skew_join(edges, table, ["user_id"], self.edge_skew.users, "device")
        return replace(self, edges=materialize(edges, "kept_edges"))

    def fill(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Join ``rows`` to the edges to impute missing values and add edge flags, dropping rows with a null user.

        ``rows`` can be events or any aggregate of them that retains the user and device columns.
        """
        edges = with_columns(self.edges.drop("n_events"), _NULL_SAFE_JOIN_KEYS)
        joined = skew_join(
            with_columns(rows, _NULL_SAFE_JOIN_KEYS),
            edges,
            EDGE_KEY,
            self.heavy_edges,
            salt_by,
            "inner",
        )
        fill_exprs = {
            **{
                column: f"coalesce({column}, usual_{column})"
                for column in _MODE_IMPUTE_CONDITIONS
            },
            # Readings without a device are unreliable, so they are imputed as if missing.
            **{
                column: f"coalesce(IF(device = '', NULL, {column}), usual_{column})"
                for column in _MEAN_IMPUTED_COLUMNS
            },
            "device": "nullif(device, '')",
        }
        columns = [
            column for column in joined.columns if not column.startswith("usual_")
        ]
        return project(
            joined, [], {column: fill_exprs.get(column, column) for column in columns}
        )

    def filled(self, columns: Sequence[str]) -> DataFrame:
        """Return all events that have a user, with the given columns imputed."""
        return self.fill(
            project(self.events, ["event_id", *EDGE_KEY, *columns]), "event_id"
        )

    def counted(self, columns: Sequence[str]) -> DataFrame:
        """Like ``filled``, but first group events by edge and ``columns``, with the count in ``n_events``."""
        return self.fill(
            aggregate(self.events, [*EDGE_KEY, *columns], {"n_events": "count(*)"}),
            ", ".join(columns),
        )

    def kept_edges(self, aggregates: Mapping[str, str]) -> DataFrame:
        """Aggregate events to one row per ``kept`` edge."""
        return self.fill(aggregate(self.events, EDGE_KEY, aggregates), "device").filter(
            "kept"
        )


def _mean_imputation_exprs(
    columns: Sequence[str],
) -> tuple[tuple[dict[str, str], ...], dict[str, str]]:
    """Return the sum and count expressions per edge, device and user, and the fill expressions derived from them.

    The user mean is event-weighted and computed after imputing with the device mean.
    """
    per_edge = {}
    per_device = {}
    per_user = {}
    fill_exprs = {}
    for column in columns:
        device_mean = f"try_divide(device_{column}_sum, device_{column}_n)"
        per_edge |= {
            f"{column}_sum": f"sum({column})",
            f"{column}_n": f"count({column})",
        }
        per_device |= {
            f"device_{column}_sum": f"sum({column}_sum)",
            f"device_{column}_n": f"sum({column}_n)",
        }
        per_user |= {
            f"user_{column}_sum": f"sum(coalesce({column}_sum, 0) + (n_events - {column}_n) * {device_mean})",
            f"user_{column}_n": f"sum(IF(device_{column}_n > 0, n_events, 0))",
        }
        fill_exprs[f"usual_{column}"] = (
            f"coalesce({device_mean}, try_divide(user_{column}_sum, user_{column}_n), 0)"
        )
    return (per_edge, per_device, per_user), fill_exprs
