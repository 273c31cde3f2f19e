"""Select the telemetry that a user's features depend on: their own requests and all requests on their devices.

This neighborhood is not transitive: a co-user's other devices are excluded. It is computed on the narrow user-device
edge table, so the wide archive rows are read once and filtered before any shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendprint.features.telemetry import SkewProfile
from lendprint.functions.sql import is_one_of
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.key_filter import MAX_KEYS_PER_WORD, KeyFilter
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.scratch import materialize
from lendprint.session import MAX_BROADCAST_ROWS, MAX_LISTED_KEYS
from lendprint.sources.requests import EVENT_COLUMNS

_IS_OWN = "reason = 'own'"
_EDGE_KEY = {"edge": "concat(coalesce(string(user_id), ''), ':', coalesce(device, ''))"}


class Neighborhoods:
    """An archive's materialized user-device ``edges``, including null keys, with ``n_rows`` and optional aggregates."""

    def __init__(self, requests: DataFrame, edge_aggs: Mapping[str, str] | None = None):
        group_keys = ["user_id", f"{EVENT_COLUMNS['device']} AS device"]
        self._requests = requests
        self.edges = materialize(
            aggregate(
                requests, group_keys, {"n_rows": "count(*)", **(edge_aggs or {})}
            ),
            "archive_edges",
        )
        self._skew = SkewProfile(self.edges)

    def with_a_device(self, users: DataFrame) -> DataFrame:
        """Filter distinct ``users`` to those with a device, which features require, and materialize the result."""
        users_with_device = project(
            self.edges.filter("device IS NOT NULL"), ["user_id"]
        ).distinct()
        return materialize(users.join(users_with_device, "user_id"), "users")

    def users_near(self, condition: str) -> DataFrame:
        """Return the users whose neighborhood contains an edge matching ``condition``."""
        devices = project(
            self.edges.filter(condition), ["device"], {"on_device": "true"}
        ).distinct()
        flagged = skew_join(
            self.edges, devices, ["device"], self._skew.devices, "user_id"
        )
        return project(
            flagged.filter(f"on_device OR {condition}"), ["user_id"]
        ).distinct()

    def extract(self, users: DataFrame) -> DataFrame:
        """Return the requests of distinct ``users`` (``reason`` 'own') and all others on their devices ('device')."""
        return project(
            self._join(self._choose(users)), [*self._requests.columns, "reason"]
        )

    def needed_for(self, users: DataFrame) -> tuple[DataFrame, SkewProfile]:
        """Return requests covering the neighborhoods of distinct ``users``, and their skew profile.

        The strategy depends on the number of edges. From smallest to largest: a predicate that Spark pushes down to
        the archive, a broadcast semi-join, then two broadcast bitmap filters, which allow false positives. Beyond that,
        filtering requires a shuffle join, and is skipped if the users need more than half of all requests.
        """
        spark = self._requests.sparkSession
        edges = self._choose(users)
        n_own, n_edges, n_rows = edges.selectExpr(
            f"count_if({_IS_OWN})", "count(*)", "nvl(sum(n_rows), 0)"
        ).first()
        if n_own <= MAX_LISTED_KEYS.of(spark):
            own_edges = edges.filter(_IS_OWN).collect()
            null_device_users = [
                edge.user_id for edge in own_edges if edge.device is None
            ]
            filtered = self._requests.filter(
                _neighborhood_predicate(
                    {edge.device for edge in own_edges} - {None}, null_device_users
                )
            )
        elif n_edges <= MAX_BROADCAST_ROWS.of(spark):
            edge_keys = broadcast(project(edges, [], _EDGE_KEY))
            filtered = with_columns(self._requests, _EDGE_KEY).join(
                edge_keys, "edge", "left_semi"
            )
        elif n_own <= MAX_KEYS_PER_WORD * (
            n_words := MAX_BROADCAST_ROWS.of(spark) // 2
        ):
            return self._sift(edges.filter(_IS_OWN), n_words)
        elif 2 * n_rows <= (archive_skew := SkewProfile(self.edges, "n_rows")).n_rows:
            filtered = self._join(edges)
        else:
            return self._requests, archive_skew
        return project(filtered, self._requests.columns), SkewProfile(
            edges, "n_rows", n_rows
        )

    def _choose(self, users: DataFrame) -> DataFrame:
        target_users = project(users, ["user_id"], {"is_own": "true"})
        flagged = skew_join(
            self.edges, target_users, ["user_id"], self._skew.users, "device"
        )
        devices = project(
            flagged.filter("is_own"), ["device"], {"on_device": "true"}
        ).distinct()
        flagged = skew_join(
            flagged, devices, ["device"], self._skew.devices, "user_id"
        ).filter("is_own OR on_device")
        reason_expr = {"reason": "IF(is_own, 'own', 'device')"}
        return materialize(
            project(flagged, ["user_id", "device", "n_rows"], reason_expr),
            "chosen_edges",
        )

    def _sift(
        self, own_edges: DataFrame, n_words: int
    ) -> tuple[DataFrame, SkewProfile]:
        device_filter = KeyFilter.of(own_edges, "device", n_words)
        user_filter = KeyFilter.of(
            own_edges.filter("device IS NULL"), "user_id", n_words
        )

        def apply_key_filters(df: DataFrame) -> DataFrame:
            flagged = user_filter.mark(device_filter.mark(df, "on_device"), "is_own")
            return project(
                flagged.filter(
                    f"on_device OR is_own AND {EVENT_COLUMNS['device']} IS NULL"
                ),
                df.columns,
            )

        # A false positive may be a heavy edge, so profile skew on every edge that passes the filters.
        return apply_key_filters(self._requests), SkewProfile(
            apply_key_filters(self.edges), "n_rows"
        )

    def _join(self, edges: DataFrame) -> DataFrame:
        edge_keys = project(edges, ["n_rows", "reason"], _EDGE_KEY)
        heavy_keys = HeavyKeys.find(edge_keys, ["edge"], weight="n_rows")
        salt_by = f"event_id, {SALT_BY_PARTITION_ID}"
        return skew_join(
            with_columns(self._requests, _EDGE_KEY),
            edge_keys,
            ["edge"],
            heavy_keys,
            salt_by,
            "inner",
        )


def get_applicant_requests(requests: DataFrame, user_id: int) -> DataFrame | None:
    """Return the requests in one user's neighborhood, or None if the user has no device.

    Both the user id and their device list become predicates that Spark pushes down to the archive.
    """
    user_predicate = f"user_id = {int(user_id)}L"
    max_listed_keys = MAX_LISTED_KEYS.of(requests.sparkSession)
    user_devices = project(
        requests.filter(f"{user_predicate} AND device != ''"), ["device"]
    ).distinct()
    devices = [
        device for (device,) in user_devices.orderBy("device").take(max_listed_keys + 1)
    ]
    if len(devices) > max_listed_keys:
        return Neighborhoods(requests).needed_for(
            project(requests.filter(user_predicate), ["user_id"]).distinct()
        )[0]
    return (
        requests.filter(_neighborhood_predicate(devices, [user_id]))
        if devices
        else None
    )


def _neighborhood_predicate(devices: Collection[str], user_ids: Collection[int]) -> str:
    device_predicate = is_one_of("device", sorted(devices)) if devices else "false"
    user_predicate = (
        f"user_id IN ({', '.join(f'{int(user_id)}L' for user_id in user_ids)})"
        if user_ids
        else "false"
    )
    return f"{device_predicate} OR {user_predicate}"
