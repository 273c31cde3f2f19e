"""Aggregations over the peers who share a user's devices, without a self-join on high-fanout devices.

A device with few users is joined directly, since its fanout is bounded. A user's high-fanout devices form a *device
group* (the ``crowd`` column), which is aggregated once for all users with the same set. Peers on the user's remaining
devices are then applied to that result as a correction, which keeps it exact.

A *request* is a row that names a user to compute a result for (the *requester*) and a device to include.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.operators.medians import weighted_median
from lendprint.operators.ordered import group_sum, row_number, running_sum, scan_groups
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize
from lendprint.session import MAX_DEVICE_FANOUT

# Ranks are generated in chunks of this size, so that a very wide window never becomes one huge array.
_RANKS_PER_ARRAY = 10_000


@dataclass(frozen=True)
class _HeavyDeviceGroups:
    """Requests labelled with their device group.

    ``crowd`` is a 128-bit hash of the requester's set of high-fanout devices ('' for none), and ``in_crowd`` flags
    the devices in that set.
    """

    asks: DataFrame
    key: list[str]
    popular: HeavyKeys

    @classmethod
    def find(
        cls, requests: DataFrame, by: Sequence[str], heavy_users: HeavyKeys
    ) -> _HeavyDeviceGroups | None:
        """Build the device groups, or return None if no device exceeds the fanout limit.

        A device whose fanout is below the square root of the requester's largest is treated as a correction. Otherwise
        every busy handset that overlaps an emulator id would create another group as large as the emulator's.
        """
        is_high_fanout = f"device_users > {MAX_DEVICE_FANOUT.of(requests.sparkSession)}"
        if requests.filter(is_high_fanout).isEmpty():
            return None
        requester_key = ["user_id", *by]
        in_group = f"{is_high_fanout} AND device_users >= sqrt(widest)"
        hash_exprs = {
            f"half_{seed}": f"bit_xor(IF({in_group}, xxhash64({seed}, device), NULL))"
            for seed in (0, 1)
        }
        with_max_fanout = with_group_totals(
            requests,
            requester_key,
            {"widest": "max(device_users)"},
            heavy_users,
            "device",
        )
        hashed = with_group_totals(
            with_max_fanout, requester_key, hash_exprs, heavy_users, "device"
        )
        labels = {
            "in_crowd": in_group,
            "crowd": "concat_ws('-', hex(half_0), hex(half_1))",
        }
        labelled = materialize(project(hashed, requests.columns, labels), "asks")
        return cls(labelled, ["crowd", *by], HeavyKeys.find(labelled, ["crowd", *by]))

    @property
    def devices(self) -> DataFrame:
        return project(self.asks.filter("in_crowd"), ["device", *self.key]).distinct()

    @property
    def askers(self) -> DataFrame:
        return project(self.asks.filter("in_crowd"), ["user_id", *self.key]).distinct()

    @property
    def corrections(self) -> DataFrame:
        return self.asks.filter("NOT in_crowd")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        extra_keys: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join requester rows to a device group lookup. Only a group with very many requesters can cause skew."""
        join_keys = [*self.key, *extra_keys]
        heavy_keys = (
            HeavyKeys.find(df, join_keys)
            if self.popular and extra_keys
            else self.popular
        )
        return skew_join(df, lookup, join_keys, heavy_keys, "user_id", how)


def co_user_totals(
    edges: DataFrame,
    user_filter: str,
    weights: Mapping[str, str],
    heavy_users: HeavyKeys,
    heavy_devices: HeavyKeys,
) -> DataFrame:
    """Sum each weight over a user's distinct co-users. Users without co-users are omitted.

    ``edges`` has one row per ``user_id`` and ``device``, with ``device_users``. The predicate ``user_filter`` selects
    the users to compute totals for. It and the weights must be constant across a user's edges.
    """
    shared_edges = edges.filter("device_users > 1")
    requests = project(
        shared_edges.filter(user_filter), ["user_id", "device", "device_users"]
    )
    members = project(shared_edges, ["device"], {"peer": "user_id", **weights})
    sums = {name: f"sum({name})" for name in weights}
    negated_weights = {name: f"-({weight})" for name, weight in weights.items()}
    self_offsets = project(
        shared_edges.filter(user_filter), ["user_id"], negated_weights
    ).distinct()

    groups = _HeavyDeviceGroups.find(requests, [], heavy_users)
    if groups is None:
        parts = [
            project(
                requests.join(members, "device"), ["user_id", "peer", *weights]
            ).distinct()
        ]
    else:
        joined = skew_join(
            members, groups.devices, ["device"], heavy_devices, "peer", "inner"
        )
        group_members = materialize(joined.drop("device").distinct(), "crowd_members")
        joined = skew_join(
            members, groups.corrections, ["device"], heavy_devices, "peer", "inner"
        )
        correction_peers = project(
            joined, ["user_id", "crowd", "peer", *weights]
        ).distinct()
        parts = [
            groups.join(groups.askers, aggregate(group_members, groups.key, sums)),
            groups.join(correction_peers, group_members, ["peer"], "left_anti"),
        ]
    return aggregate(union_all([*parts, self_offsets]), ["user_id"], sums)


def peer_median(
    requests: DataFrame,
    readings: DataFrame,
    by: Sequence[str],
    heavy_requesters: HeavyKeys,
    detect_skew: bool = True,
) -> DataFrame:
    """Return the median of the peers' median ``value`` per user and ``by``, pooling each over the requested devices.

    ``requests`` holds ``(user_id, *by, device, device_users)``, and ``readings`` holds ``(device, *by, peer, value, n)``
    where ``n`` counts the peer's readings of that value. Pre-aggregation by value usually leaves few rows even for a
    busy peer or device, so their skew is measured here, once. Disable ``detect_skew`` if none can be heavy.
    """
    requester_key = ["user_id", *by]
    groups = _HeavyDeviceGroups.find(requests, by, heavy_requesters)
    heavy_peers = heavy_devices = HeavyKeys()
    if groups or detect_skew:
        readings = materialize(readings, "readings")
    if detect_skew:
        heavy_peers, heavy_devices = HeavyKeys.find_each(
            readings, [["peer", *by], ["device", *by]]
        )

    def join_readings(devices: DataFrame) -> DataFrame:
        return skew_join(
            readings, devices, ["device", *by], heavy_devices, "peer, value", "inner"
        )

    def compute_peer_medians(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return weighted_median(df, [*key, "peer"], "value", "n", heavy_peers)

    if groups is None:
        return weighted_median(
            compute_peer_medians(join_readings(requests), requester_key),
            requester_key,
            "value",
            "1",
            heavy_requesters,
        )

    group_readings = materialize(join_readings(groups.devices), "crowd_readings")
    corrections = materialize(join_readings(groups.corrections), "met")
    max_rank_shift = {"reach": "shiftleft(1L, int(ceil(log2(sum(n)))))"}
    correction_peers = materialize(
        aggregate(corrections, ["user_id", *groups.key, "peer"], max_rank_shift),
        "met_peers",
    )
    # Each correction peer adds three rows for a requester: one new median and two more ranks of the group's medians.
    heavy_keys = HeavyKeys.find(correction_peers, requester_key, weight="3")
    new_medians = compute_peer_medians(
        union_all(
            [
                corrections,
                _median_candidate_readings(
                    groups, group_readings, correction_peers, heavy_peers
                ),
            ]
        ),
        requester_key,
    )
    base_medians = materialize(
        compute_peer_medians(group_readings, groups.key), "crowd_votes"
    )
    retained_medians = _adjusted_peer_medians(
        groups, base_medians, correction_peers, heavy_keys
    )
    all_medians = union_all([with_columns(new_medians, {"n": "1L"}), retained_medians])
    return weighted_median(
        materialize(all_medians, "votes") if heavy_keys else all_medians,
        requester_key,
        "value",
        "n",
        heavy_keys,
    )


def _median_candidate_readings(
    groups: _HeavyDeviceGroups,
    readings: DataFrame,
    correction_peers: DataFrame,
    heavy_peers: HeavyKeys,
) -> DataFrame:
    """For each requester and correction peer, return the peer's device group readings that can be the pooled median.

    Readings from outside the group shift the median by at most ``reach`` ranks, a power of two that many requesters
    share. Weights beyond that range are added to the boundary readings, so a busy peer's history is not replicated
    for every requester.
    """
    peer_key = [*groups.key, "peer"]
    window_aggs = {"through": running_sum("n"), "total": group_sum("n")}
    ranked = scan_groups(readings, peer_key, ["value"], heavy_peers, window_aggs)
    rank_shifts = project(correction_peers, [*peer_key, "reach"]).distinct()
    joined = skew_join(ranked, rank_shifts, peer_key, heavy_peers, "value", "inner")
    low = "(total + 1) DIV 2 - reach"
    high = "total DIV 2 + 1 + reach"
    weight = f"IF(through >= {high}, total, through) - IF(through - n < {low}, 0, through - n)"
    candidates = joined.filter(f"through >= {low} AND through - n < {high}")
    return groups.join(
        correction_peers,
        project(candidates, [*peer_key, "reach", "value"], {"n": weight}),
        ["peer", "reach"],
    )


def _adjusted_peer_medians(
    groups: _HeavyDeviceGroups,
    base_medians: DataFrame,
    correction_peers: DataFrame,
    heavy_keys: HeavyKeys,
) -> DataFrame:
    """Return the weighted peer medians of each requester's device group, excluding their correction peers.

    Each excluded peer shifts the overall median by at most one rank. So only that many ranks around the middle are
    generated, and the two boundary ranks carry the weight of all the ranks beyond them.
    """
    requester_key = ["user_id", *groups.key]
    heavy_groups = HeavyKeys.find(base_medians, groups.key)
    ranked = scan_groups(
        base_medians,
        groups.key,
        ["value", "peer"],
        heavy_groups,
        {"place": row_number()},
    )
    ranked = materialize(ranked, "ranked_votes")
    peer_counts = groups.join(
        groups.askers, aggregate(ranked, groups.key, {"voters": "count(*)"})
    )
    bounds = {
        "low": "greatest((voters + 1) DIV 2 - coalesce(n_met, 0), 1)",
        "high": "least(voters DIV 2 + 1 + coalesce(n_met, 0), voters)",
    }
    windows = peer_counts.join(
        aggregate(correction_peers, requester_key, {"n_met": "count(*)"}),
        requester_key,
        "left",
    )
    windows = materialize(with_columns(windows, bounds), "windows")

    chunks = with_columns(
        windows, {"start": f"explode(sequence(low, high, {_RANKS_PER_ARRAY}))"}
    )
    ranks = with_columns(
        chunks,
        {
            "place": f"explode(sequence(start, least(start + {_RANKS_PER_ARRAY - 1}, high)))"
        },
    )
    weighted_ranks = with_columns(
        ranks,
        {"n": "1 + IF(place = low, low - 1, 0) + IF(place = high, voters - high, 0)"},
    )
    excluded_ranks = groups.join(correction_peers, ranked.drop("value"), ["peer"])
    retractions = with_columns(
        skew_join(excluded_ranks, windows, requester_key, heavy_keys, "peer", "inner"),
        {"place": "least(greatest(place, low), high)", "n": "-1L"},
    )
    return groups.join(
        aggregate(
            union_all([weighted_ranks, retractions]),
            [*requester_key, "place"],
            {"n": "sum(n)"},
        ),
        ranked,
        ["place"],
    )
