"""Test co-user aggregates and graph traversals against brute-force results on high-fanout devices and long chains."""

import random
import statistics
from collections import defaultdict

import pytest

from lendprint.operators.co_users import co_user_totals, peer_median
from lendprint.operators.graph import hops_from_sources, label_rings
from lendprint.operators.skew import HeavyKeys
from lendprint.session import MAX_DEVICE_FANOUT, MAX_GROUP_ROWS
from tests.support import assert_same_rows, make_df, collect_rows, settings

NO_SKEW = HeavyKeys(), HeavyKeys()
EDGE_SCHEMA = {"user_id": "bigint", "device": "string"}

_rng = random.Random(4)
USERS_BY_DEVICE = {
    f"device-{index}": set(_rng.sample(range(120), size))
    for index, size in enumerate([80, 45, 12, 6, 6, 5, *[3] * 15, *[2] * 25, *[1] * 20])
}
DEVICES_BY_USER = {
    user: [device for device, users in USERS_BY_DEVICE.items() if user in users]
    for user in set().union(*USERS_BY_DEVICE.values())
}


@pytest.mark.parametrize("fanout", [100, 3], ids=["directly", "through_crowds"])
def test_totals_count_each_co_user_once(spark, fanout):
    rows = [
        (user, device, len(users))
        for device, users in USERS_BY_DEVICE.items()
        for user in users
    ]
    edges_df = make_df(spark, rows, {**EDGE_SCHEMA, "device_users": "bigint"})
    with settings(spark, {MAX_DEVICE_FANOUT: fanout}):
        totals_df = co_user_totals(
            edges_df, "user_id < 100", {"n": "1L", "ids": "user_id"}, *NO_SKEW
        )
    co_users = {
        user: set().union(*map(USERS_BY_DEVICE.get, devices)) - {user}
        for user, devices in DEVICES_BY_USER.items()
    }
    filtered_co_users = {
        user: peers for user, peers in co_users.items() if peers and user < 100
    }
    expected = [
        {"user_id": user, "n": len(peers), "ids": sum(peers)}
        for user, peers in filtered_co_users.items()
    ]
    assert_same_rows(collect_rows(totals_df), expected)


@pytest.mark.parametrize("fanout", [100, 3], ids=["directly", "through_crowds"])
def test_peer_median_pools_readings_per_peer_and_weights_peers_equally(spark, fanout):
    rng = random.Random(5)
    readings = [
        (device, period, peer, float(value), rng.randint(1, 3))
        for device, users in USERS_BY_DEVICE.items()
        for peer in users
        for period in "ab"
        for value in set(
            rng.choices(
                range(100 if period == "a" else 4), k=rng.choice([0, 0, 1, 1, 2, 2, 40])
            )
        )
    ]
    lookups = [
        (user, device, period, len(users))
        for device, users in USERS_BY_DEVICE.items()
        for user in users
        for period in "ab"
    ]
    reading_schema = {
        "device": "string",
        "period": "string",
        "peer": "bigint",
        "value": "double",
        "n": "bigint",
    }
    with settings(spark, {MAX_DEVICE_FANOUT: fanout}):
        medians_df = peer_median(
            make_df(
                spark,
                lookups,
                {**EDGE_SCHEMA, "period": "string", "device_users": "bigint"},
            ),
            make_df(spark, readings, reading_schema),
            ["period"],
            HeavyKeys(),
        )

    grouped_readings = defaultdict(lambda: defaultdict(list))
    for device, period, peer, value, n in readings:
        for user in USERS_BY_DEVICE[device]:
            grouped_readings[user, period][peer] += [value] * n
    expected = [
        {
            "user_id": user,
            "period": period,
            "value": statistics.median(map(statistics.median, peer_readings.values())),
        }
        for (user, period), peer_readings in grouped_readings.items()
    ]
    assert_same_rows(collect_rows(medians_df), expected)


def _make_chain_edges(users):
    return [
        (user, f"link-{src}")
        for src, dst in zip(users, users[1:])
        for user in (src, dst)
    ]


def test_label_rings_finds_connected_components_in_long_chains(spark):
    rings = [range(0, 600), random.Random(6).sample(range(-300, 0), 300), [1000, 1001]]
    rows = [
        *(edge for ring in rings for edge in _make_chain_edges(ring)),
        (2000, "alone"),
        (2000, "also alone"),
    ]
    # Use small batch and group sizes so that no single task processes an entire chain.
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30, MAX_GROUP_ROWS: 30}
    ):
        labelled = collect_rows(
            label_rings(make_df(spark, rows, EDGE_SCHEMA), *NO_SKEW)
        )
    members = defaultdict(set)
    for row in labelled:
        members[row["ring"]].add(row["user_id"])
    assert len(labelled) == len(rows)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [*rings, [2000]])
    )


@pytest.mark.parametrize(
    "max_rows", [10_000, 400], ids=["within_a_task", "across_tasks"]
)
def test_hops_from_sources_has_no_depth_limit_and_breaks_ties_by_smallest_source(
    spark, max_rows
):
    hub_edges = [(user, "emulator") for user in [0, *range(1000, 1300)]]
    edges = [
        *hub_edges,
        *_make_chain_edges(range(150)),
        *_make_chain_edges([502, 501, 500]),
        *_make_chain_edges([700, 701]),
    ]
    rows = [
        (user, device, user if user in (1005, 1003, 500, 502) else None)
        for user, device in edges
    ]
    with settings(spark, {MAX_GROUP_ROWS: max_rows}):
        hops_df = hops_from_sources(
            make_df(spark, rows, {**EDGE_SCHEMA, "source": "bigint"}), *NO_SKEW
        )
    expected = {user: (user + 1, 1003) for user in range(150)} | dict.fromkeys(
        range(1000, 1300), (1, 1003)
    )
    expected |= {
        1003: (0, 1003),
        1005: (0, 1005),
        500: (0, 500),
        501: (1, 500),
        502: (0, 502),
    }
    assert_same_rows(
        collect_rows(hops_df.select("user_id", "hops", "source")),
        [
            {"user_id": user, "hops": hops, "source": source}
            for user, (hops, source) in expected.items()
        ],
    )
