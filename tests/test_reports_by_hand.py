"""Test audits and reports on a small synthetic dataset against hand-computed expected values."""

import math
from datetime import date

import pytest

from lendprint import schemas
from lendprint.layout import FEATURE_TABLE
from lendprint.operators.frames import conform_schema
from lendprint.queries import audits, classes, events, places, sharing, targets
from lendprint.reports import screening
from lendprint.reports.features import feature_profile
from tests.support import (
    at,
    collect_by_key,
    make_df,
    make_request,
    collect_rows,
    write_parquet,
)

REQUESTS = [
    make_request(
        "a1",
        2,
        "A",
        "06:00:00",
        url="/v1/qr",
        brand="vivo",
        build=10,
        latitude=1,
        longitude=1,
        os_version="9",
    ),
    make_request(
        "a2",
        2,
        "A",
        "06:00:30",
        url="/v1/qr",
        brand="VIVO",
        latitude=1.002,
        longitude=1.0,
        os_version="nan",
    ),
    make_request(
        "a3",
        3,
        "A",
        "13:00:00",
        url="/v1/wp",
        brand="",
        build=20,
        disk_available=1,
        disk_total=4,
    ),
    make_request(
        "a4", None, "A", "18:00:00", url="/v1/loans", build=40, battery=math.nan
    ),
    make_request(
        "b1",
        2,
        "B",
        "18:00:00",
        url="/v1/qr",
        brand="vivo",
        battery=50,
        archived_at=at("00:00:00", "2024-01-03"),
    ),
    make_request("n1", 2, "", "23:00:00", latitude=9.0, longitude=9.0),
    make_request("n2", 4, None, "12:00:00"),
    make_request(
        "c1", 2, "C", at("20:00:00", "2024-02-01"), latitude=5.0, longitude=5.0
    ),
]
TARGETS = [
    (2, at("13:00:00")),
    (2, at("00:00:00", "2024-01-02")),
    (2, at("00:00:00", "2024-01-03")),
    (3, at("13:00:01")),
    (3, None),
    (4, None),
    (5, at("09:00:00")),
    (1, at("09:00:00")),
    (None, None),
]


def _write_data_dir(path, requests):
    lines = [
        '{"speed": "", "Speed": 3}',
        '{"speed": null, "Speed": 1}',
        '{"speed": 2}',
        '{"speed": 2}',
        '{"speed": ',
    ]
    addresses = [
        b'{"city": null, "city": 1, "x": {"town": 1}}',
        b'{"City": 1, "city": ""}',
        b"{}",
        b"{}",
        b"[]",
        None,
    ]
    write_parquet(path / "app_requests.parquet", requests, schemas.REQUEST)
    write_parquet(path / "target_list.parquet", TARGETS, schemas.TARGET)
    write_parquet(
        path / "earlier_features.parquet", [(2,), (2,), (9,)], {"user_id": "bigint"}
    )
    write_parquet(
        path / "request_docs.parquet",
        [(n, "f", doc) for n, doc in enumerate(lines)],
        schemas.DOCUMENT_LINE,
    )
    write_parquet(
        path / "address_cache.parquet",
        [(n, None, a) for n, a in enumerate(addresses)],
        schemas.ADDRESS,
    )
    return str(path)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = _write_data_dir(
        tmp_path_factory.mktemp("by_hand"), REQUESTS + REQUESTS[:1]
    )

    def run_query(query, input_dir=data_dir):
        return sorted(
            (tuple(row.values()) for row in collect_rows(query(spark, input_dir))),
            key=str,
        )

    return run_query


def test_point_in_time_features_exclude_future_and_late_archived_events(run, tmp_path):
    expected = [
        (2, at("13:00:00"), 2, 2, 1, None, 1),
        (2, at("00:00:00", "2024-01-02"), 3, 3, 1, None, 2),
        (2, at("00:00:00", "2024-01-03"), 4, 3, 2, None, 2),
        (3, at("13:00:01"), 1, 0, 1, 25.0, 2),
        (5, at("09:00:00"), 0, 0, 0, None, 0),
    ]
    assert run(targets.features_at_decision_time) == expected
    after_cutoff = at("00:00:00.000001", "2024-01-03")
    excluded = [
        make_request(f"late-{user}", user, "A", "01:00:00", archived_at=after_cutoff)
        for user in (2, 5, 6)
    ]
    excluded.append(
        make_request("future", 7, "A", after_cutoff, archived_at=at("01:00:00"))
    )
    assert (
        run(
            targets.features_at_decision_time,
            _write_data_dir(tmp_path, REQUESTS + excluded),
        )
        == expected
    )


def test_target_status_and_pending_targets(run):
    assert run(targets.target_status) == [
        (1, 1, 0, 0, "excluded"),
        (2, 3, 5, 3, "ok"),
        (3, 2, 1, 1, "ok"),
        (4, 1, 1, 0, "no_devices"),
        (5, 1, 0, 0, "no_events"),
    ]
    assert run(targets.pending_targets) == [
        (3, 2, at("13:00:01")),
        (4, 1, None),
        (5, 1, at("09:00:00")),
    ]


def test_daily_telemetry_lookups(run):
    later_days = [(date(2024, 1, day), 1, 3, 7, 5, []) for day in (2, 3)]
    assert run(targets.telemetry_lookup_store) == [
        (date(2024, 1, 1), 3, 3, 7, 6, [5]),
        *later_days,
    ]


def test_telemetry_completeness(run):
    rows = {
        (month.month, name): tuple(counts)
        for month, name, *counts in run(audits.telemetry_completeness)
    }
    expected = {
        (1, "device"): (7, 1, 1, 0, 5),
        (1, "battery"): (7, 5, 0, 1, 1),
        (1, "os_version"): (7, 5, 0, 1, 1),
        (2, "latitude"): (1, 0, 0, 0, 1),
    }
    assert len(rows) == 40 and expected.items() <= rows.items()


def test_row_loss(run):
    assert run(audits.row_loss_audit) == [
        (2, True, 6, 5, 4, 3, 3),
        (3, True, 1, 1, 1, 1, 1),
        (4, False, 1, 1, 0, 1, 0),
    ]


def test_page_vocabulary(run):
    expected = [
        ("home", 4, 3, 2, 0.5, True),
        ("loans", 1, 0, 1, 0.125, False),
        ("qr", 3, 1, 2, 0.375, True),
    ]
    assert run(audits.page_vocabulary_report) == expected


def test_most_frequent_values(run):
    assert run(audits.user_most_frequent_values) == [
        (2, "brand", "vivo", 2, 3, 2),
        (2, "device", "A", 2, 4, 3),
        (2, "os_version", "9", 1, 1, 1),
        (3, "device", "A", 1, 1, 1),
    ]


def test_device_profiles(run):
    assert run(sharing.device_profile_table) == [
        ("A", 3, 2, 0, 1, 0, 2, ["Other", "vivo"], 20.0),
        ("B", 1, 1, 0, 0, 1, 0, ["vivo"], None),
        ("C", 1, 1, 0, 0, 1, 0, ["Other"], None),
    ]


def test_address_keys(run):
    assert run(places.address_key_census) == [
        ("City", 1, 0.25, False),
        ("city", 2, 0.5, True),
        ("x", 1, 0.25, False),
    ]


def test_imputes_os_version_with_mode_of_last_five_ordered_by_user_and_time(
    run, tmp_path
):
    versions = [(2, "8")] * 4 + [
        (3, "13.10"),
        (3, "Android 12"),
        (3, "13.1.7"),
        (3, "12"),
    ]
    known = [
        make_request(f"v{n}", user, "A", f"{20 - n}:00:00", os_version=text)
        for n, (user, text) in enumerate(versions)
    ]
    missing = [
        make_request("gap", 2, "A", os_version="Preview"),
        make_request("none", 2, "B"),
        make_request("userless", None, "A"),
    ]
    rows = run(events.fill_os_recent_mode, _write_data_dir(tmp_path, known + missing))
    assert len(rows) == 10
    assert rows[:3] == [
        ("gap", "A", 12.0, True),
        ("none", "B", None, False),
        ("v0", "A", 8.0, False),
    ]


def test_class_centers_and_ranges(run):
    centers = [
        (2, 0, 2, 2, 1.001, 1, 0.001),
        (2, 1, 1, 1, 5, 5, 0),
        (2, 2, 1, 0, 9, 9, 0),
        (3, 0, 1, 1, 1, 1, 0),
    ]
    assert run(classes.location_class_centers) == centers
    assert run(classes.timing_class_ranges)[:2] == [
        (2, 0, 2, 21600, 21615, 21630),
        (2, 1, 1, 72000, 72000, 72000),
    ]


@pytest.fixture(scope="module")
def features(spark):
    values = [(10, 0.0), (11, 2.0), (12, 2.0000001), (13, None), (14, 5.0)]
    return conform_schema(
        make_df(spark, values, {"user_id": "bigint", "disk_pct": "double"}),
        FEATURE_TABLE,
        default="0",
    )


def test_feature_profile(features):
    profile = {
        name: tuple(row.values())[1:]
        for name, row in collect_by_key(feature_profile(features), "feature").items()
    }
    assert len(profile) == 152 and profile["associated_users"] == (
        5,
        0,
        5,
        0,
        0,
        0,
        True,
    )
    assert profile["disk_pct"] == (5, 1, 1, 0, pytest.approx(2.25), 5, False)


def test_univariate_auc_report(spark, features):
    labels_df = make_df(
        spark,
        [(10, 0), (11, 0), (12, 1), (13, 1), (14, None)],
        {"user_id": "bigint", "label": "int"},
    )
    rows = collect_by_key(
        screening.univariate_auc_report(features, labels_df), "feature"
    )
    assert tuple(rows["disk_pct"].values())[1:] == (4, 1, 2, 2.0000001, 1, 0.75, [])
    assert tuple(rows["entries_location_class_0"].values())[1:] == (
        4,
        *[None] * 5,
        [2, 2, 0, 0, 0.5],
    )
    unlabelled = collect_rows(
        screening.univariate_auc_report(features, labels_df.filter("false"))
    )
    assert [tuple(row.values())[1:] for row in unlabelled].count(
        (0, 0, 0, None, None, None, [])
    ) == 152 - 24


def test_drift_report(spark, features):
    months = [(10, "01"), (11, "03"), (11, "05"), (12, "04"), (13, "04")]
    targets_df = make_df(
        spark,
        [(user, at("12:00:00", f"2024-{month}-09")) for user, month in months],
        schemas.TARGET,
    )
    rows = collect_by_key(
        screening.drift_report(features, targets_df, date(2024, 4, 1)), "feature"
    )
    expected_psi = pytest.approx(2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001))
    assert tuple(rows["disk_pct"].values())[1:] == (
        date(2024, 4, 1),
        2,
        2,
        expected_psi,
        None,
    )
    assert tuple(rows["entries_location_class_0"].values())[4:] == (None, 0)
    without_baseline = collect_rows(
        screening.drift_report(features, targets_df, date(2023, 1, 1))
    )
    assert {
        (row["n_baseline"], row["psi"], row["location_psi"]) for row in without_baseline
    } == {(0, None, None)}
