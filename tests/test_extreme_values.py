"""Test 64-bit count overflow and out-of-range coordinates on synthetic telemetry."""

import pytest

from lendprint import schemas
from lendprint.features import rollups
from lendprint.features.telemetry import SkewProfile, build_usage_edges
from lendprint.layout import FEATURE_TABLE, pack_features
from lendprint.operators.frames import conform_schema
from lendprint.queries import events, events_sql
from lendprint.sources.csv_tables import read_features, write_features
from lendprint.sources.requests import distinct_events
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_request,
    make_requests_df,
    run_sql,
    write_parquet,
)

LARGE_COUNT = 3_100_000_001


def test_sums_for_device_with_billions_of_events_stay_exact_in_csv(spark, tmp_path):
    requests = make_requests_df(
        spark,
        [make_request("a", 2, "A", "08:00:00"), make_request("b", 3, "B", "08:00:00")],
    )
    events = distinct_events(
        requests, ["user_id", "device", "has_lat", "has_lon", "day_period"]
    )
    edges, _ = build_usage_edges(
        events,
        SkewProfile(requests),
        tallies=rollups.build_count_conditions(rollups.DAY_PERIODS),
    )
    count_columns = ["n_events", "device_day_period_Morning"]
    edges = edges.withColumns(
        {
            name: edges[name] * LARGE_COUNT ** (edges["user_id"] == 2).cast("int")
            for name in count_columns
        }
    )
    features_df = conform_schema(
        rollups.compute_edge_features(edges, [rollups.DAY_PERIODS]),
        FEATURE_TABLE,
        default="0",
    )

    write_features(features_df, str(tmp_path))
    stored_df = read_features(spark, str(tmp_path))
    morning_counts = {
        user_id: row["Associated_Device_Morning_Count"]
        for user_id, row in collect_by_key(stored_df, "user_id").items()
    }
    assert morning_counts == {2: LARGE_COUNT**2, 3: 1} and LARGE_COUNT**2 > 2**63
    assert collect_by_key(pack_features(stored_df.filter("user_id = 3")), "user_id")[3][
        "device_activity_features"
    ] == [1, 0, 0, 0]
    with pytest.raises(
        Exception, match="Associated_Device_Morning_Count of user 2 does not fit"
    ):
        pack_features(stored_df).collect()


def test_coordinate_overflowing_e3_is_imputed_as_missing(spark, tmp_path):
    latitudes = {"a": 1e300, "b": 1e300, "c": -1e16, "d": 25.00149, "e": 2.0**50}
    rows = [
        make_request(event_id, 2, "A", latitude=latitude)
        for event_id, latitude in latitudes.items()
    ]
    write_parquet(tmp_path / "app_requests.parquet", rows, schemas.REQUEST)
    write_parquet(tmp_path / "target_list.parquet", [], schemas.TARGET)
    filled = collect_by_key(events.fill_coordinates(spark, str(tmp_path)), "event_id")
    expected = [*[(25002, True)] * 3, (25002, False), (1000 * 2**50, False)]
    assert [
        (filled[event_id]["lat_e3"], filled[event_id]["was_filled"])
        for event_id in latitudes
    ] == expected
    assert_same_rows(
        list(filled.values()), run_sql(tmp_path, events_sql.FILL_COORDINATES)
    )
