"""Tests for address cache upserts and backfills. All addresses and geocoder responses are synthetic."""

import json
import math
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from lendprint import schemas
from lendprint.features.geocoding import build_geocode_backlog
from lendprint.plans import address_cache
from lendprint.plans.address_cache import (
    open_answer_table,
    backfill_addresses,
    find_address,
    upsert_address_cache,
)
from lendprint.queries import places, places_sql
from lendprint.sources.addresses import (
    build_address_index,
    decode_addresses,
    read_addresses,
)
from lendprint.sources.geocoder import (
    CallPolicy,
    http_geocoder,
    recorded_answers,
    reverse_geocode,
)
from lendprint.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    collect_rows,
    run_sql,
    write_parquet,
)

UNTHROTTLED_POLICY = CallPolicy(
    connections=2, calls_per_second=math.inf, max_attempts=3
)
POINT_SCHEMA = {"lat_e4": "bigint", "lon_e4": "bigint"}


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    targets_df, requests_df, addresses_df, gazetteer_df = (
        read_table(spark, odd_dir, name)
        for name in ("target_list", "app_requests", "address_cache", "gazetteer")
    )

    def upsert(existing_df, name):
        output_path = str(tmp_path / name)
        quarantine_path = str(tmp_path / f"{name}_quarantine")
        cache_df = upsert_address_cache(
            targets_df,
            requests_df,
            existing_df,
            gazetteer_df,
            output_path,
            quarantine_path,
        )
        reasons = {
            row["reason"] for row in collect_rows(spark.read.parquet(quarantine_path))
        }
        return (
            read_addresses(spark, output_path),
            {row["action"] for row in collect_rows(cache_df)},
            reasons,
        )

    first_df, actions, reasons = upsert(addresses_df, "first")
    assert actions == {"kept", "inserted"} and reasons == {
        "bad_address",
        "bad_lat_long",
    }
    second_df, actions, reasons = upsert(first_df, "second")
    assert actions == {"kept"} and not reasons
    assert_same_rows(
        collect_rows(second_df.drop("entry_id")),
        collect_rows(first_df.drop("entry_id")),
    )


def test_retries_failed_calls_until_success_or_max_attempts(spark):
    call_counts = {}

    def flaky_geocoder(lat, lon):
        call_counts[lat] = call_counts.get(lat, 0) + 1
        if call_counts[lat] <= lat:
            raise TimeoutError("too slow")
        return {"city": "Testville"}

    points_df = make_df(spark, [(0, 0), (20_000, 0), (30_000, 0)], POINT_SCHEMA)
    results = collect_by_key(
        reverse_geocode(points_df, flaky_geocoder, UNTHROTTLED_POLICY), "lat_e4"
    )
    assert {lat: (row["status"], row["attempts"]) for lat, row in results.items()} == {
        0: ("fetched", 1),
        20_000: ("fetched", 3),
        30_000: ("failed", 3),
    }
    assert json.loads(results[0]["address"]) == {"city": "Testville"}
    assert results[30_000]["address"] is None and "too slow" in results[30_000]["error"]

    unlimited_retry_policy = replace(UNTHROTTLED_POLICY, max_attempts=None)
    (row,) = collect_rows(
        reverse_geocode(
            make_df(spark, [(20_000_000, 0)], POINT_SCHEMA),
            flaky_geocoder,
            unlimited_retry_policy,
        )
    )
    assert (row["status"], row["attempts"]) == ("fetched", 2001)


def test_http_geocoder_formats_url_and_parses_address(spark, tmp_path):
    (tmp_path / "25.0000_-0.0005.json").write_text('{"address": {"town": "Testville"}}')
    (tmp_path / "0.0000_0.0000.json").write_text('{"error": "open sea"}')
    geocoder = http_geocoder(tmp_path.as_uri() + "/{lat}_{lon}.json", "lendprint-tests")
    results_df = reverse_geocode(
        make_df(spark, [(250_000, -5), (0, 0), (1, 1)], POINT_SCHEMA),
        geocoder,
        UNTHROTTLED_POLICY,
    )
    statuses = {
        lat: row["status"] for lat, row in collect_by_key(results_df, "lat_e4").items()
    }
    assert statuses == {250_000: "fetched", 0: "no_address", 1: "failed"}


def test_backfill_clears_backlog(spark, odd_dir, tmp_path):
    inputs = [
        read_table(spark, odd_dir, name) for name in ("target_list", "app_requests")
    ]
    cache_df = read_table(spark, odd_dir, "address_cache")
    result_table = open_answer_table(spark, str(tmp_path / "answers"))
    geocode = partial(
        reverse_geocode, geocoder=lambda lat, lon: {}, policy=UNTHROTTLED_POLICY
    )
    backfill_addresses(
        build_geocode_backlog(*inputs, build_address_index(decode_addresses(cache_df))),
        geocode,
        result_table,
    )
    extended_df = address_cache.extend_addresses(
        cache_df, result_table.read(), str(tmp_path / "extended")
    )
    assert (
        len(collect_by_key(extended_df, "entry_id"))
        == cache_df.count() + result_table.read().count()
        > cache_df.count()
    )
    assert build_geocode_backlog(
        *inputs, build_address_index(decode_addresses(extended_df))
    ).isEmpty()


def test_resumed_backfill_requests_only_unresolved_points(spark, tmp_path):
    backlog_df = make_df(spark, [(n, 0) for n in range(30)], POINT_SCHEMA)
    result_table = open_answer_table(spark, str(tmp_path))
    chunks = []

    def geocode(points_df):
        if len(chunks) == 2:
            chunks.append([])
            raise InterruptedError
        chunks.append([row["lat_e4"] for row in collect_rows(points_df)])
        failing_lat_e4 = chunks[0][0] if len(chunks) == 1 else None
        return reverse_geocode(
            points_df,
            lambda lat, lon: {"n": 1 / (round(lat * 1e4) != failing_lat_e4)},
            UNTHROTTLED_POLICY,
        )

    with pytest.raises(InterruptedError):
        backfill_addresses(backlog_df, geocode, result_table, chunk_points=10)
    assert 0 < result_table.read().count() < 30
    backfill_addresses(
        backlog_df, geocode, open_answer_table(spark, str(tmp_path)), chunk_points=10
    )
    assert Counter(point for chunk in chunks for point in chunk) == Counter(
        [*range(30), chunks[0][0]]
    )
    assert collect_by_key(result_table.read(), "lat_e4", "status").keys() == {
        (n, "fetched") for n in range(30)
    }


def test_recorded_attempts_are_counted_up_to_first_valid_reply(spark):
    calls = [
        (0, 3, None, '{"a": 3}'),
        (0, 1, "timeout", '{"a": 1}'),
        (0, 2, None, '{"a": 2}'),
        (0, 2, None, "{}"),
        (1, 1, None, '{"cut'),
        (1, 3, "too many requests", None),
        (1, 40, None, "{ }"),
        (2, 1, None, "[]"),
        (2, 9, "timeout", "{}"),
        (3, 1, "timeout", None),
        (3, 1, None, ""),
    ]
    schema = {
        "reply_id": "bigint",
        **POINT_SCHEMA,
        "attempt": "bigint",
        "error": "string",
        "address": "string",
    }
    replies_df = make_df(
        spark, [(n, lat, 0, *rest) for n, (lat, *rest) in enumerate(calls)], schema
    )
    results = collect_by_key(
        recorded_answers(
            make_df(spark, [(n, 0) for n in range(5)], POINT_SCHEMA), replies_df
        ),
        "lat_e4",
    )
    assert [tuple(results[n].values())[2:] for n in range(5)] == [
        (b'{"a": 2}', "fetched", 2, None),
        (b"{ }", "fetched", 40, None),
        (None, "failed", 9, "timeout"),
        (None, "failed", 1, None),
        (None, "failed", 0, None),
    ]


def test_backfill_query_covers_entire_backlog(spark, small_dir):
    results = collect_by_key(
        places.remote_geocode_backfill(spark, small_dir), *POINT_SCHEMA
    )
    assert (
        results.keys()
        == collect_by_key(
            places.geocode_backlog(spark, small_dir), *POINT_SCHEMA
        ).keys()
    )
    fetched_rows = [row for row in results.values() if row["status"] == "fetched"]
    assert (
        len(fetched_rows) > len(results) / 2
        and max(row["attempts"] for row in fetched_rows) > 1
    )
    assert_same_rows(
        list(results.values()), run_sql(small_dir, places_sql.REMOTE_GEOCODE_BACKFILL)
    )
    assert all(isinstance(json.loads(row["address"]), dict) for row in fetched_rows)


def test_missing_entry_ids_are_assigned_by_file_name_and_row_regardless_of_file_size(
    spark, tmp_path
):
    schema = {"lat_long": "string", "address": "binary"}
    write_parquet(
        tmp_path / "a.parquet",
        [("2,2", b"{}"), ("1,1", b'{"town": "First"}'), ("1,1", b"{}")],
        schema,
    )
    write_parquet(
        tmp_path / "b.parquet",
        [(f"1,{n}", b'{"town": "Later"}') for n in range(1, 3000)],
        schema,
    )
    assert find_address(read_addresses(spark, str(tmp_path)), 1, 1) == {"town": "First"}


def test_semi_join_filters_entries_before_json_parsing(spark, odd_dir, capsys):
    decode_addresses(
        read_table(spark, odd_dir, "address_cache"),
        make_df(spark, [(0, 0)], POINT_SCHEMA),
    ).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_find_address_calls_geocoder_only_on_cache_miss(spark):
    cache_df = make_df(
        spark,
        [(2, "1.5,2", b'{"town": "Late"}'), (1, "1.50001, 2", b'{"town": "First"}')],
        schemas.ADDRESS,
    )
    assert find_address(cache_df, 1.5, 2, lambda lat, lon: {"asked": True}) == {
        "town": "First"
    }
    assert find_address(cache_df, -1.5, 2, lambda lat, lon: {"asked": [lat, lon]}) == {
        "asked": [-1.5, 2]
    }
    assert find_address(cache_df, -1.5, 2) is None
