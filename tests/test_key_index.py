"""Test lookup scan costs and bucket splitting as stored tables grow."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lendprint import schemas
from lendprint.operators.frames import conform_schema
from lendprint.session import MAX_BUCKET_BYTES, MAX_GROUP_ROWS
from lendprint.sources.lookup_store import LookupStore
from tests.support import (
    collect_by_key,
    bytes_read,
    make_df,
    collect_rows,
    scanned_rows,
    settings,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def _make_range_df(spark, start, end, value_expr="id"):
    return spark.range(start, end).selectExpr(
        "string(id) AS key", f"{value_expr} AS value"
    )


def _keys(spark, keys):
    return make_df(
        spark, [(key if key is None else str(key),) for key in keys], {"key": "string"}
    )


def _values(df):
    return {key: row["value"] for key, row in collect_by_key(df, "key").items()}


def _bucket_bytes(table):
    sizes = Counter()
    for path in (Path(urlparse(file).path) for file in table.read().inputFiles()):
        sizes[path.parent.name] += path.stat().st_size
    return sizes


def _requests(spark, start, end, device="concat('d', id div 40)"):
    """Generate requests with 20 events per user and, by default, two users per device."""
    columns = (
        "md5(string(id)) AS event_id",
        "id div 20 AS user_id",
        f"{device} AS device",
        "sin(id) AS speed",
    )
    return conform_schema(spark.range(start, end).selectExpr(*columns), schemas.REQUEST)


def _make_user_df(spark, user_id):
    return make_df(spark, [(user_id,)], {"user_id": "bigint"})


def test_single_user_lookup_reads_similar_bytes_after_store_grows_16x(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path))
    scan_bytes = []
    with settings(spark, {MAX_BUCKET_BYTES: 400_000}):
        for start, end in [(0, 25_000), (25_000, 400_000)]:
            store.add(_requests(spark, start, end))
            scan_bytes.append(
                bytes_read(
                    spark, lambda: store.fetch_users(_make_user_df(spark, 77)).collect()
                )
            )
    assert Counter(
        row["user_id"]
        for row in collect_rows(store.fetch_users(_make_user_df(spark, 77)))
    ) == {76: 20, 77: 20}
    assert scan_bytes[1] < 1.5 * scan_bytes[0]


def test_large_initial_load_is_deduplicated_and_written_once(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path))
    with settings(spark, {MAX_GROUP_ROWS: 5000, MAX_BUCKET_BYTES: 150_000}):
        store.add(_requests(spark, 0, 30_000).union(_requests(spark, 0, 2000)))
    assert (
        len({file.parent.parent for file in (tmp_path / "events").rglob("*.parquet")})
        == 1
    )
    assert Counter(
        row["user_id"]
        for row in collect_rows(store.fetch_users(_make_user_df(spark, 77)))
    ) == {76: 20, 77: 20}


def test_fetch_own_avoids_full_scan_of_skewed_device(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path))
    store.add(
        _requests(
            spark,
            0,
            600_000,
            device="IF(id < 12000, concat('d', id div 40), 'emulator')",
        )
    )
    user_ids = [*range(600), 5000, 17_000, 29_999]
    user_events = store.fetch_own(
        make_df(spark, [(user_id,) for user_id in user_ids], {"user_id": "bigint"})
    )
    assert Counter(
        row["user_id"] for row in collect_by_key(user_events, "event_id").values()
    ) == dict.fromkeys(user_ids, 20)
    assert scanned_rows(user_events) < 600_000 / 10
