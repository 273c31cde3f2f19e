"""Test stored table contents after upserts and partition pruning on writes and lookups."""

import random
from pathlib import Path

import pytest
from lendprint.sources.lookup_store import LookupStore
from tests.support import collect_by_key, make_df, make_request, make_requests_df

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def _values(df):
    return {key: row["value"] for key, row in collect_by_key(df, "key").items()}


def _partitions(files):
    return {Path(file).parent.name for file in files}


def test_lookup_store_fetches_related_events_with_partition_pruning(spark, tmp_path):
    related = [
        make_request("own", 2, "A"),
        make_request("bare", 2, ""),
        make_request("shared", 3, "A"),
        make_request("nobody", None, "A"),
    ]
    unrelated = [
        make_request("other", 3, "B"),
        make_request("lost", None, None),
        *(make_request(f"e{n}", n, f"d{n}") for n in range(9, 60)),
    ]
    LookupStore(spark, str(tmp_path)).add(
        make_requests_df(spark, related[:2] * 2 + unrelated)
    )
    store = LookupStore(spark, str(tmp_path))
    store.add(make_requests_df(spark, related))
    by_user = store.fetch_users(
        make_df(spark, [(2,), (2,), (404,)], {"user_id": "bigint"})
    )
    by_device = store.fetch_devices(
        make_df(spark, [("B",), ("",), (None,)], {"device": "string"})
    )
    assert collect_by_key(by_user, "event_id").keys() == {
        "own",
        "bare",
        "shared",
        "nobody",
    }
    assert (
        collect_by_key(by_device, "event_id").keys() == {"other"}
        and len(_partitions(by_user.inputFiles())) <= 2
    )
