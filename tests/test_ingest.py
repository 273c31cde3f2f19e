"""Test document ingestion, archive merges and timeline exports."""

import json

import pyarrow.parquet as pq

from lendprint import schemas
from lendprint.reports.documents import profile_fields
from lendprint.sources.requests import read_requests
from tests.support import collect_by_key, make_df, make_request, write_parquet


def _make_json_line(event_id, brand, time_of_day="12:00:00", **options):
    return json.dumps(
        {
            "_id": {"$oid": event_id},
            "updatedAt": f"2024-01-01T{time_of_day}",
            "brand": brand,
        },
        **options,
    )


def _brands_by_event(events):
    return {
        event_id: row["brand"]
        for event_id, row in collect_by_key(events, "event_id").items()
    }


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    document = (
        r'{"a": 1, "a": "1", "q\"": "\\", "n": 1e999, "s": "", "o": {"x": "y", "x": 2}}'
    )
    lines = make_df(
        spark, [(1, "day", document), (2, "day", document)], schemas.DOCUMENT_LINE
    )
    profile = collect_by_key(profile_fields(lines), "field")
    actual = {
        field: [metric for metric, count in row.items() if count == 1]
        for field, row in profile.items()
    }
    expected = {
        "a": "n_string",
        'q"': "n_string",
        "n": "n_number",
        "s": "n_blank",
        "o": "n_other",
    }
    assert actual == {field: ["n_docs", metric] for field, metric in expected.items()}


def test_flat_export_accepts_document_field_names(spark, tmp_path):
    string_fields = {
        "_id": "a",
        "device": "A",
        "url": "/",
        "brand": "vivo",
        "os-version": "9",
        "preferred_locale": "en",
    }
    schema = {
        **dict.fromkeys(string_fields, "string"),
        "user_id": "int",
        "updatedAt": "timestamp_ntz",
    }
    schema |= dict.fromkeys(["build", "battery", "battery-level"], "double")
    rows = [
        {**string_fields, "battery": battery, "battery-level": 5.0}
        for battery in (None, 7.0)
    ]
    requests = read_requests(
        spark, write_parquet(tmp_path / "export.parquet", rows, schema)
    )
    assert dict(requests.dtypes) == schemas.REQUEST
    assert collect_by_key(requests, "event_id", "os_version", "battery").keys() == {
        ("a", "9", 5.0),
        ("a", "9", 7.0),
    }
