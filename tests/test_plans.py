"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from lendprint.queries import audits, events, places, sharing, usage


def _explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (events.event_pages, {"event_id", "url"}, 1),
        (
            audits.approx_device_cardinalities,
            {"user_id", "device", "updated_at", "latitude", "longitude"},
            1,
        ),
        (places.modal_location, {"event_id", "user_id", "latitude", "longitude"}, 3),
        (
            usage.page_features,
            {"event_id", "user_id", "device", "url", "latitude", "longitude"},
            4,
        ),
        (sharing.user_device_edges, {"event_id", "user_id", "device", "updated_at"}, 4),
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(
    spark, tiny_dir, capsys, query, columns, shuffles
):
    plan = _explain_plan(query(spark, tiny_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_filters_are_pushed_down_to_scan(spark, tiny_dir, capsys):
    plan = _explain_plan(sharing.user_device_edges(spark, tiny_dir), capsys)
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*Not\(EqualTo\(device,\)\)", plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, capsys):
    assert re.search(
        r"row_number\(\), 5, Partial",
        _explain_plan(events.fill_os_recent_mode(spark, tiny_dir), capsys),
    )
