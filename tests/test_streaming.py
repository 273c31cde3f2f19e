"""Verify that streaming results match batch results after crashes, restarts, and late or duplicate events."""

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendprint import schemas
from lendprint.session import SHUFFLE_PARTITIONS
from lendprint.streaming import counters, revisions
from lendprint.streaming.arrivals import Arrivals
from tests.support import (
    at,
    collect_by_key,
    make_request,
    collect_rows,
    settings,
    write_parquet,
)


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Arrivals(str(tmp_path / "arrivals"))


def _process_batch(source, start_query, table, rows):
    write_parquet(
        Path(source.path) / f"{rows[0]['event_id']}.parquet", rows, schemas.REQUEST
    )
    start_query(table, source).awaitTermination()


def _files_per_run(table):
    return Counter(file.parent for file in Path(table.path).rglob("*.parquet")).values()


def test_day_period_batch_writes_one_file_per_bucket(spark, tmp_path, arrivals):
    table = counters.day_period_table(spark, str(tmp_path / "table"))
    _process_batch(
        arrivals,
        counters.count_day_periods,
        table,
        [make_request(f"e{n}", n // 2, "A") for n in range(400)],
    )
    assert collect_by_key(table.read(), "user_id", "n_afternoon").keys() == {
        (user, 2) for user in range(200)
    }
    assert set(_files_per_run(table)) == {1}


def test_handset_health_writes_one_file_per_bucket_and_deduplicates_across_batches(
    spark, tmp_path, arrivals
):
    table = counters.handset_health_table(spark, str(tmp_path / "table"))
    rows = [
        make_request(
            f"e{n}", n % 100, "A", memory_used=float(n // 100), memory_total=4.0
        )
        for n in range(300)
    ]
    for batch in (rows[:200], rows[100:]):
        _process_batch(arrivals, counters.track_handset_health, table, batch)
    assert collect_by_key(table.read(), "user_id", "n_events", "memory_pct").keys() == {
        (user, 3, 25.0) for user in range(100)
    }
    assert set(_files_per_run(table)) == {1}


def test_page_visit_batch_writes_one_file_per_bucket(spark, tmp_path, arrivals):
    table = counters.page_visit_table(spark, str(tmp_path / "table"))
    visits = [
        (at("00:00:00") + timedelta(hours=n), page)
        for n in range(60)
        for page in ("gold", "qr")
    ]
    rows = [
        make_request(f"e{n}", 1, "A", hour, url=f"/v1/{page}")
        for n, (hour, page) in enumerate(visits)
    ]
    _process_batch(arrivals, counters.count_page_visits, table, rows)
    assert collect_by_key(table.read(), "hour_start", "page", "n_on_time").keys() == {
        (*visit, 1) for visit in visits
    }
    assert set(_files_per_run(table)) == {1}


def test_page_visits_limit_state_stores_and_buckets_with_many_shuffle_partitions(
    spark, tmp_path, arrivals
):
    table = counters.page_visit_table(spark, str(tmp_path / "table"))
    max_stores = 2 * max(os.process_cpu_count(), 12)
    rows = [
        make_request(f"e{n}", 1, "A", at("00:00:00") + timedelta(hours=n))
        for n in range(60)
    ]
    with settings(spark, {SHUFFLE_PARTITIONS: 2 * max_stores}):
        _process_batch(arrivals, counters.count_page_visits, table, rows)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == str(2 * max_stores)
    assert (
        0 < len(list(Path(table.path).glob("_progress/state/0/[0-9]*"))) <= max_stores
    )
    assert len(_files_per_run(table)) == 4 and table.read().count() == 60


def test_late_request_merges_two_existing_sessions(spark, tmp_path, arrivals):
    table = revisions.session_table(spark, str(tmp_path / "table"))
    initial_requests = [
        make_request("a", 1, "A", "10:00:00"),
        make_request("c", 1, "A", "11:00:00"),
    ]
    _process_batch(arrivals, revisions.track_sessions, table, initial_requests)
    assert table.read().count() == 2
    _process_batch(
        arrivals,
        revisions.track_sessions,
        table,
        [make_request("b", 1, "A", "10:30:00")],
    )
    assert [tuple(row.values()) for row in collect_rows(table.read())] == [
        (1, at("10:00:00"), at("11:00:00"), 60.0, 3)
    ]


def test_batch_prunes_date_partitions_and_extends_multi_day_session(
    spark, tmp_path, arrivals, monkeypatch
):
    table = revisions.session_table(spark, str(tmp_path / "table"))
    noon = at("12:00:00")
    continuous_requests = [
        make_request(f"n{n}", 1, "A", noon + timedelta(minutes=30 * n))
        for n in range(48 * 4)
    ]
    daily_requests = [
        make_request(f"d{n}", 2, "A", noon + timedelta(days=n)) for n in range(5)
    ]
    _process_batch(
        arrivals, revisions.track_sessions, table, continuous_requests + daily_requests
    )
    original_read, read_dfs = table.read, []
    monkeypatch.setattr(
        table,
        "read",
        lambda *partitions: read_dfs.append(original_read(*partitions)) or read_dfs[-1],
    )
    _process_batch(
        arrivals,
        revisions.track_sessions,
        table,
        [make_request("next", 1, "A", noon + timedelta(days=4))],
    )
    assert [df.count() for df in read_dfs] == [3]
    assert collect_by_key(
        original_read().filter("user_id = 1"), "started_at", "n_events"
    ).keys() == {(noon, 48 * 4 + 1)}


def test_late_request_revises_shared_device_alert(spark, tmp_path, arrivals):
    table = revisions.device_user_table(spark, str(tmp_path / "table"))
    start_query = revisions.watch_shared_devices
    _process_batch(
        arrivals,
        start_query,
        table,
        [make_request("b", 1, "A", "10:00:00"), make_request("c", 2, "A", "11:00:00")],
    )
    assert collect_by_key(
        revisions.shared_device_alerts(table), "user_id", "first_user_id"
    ).keys() == {(2, 1)}
    _process_batch(
        arrivals, start_query, table, [make_request("a", 2, "A", "09:00:00")]
    )
    assert collect_by_key(
        revisions.shared_device_alerts(table), "user_id", "first_user_id"
    ).keys() == {(1, 2)}
