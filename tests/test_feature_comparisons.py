"""Test correlations against the standard library and diffs of synthetic runs against hand-computed results."""

import math
import random
import re
from itertools import combinations
from statistics import correlation

import pytest

from lendprint.plans.feature_upkeep import run_diff_job
from lendprint.reports.correlations import pairwise_correlations
from lendprint.reports.run_diff import compare_runs
from tests.support import collect_by_key, make_df, collect_rows, settings


def _row(rng, index):
    x = rng.gauss(0, 1)
    return {
        "x": x,
        "Opposite": -2 * x,
        "far_from_zero": 1e7 + x + rng.random(),
        "sparse": x * x if index % 3 == 1 else rng.choice([None, math.nan, math.inf]),
        "outlier_where_sparse_is_null": x + rng.random() if index else 1e15,
        "flat_where_sparse_is_known": 1 + 1e-8 * x if index % 3 == 1 else x,
        "never": None,
    }


def test_correlations_use_pairwise_complete_rows_across_batches_and_partitions(spark):
    rng = random.Random(1)
    rows = [_row(rng, index) for index in range(600)]
    df = make_df(spark, rows, dict.fromkeys(rows[0], "double"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        actual = collect_by_key(
            pairwise_correlations(df.repartition(3), df.columns),
            "feature_a",
            "feature_b",
        )
    assert sorted(actual) == list(combinations(sorted(df.columns), 2))
    for pair, result in actual.items():
        complete_rows = [
            row
            for row in rows
            if all(row[name] is not None and math.isfinite(row[name]) for name in pair)
        ]
        samples = [[row[name] for row in complete_rows] for name in pair]
        has_variance = all(
            len({round(value, 6) for value in sample}) > 1 for sample in samples
        )
        assert result["n_users"] == len(complete_rows)
        assert result["correlation"] == (
            pytest.approx(correlation(*samples), abs=1e-8) if has_variance else None
        )
    empty_input_result = collect_rows(
        pairwise_correlations(df.filter("false"), ["x", "never"])
    )
    assert empty_input_result == [
        {"feature_a": "never", "feature_b": "x", "n_users": 0, "correlation": None}
    ]


def test_wide_table_is_passed_to_map_in_arrow_as_single_column(spark, capsys):
    df = spark.range(50).selectExpr(
        *(f"IF(id = {n}, NULL, id * {n + 1}) AS f{n}" for n in range(12))
    )
    result_df = pairwise_correlations(df, df.columns)
    result_df.explain()
    assert re.search(r"MapInArrow \w+\(\w+#\d+\)", capsys.readouterr().out)
    assert [
        (row["n_users"], row["correlation"]) for row in collect_rows(result_df)
    ] == [(48, pytest.approx(1))] * 66


def test_csv_diff_compares_only_shared_features(spark, tmp_path):
    old_path, new_path, missing_key_path, output_dir = (
        tmp_path / name for name in ("old.csv", "new.csv", "nameless.csv", "out")
    )
    old_path.write_text(
        "row_id,user_id,total_entries,disk_pct,battery_state,retired\n"
        "2,1,5,100,full,x\n1,1,9,1,old,x\n3,2,5,100,full,x\n4,3,,NaN,,x\n5,4,0,,full,x\n6,5,1,1,a,x\n7,,1,1,a,x\n"
    )
    new_path.write_text(
        "battery_state,disk_pct,Total_Entries,speed,USER_ID\n"
        "full,100.00009,5,1,1\nfull,100.00009,5,1,1\nFull,100.0002,6,1,2\n,,,1,3\nfull,0,0,1,4\na,1,1,1,6\n"
    )
    diff = run_diff_job(spark, str(old_path), str(new_path), str(output_dir))
    assert {
        user_id: tuple(row.values())[1:]
        for user_id, row in collect_by_key(diff.users, "user_id").items()
    } == {
        1: ("same", []),
        2: ("changed", ["Total_Entries", "battery_state", "disk_pct"]),
        3: ("same", []),
        4: ("changed", ["disk_pct"]),
        5: ("dropped", []),
        6: ("added", []),
    }
    unmatched_df = spark.read.csv(f"{output_dir}/unmatched_features", header=True)
    assert collect_by_key(unmatched_df, "feature", "only_in").keys() == {
        ("retired", "old"),
        ("speed", "new"),
    }

    self_diff = run_diff_job(spark, str(old_path), str(old_path), f"{output_dir}_again")
    assert {row["change"] for row in collect_rows(self_diff.users)} == {
        "same"
    } and not self_diff.only_in_old
    missing_key_path.write_text("id,speed\n1,1\n")
    with pytest.raises(ValueError, match="user_id"):
        run_diff_job(spark, str(old_path), str(missing_key_path), f"{output_dir}_never")


def test_diff_without_shared_features_detects_only_added_and_dropped_users(spark):
    old_df = make_df(
        spark, [(1, 0.5), (2, 0.5)], {"user_id": "bigint", "speed": "double"}
    )
    diff = compare_runs(old_df, make_df(spark, [(2,), (3,)], {"user_id": "bigint"}))
    assert collect_by_key(diff.users, "user_id", "change").keys() == {
        (1, "dropped"),
        (2, "same"),
        (3, "added"),
    }
