"""Test CSV I/O and scratch directory management."""

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lendprint import schemas, scratch
from lendprint.plans.feature_upkeep import conform_features, run_conform_job
from lendprint.plans.target_lists import load_uploads, filter_target_list
from lendprint.scratch import (
    run_in_parallel,
    materialize,
    release,
    scratch_path,
    scratch_scope,
)
from lendprint.sources.csv_tables import (
    read_features,
    read_targets,
    write_csv_table,
    write_features,
)
from lendprint.sources.tables import read_table
from tests.odd_tables import UPLOAD_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    make_df,
    collect_rows,
    settings,
)


def test_target_list_csv_round_trip(spark, tmp_path):
    channels = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        " x ",
        " ",
        "a\nb",
        "a\r\nb",
        "\r",
        "NA",
        "null",
        "#",
        "मेला",
        None,
    ]
    rows = [
        (2**62 + n, at("02:30:00.000001", "2024-03-10"), 1, 0.1 + 0.2, text)
        for n, text in enumerate(channels)
    ]
    targets_df = make_df(spark, [*rows, ()], schemas.TARGET)
    write_csv_table(targets_df, str(tmp_path / "targets"))
    assert_same_rows(
        collect_rows(read_targets(spark, str(tmp_path / "targets"))),
        collect_rows(targets_df),
    )


def _write_csv_files(directory, **files):
    for name, text in files.items():
        (directory / f"{name} list.csv").write_text(text)
    return str(directory)


def test_read_targets_matches_columns_by_name_and_ignores_index_column(spark, tmp_path):
    input_dir = _write_csv_files(
        tmp_path,
        first=",user_id,profitable\n0,3000,1\n",
        second="\ufeff,profitable,user_id\n0,0,3001.0\n\n",
        third='channel,user_id\n"two\nlines",3002\n',
        fourth='channel,user_id\n5" screen, 3003 \n',
    )
    rows = collect_by_key(
        read_targets(spark, input_dir), "user_id", "profitable", "channel"
    )
    assert rows.keys() == {
        (3000, 1, None),
        (3001, 0, None),
        (3002, None, "two\nlines"),
        (3003, None, '5" screen'),
    }


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (",id,profitable\n0,7,1\n", "lacks the required column user_id"),
        ("user_id,User_ID\n7,8\n", "names a column twice"),
        ('user_id,channel\n1,a\n2,"open\n3,b\n4,c\n', "has an unclosed quote"),
        ('user_id,channel\n1,5" screen\n2,"open\n3,b\n', "has an unclosed quote"),
        ('user_id,channel\n1,"open\n2,"again\n3,b\n', "has an unclosed quote"),
        ("user_id,profitable\n7,1\nseven,1\n", "user_id is no bigint: seven"),
        ("user_id,profitable\n7,True\n", "profitable is no int: True"),
        ("user_id,channel\n7,a,b\n", "not 2 fields: 7,a"),
        ("channel,user_id\n7\n", "not 2 fields: 7"),
    ],
)
def test_malformed_csv_raises_error_with_filename(spark, tmp_path, text, complaint):
    with pytest.raises(ValueError, match=f"second.*csv:? {complaint}"):
        read_targets(
            spark,
            _write_csv_files(
                tmp_path, first=",user_id,profitable\n0,3000,1\n", second=text
            ),
        )


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    input_dir = _write_csv_files(
        tmp_path,
        large="user_id,channel\n" + "".join(f'{n},"a, b"\n' for n in range(900)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        rows = collect_by_key(
            read_targets(spark, input_dir).selectExpr(
                "*", "spark_partition_id() AS task"
            ),
            "user_id",
        )
    assert (
        rows.keys() == set(range(900))
        and len({row["task"] for row in rows.values()}) > 1
    )


def test_filter_target_list_preserves_extra_columns_and_validates_both_headers(
    spark, tmp_path
):
    files = {
        "targets": "score,user_id\r\n0.50,1\r\nx,2\r\n0.50,1\r\n",
        "features": ",user_id\n0,1.0\n1,1\n",
        "bad": "id\n1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    targets_path, features_path, invalid_path, output_path = (
        str(tmp_path / name) for name in (*files, "out")
    )
    for input_paths in ((invalid_path, features_path), (targets_path, invalid_path)):
        with pytest.raises(ValueError, match="user_id"):
            filter_target_list(spark, *input_paths, output_path)
    assert (
        collect_rows(
            filter_target_list(spark, targets_path, features_path, output_path)
        )
        == [{"score": "0.50", "user_id": 1}] * 2
    )


def test_load_uploads_writes_typed_rows_and_quarantines_malformed_rows(spark, tmp_path):
    # The third line is intentionally malformed.
    lines = ["channel,user_id", '5" screen,7', '"open,8', '"a"b,9']
    uploads_df = make_df(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, start=1)],
        UPLOAD_SCHEMA,
    )
    load_uploads(uploads_df, str(tmp_path / "ok"), str(tmp_path / "bad"))
    valid_rows = collect_by_key(spark.read.parquet(str(tmp_path / "ok")), "user_id")
    assert {user_id: row["channel"] for user_id, row in valid_rows.items()} == {
        7: '5" screen',
        9: "ab",
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "status", "line_text"
    )
    assert collect_rows(quarantined_df) == [
        {"status": "bad_shape", "line_text": '"open,8'}
    ]


def test_in_place_conform_job_is_idempotent(spark, odd_dir, tmp_path):
    conformed_df = conform_features(read_table(spark, odd_dir, "earlier_features"))
    path = str(tmp_path / "features")
    assert_same_rows(
        collect_rows(write_features(conformed_df, path)), collect_rows(conformed_df)
    )
    assert_same_rows(
        collect_rows(run_conform_job(spark, path, path)), collect_rows(conformed_df)
    )


def test_write_features_overwrites_only_on_success_and_keeps_backup(
    spark, odd_dir, tmp_path
):
    original_df = conform_features(read_table(spark, odd_dir, "earlier_features"))
    path = str(tmp_path / "features")
    write_features(original_df, path)
    with pytest.raises(Exception, match="lost executor"):
        write_features(
            original_df.filter("assert_true(user_id < 0, 'lost executor') IS NULL"),
            path,
        )
    assert_same_rows(
        collect_rows(read_features(spark, path)), collect_rows(original_df)
    )

    assert collect_by_key(
        write_features(original_df.filter("user_id = 2"), path), "user_id"
    ).keys() == {2}
    (backup_path,) = tmp_path.glob("features.before-*")
    assert_same_rows(
        collect_rows(read_features(spark, str(backup_path))), collect_rows(original_df)
    )


@pytest.mark.parametrize("output", ["", "notes.csv"], ids=["folder", "file"])
def test_write_features_does_not_overwrite_unrelated_data(
    spark, odd_dir, tmp_path, output
):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_features(
            conform_features(read_table(spark, odd_dir, "earlier_features")),
            str(tmp_path / output),
        )
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def materialize_range():
        return materialize(spark.range(3), "numbers")

    unscoped_df = materialize_range()
    with scratch_scope(spark):
        scoped_paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in run_in_parallel(spark, materialize_range, materialize_range)
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path, new_scratch_tables):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    retained_df = materialize(source_df, "kept")
    release(source_df, materialize(source_df, "released"), retained_df.filter("true"))
    assert (
        new_scratch_tables() == ["kept"]
        and source_df.count() == retained_df.count() == 3
    )


def test_local_mode_falls_back_to_temp_dir_without_modifying_spark_context():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        scratch._get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
        == tempfile.gettempdir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
