"""End-to-end CLI tests, from input files to a scored table."""

import pytest

from lendprint import schemas
from lendprint.cli import main
from lendprint.queries.inputs import export_csv
from lendprint.sources.csv_tables import read_csv_table, read_features, read_targets
from lendprint.sources.tables import table_path
from tests.support import collect_by_key, make_request, write_parquet


def _run_cli(spark, command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ],
        spark,
    )


def test_features_train_and_score_end_to_end(spark, tiny_dir, tmp_path, caplog):
    targets = export_csv(spark, tiny_dir, "target_list")
    feature_csv = tmp_path / "features"
    model = tmp_path / "classifier"
    input_paths = {
        "telemetry": table_path(tiny_dir, "app_requests"),
        "addresses": table_path(tiny_dir, "address_cache"),
    }
    _run_cli(
        spark,
        "features",
        "--legacy-zeros",
        targets=targets,
        output=feature_csv,
        **input_paths,
    )
    _run_cli(
        spark,
        "train",
        feature_csv=feature_csv,
        targets=targets,
        classifier=model,
        regression=tmp_path / "regression",
    )
    _run_cli(
        spark, "score", feature_csv=feature_csv, model=model, output=tmp_path / "scores"
    )

    features = collect_by_key(read_features(spark, str(feature_csv)), "user_id")
    score_schema = {"user_id": "bigint", "prediction": "double"}
    scores = collect_by_key(
        read_csv_table(spark, str(tmp_path / "scores"), score_schema), "user_id"
    )
    assert {row["memory_pct"] for row in features.values()} == {0}
    assert scores.keys() == features.keys() and all(
        0 < row["prediction"] < 1 for row in scores.values()
    )
    assert "targets who have no device" in caplog.text and "test_rmse" in caplog.text


def test_index_then_fetch(spark, tmp_path):
    rows = [
        make_request("own", 2, "A"),
        make_request("shared", 3, "A"),
        make_request("other", 3, "B"),
        make_request("bare", 4, None),
    ]
    telemetry = write_parquet(tmp_path / "requests", rows, schemas.REQUEST)
    targets = tmp_path / "targets.csv"
    targets.write_text("user_id\n2\n4\n5\n")
    store, output, skipped = (
        str(tmp_path / name) for name in ("store", "output", "skipped")
    )
    _run_cli(spark, "index", telemetry=telemetry, store=store)
    _run_cli(
        spark, "fetch", store=store, targets=targets, output=output, skipped=skipped
    )
    assert collect_by_key(spark.read.parquet(output), "event_id").keys() == {
        "own",
        "shared",
        "bare",
    }
    assert collect_by_key(read_targets(spark, skipped), "user_id").keys() == {4, 5}

    (tmp_path / "devices").write_text("B\nunknown\n")
    _run_cli(
        spark,
        "fetch",
        "--own-only",
        store=store,
        targets=targets,
        output=f"{output}_own",
        skipped=f"{skipped}_own",
    )
    _run_cli(
        spark,
        "fetch-devices",
        store=store,
        devices=tmp_path / "devices",
        output=f"{output}_devices",
    )
    assert collect_by_key(spark.read.parquet(f"{output}_own"), "event_id").keys() == {
        "own",
        "bare",
    }
    assert collect_by_key(
        spark.read.parquet(f"{output}_devices"), "event_id"
    ).keys() == {"other"}


def test_features_from_store_include_shared_device_users_but_not_their_other_devices(
    spark, tmp_path
):
    rows = [
        make_request("own", 2, "A"),
        make_request("shared", 3, "A"),
        make_request("other", 3, "B"),
        make_request("bare", 4, None),
    ]
    store = tmp_path / "store"
    targets = tmp_path / "targets.csv"
    output = tmp_path / "features"
    targets.write_text("user_id\n2\n4\n5\n")
    addresses = write_parquet(tmp_path / "addresses", [], schemas.ADDRESS)
    _run_cli(
        spark,
        "index",
        telemetry=write_parquet(tmp_path / "requests", rows, schemas.REQUEST),
        store=store,
    )
    _run_cli(
        spark,
        "features",
        "--from-store",
        targets=targets,
        telemetry=store,
        addresses=addresses,
        output=output,
    )
    features = collect_by_key(read_features(spark, str(output)), "user_id")
    assert {
        user_id: row["associated_device_total_page_visits"]
        for user_id, row in features.items()
    } == {2: 2}
    assert collect_by_key(
        read_targets(spark, f"{output}.reports/*/skipped_targets"), "user_id"
    ).keys() == {4, 5}


def test_geocode_extends_address_table(spark, tmp_path, capsys):
    # Stub the geocoding service with a local file containing a synthetic response.
    (tmp_path / "1.0000_2.0000.json").write_text('{"address": {"town": "Testville"}}')
    (tmp_path / "targets").write_text("user_id\n2\n")
    write_parquet(
        tmp_path / "telemetry",
        [make_request("a", 2, "A", latitude=1, longitude=2)],
        schemas.REQUEST,
    )
    write_parquet(tmp_path / "addresses", [], schemas.ADDRESS)
    paths = {
        name: tmp_path / name
        for name in ("targets", "telemetry", "addresses", "answers", "output")
    }
    geocoder_options = {
        "url_template": tmp_path.as_uri() + "/{lat}_{lon}.json",
        "user_agent": "tests",
        "calls_per_second": 100,
    }
    _run_cli(spark, "geocode", **paths, **geocoder_options)
    _run_cli(spark, "address", lat=1, lon=2, addresses=paths["output"])
    assert capsys.readouterr().out == '{"town": "Testville"}\n'


def test_unknown_applicant_prints_no_devices_message(spark, tiny_dir, capsys):
    _run_cli(
        spark,
        "applicant",
        user_id=-1,
        telemetry=table_path(tiny_dir, "app_requests"),
        addresses="unused",
    )
    assert capsys.readouterr().out == "User -1 has no devices.\n"


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["conform", "--earlier", "old.csv"])
    assert "required: --output" in capsys.readouterr().err
