"""Test multiline CSV parsing against Python's csv reader. All data, including malformed input, is synthetic."""

import csv
import gzip
import io
import random

import pytest

from lendprint.sources import csv_records
from lendprint.sources.csv_tables import read_csv_table
from tests.support import collect_rows, settings

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 2500,
    "spark.sql.files.openCostInBytes": 0,
}


def _make_csv_text(seed, n_records, line_ending):
    rng = random.Random(seed)

    def random_field():
        if rng.random() < 0.3:
            return rng.choice(["", "plain", '5" screen', 'say ""', ' "late', "é\\"])
        parts = rng.choices(
            ['""', ",", "\n", "\n", "\r\n", "\r", "x", "7,a,b", "मे"],
            k=rng.choice([0, 2, 9, 30]),
        )
        return f'"{"".join(parts)}"'

    records = [
        f"{n},{random_field()},{random_field()}" + line_ending * rng.choice([1, 1, 2])
        for n in range(n_records)
    ]
    return f"{line_ending}user_id,note,channel{line_ending}" + "".join(
        records
    ).removesuffix(line_ending)


def _assert_matches_python_csv(spark, csv_dir, *texts):
    expected = [
        row
        for text in texts
        for row in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    ]
    with settings(spark, SMALL_SPLITS):
        df = read_csv_table(spark, str(csv_dir), {})
    assert sorted(
        [value or "" for value in row.values()] for row in collect_rows(df)
    ) == sorted(expected)


def test_parses_mixed_quotes_and_line_endings_across_splits(spark, tmp_path):
    texts = [
        _make_csv_text(seed, 500, line_ending)
        for seed, line_ending in enumerate(["\n", "\r\n", "\r"])
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(
            text.encode("utf-8-sig" if index else "utf-8")
        )
    _assert_matches_python_csv(spark, tmp_path, *texts)


def test_reads_field_with_embedded_csv_spanning_splits_in_parallel(spark, tmp_path):
    csv_rows = "".join(f"{n},a,b\n" for n in range(2000))
    text = f'user_id,"two\nlines",channel\n{csv_rows}1,"{csv_rows}",last\n{csv_rows}'
    path = tmp_path / "list.csv"
    path.write_text(text)
    _assert_matches_python_csv(spark, tmp_path, text)
    with settings(spark, SMALL_SPLITS):
        lines = csv_records._scan_ranges(spark, str(path), [f"file:{path}"])
        assert lines.select("range").distinct().count() >= len(text) // 2500


def test_splits_compressed_file_into_line_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "_RANGE_LINES", 3)
    (tmp_path / "list.csv.gz").write_bytes(
        gzip.compress(_make_csv_text(7, 300, "\n").encode())
    )
    _assert_matches_python_csv(spark, tmp_path, _make_csv_text(7, 300, "\n"))


def test_rejects_oversized_record_from_stray_quotes_before_assembly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "list.csv").write_text(
        'user_id,channel\n1,a\n2,"stray\n' + "3,b\n" * 300 + '4,5"\n'
    )
    with pytest.raises(ValueError, match="list.csv has an unclosed quote in record 3"):
        read_csv_table(spark, str(tmp_path), {})
