"""Test WARC writing and fixity audits of replicas with synthetic corruption."""

import gzip
import re
from datetime import datetime, timezone

import pytest

from lendprint.llm.fixity import audit_replicas, build_merkle_trees, compare_replicas
from lendprint.llm.warc import build_warc_records, write_warc
from tests.llm.replicas import SPANS, get_findings, flipped, record, write_replicas
from tests.llm.support import random_text
from tests.support import make_df, collect_rows

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string", "record": "int"}
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
RECORDS = [
    record(index, b"\xff\x00" + random_text(index, 20).encode()) for index in range(60)
]
OFFSETS = [len(b"".join(RECORDS[:index])) for index in range(61)]
INTACT_ARCHIVE = b"".join(RECORDS)


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    invalid_utf8_offset = INTACT_ARCHIVE.index(b"\xff", OFFSETS[17])
    compressed = b"".join(map(gzip.compress, RECORDS))
    files = {
        "sound.warc": [INTACT_ARCHIVE] * 3,
        "deep/flipped.warc": [
            INTACT_ARCHIVE,
            flipped(INTACT_ARCHIVE, invalid_utf8_offset),
            flipped(INTACT_ARCHIVE, OFFSETS[60] - 1),
        ],
        "mark.warc": [
            flipped(INTACT_ARCHIVE, OFFSETS[9]),
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
        ],
        "cut.warc": [
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
            INTACT_ARCHIVE[: OFFSETS[58] + 20],
        ],
        "longer.warc": [INTACT_ARCHIVE + RECORDS[0], INTACT_ARCHIVE, INTACT_ARCHIVE],
        "tail.warc": [INTACT_ARCHIVE + b"WARC/1.", INTACT_ARCHIVE, INTACT_ARCHIVE],
        "swapped.warc": [
            record(1, b"x") + record(2, b"x"),
            *[record(2, b"x") + record(1, b"x")] * 2,
        ],
        "lost_bytes.warc": [
            INTACT_ARCHIVE[: OFFSETS[5] - 9] + INTACT_ARCHIVE[OFFSETS[5] - 6 :],
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
        ],
        "lost_record.warc": [
            INTACT_ARCHIVE,
            b"".join(RECORDS[:7] + RECORDS[8:]),
            INTACT_ARCHIVE,
        ],
        "inserted.warc": [
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
            b"".join([*RECORDS[:30], record(99, b"x"), *RECORDS[30:]]),
        ],
        "copies.warc": [
            record(1, b"") + record(2, b"x") * 2,
            *[record(1, b"x") + record(2, b"x") * 2] * 2,
        ],
        "tie.warc": [INTACT_ARCHIVE, flipped(INTACT_ARCHIVE, 80), None],
        "packed.warc.gz": [
            compressed,
            gzip.compress(INTACT_ARCHIVE),
            compressed[: len(compressed) // 2],
        ],
    }
    return build_merkle_trees(
        spark,
        write_replicas(tmp_path_factory.mktemp("replicas"), files),
        SPANS,
        range_bytes=900,
    )


@pytest.fixture(scope="module")
def report(trees):
    return collect_rows(compare_replicas(trees, ["a", "b", "c"], spans=SPANS))


def test_offsets_are_correct_across_input_splits_and_each_tree_level_covers_file(trees):
    nodes = collect_rows(trees.filter("replica = 'a' AND file = 'sound.warc'"))
    assert sorted(node["start"] for node in nodes if node["depth"] == 3) == OFFSETS[:-1]
    for depth in range(4):
        level_nodes = [node for node in nodes if node["depth"] == depth]
        assert [
            sum(node[column] for node in level_nodes)
            for column in ("length", "n_records")
        ] == [len(INTACT_ARCHIVE), 60]


def test_bit_flip_is_traced_to_affected_record(report):
    rows = {row["replica"]: row for row in report if row["file"] == "deep/flipped.warc"}
    assert get_findings(report, "deep/flipped.warc") == [
        ("b", "corrupt", OFFSETS[17]),
        ("c", "corrupt", OFFSETS[59]),
    ]
    assert (rows["b"]["target_uri"], rows["b"]["length"]) == (
        "http://example.org/17",
        len(RECORDS[17]),
    )
    assert rows["b"]["repair_from"] in "ac" and (
        rows["a"]["status"],
        rows["a"]["n_records"],
    ) == ("intact", 60)
    assert [row["status"] for row in report if row["file"] == "sound.warc"] == [
        "intact"
    ] * 3


def test_detects_missing_unexpected_and_reordered_records(report):
    assert get_findings(report, "mark.warc") == [
        ("a", "corrupt", OFFSETS[8]),
        ("a", "missing", OFFSETS[9]),
    ]
    assert get_findings(report, "cut.warc") == [
        ("c", "corrupt", OFFSETS[58]),
        ("c", "missing", OFFSETS[59]),
    ]
    assert get_findings(report, "longer.warc") == [("a", "unexpected", OFFSETS[60])]
    assert get_findings(report, "tail.warc") == [("a", "corrupt", OFFSETS[59])]
    assert get_findings(report, "swapped.warc") == [
        ("a", "moved", 0),
        ("a", "moved", len(record(1, b"x"))),
    ]


def test_intact_records_shifted_by_deletion_or_insertion_produce_one_finding(report):
    def get_finding_details(file):
        rows = [
            row for row in report if row["file"] == file and row["status"] != "intact"
        ]
        return sorted(
            (
                row["status"],
                row["offset"],
                row["n_records"],
                row["shift"],
                row["target_uri"],
            )
            for row in rows
        )

    inserted_length = len(record(99, b"x"))
    assert get_finding_details("lost_bytes.warc") == [
        ("corrupt", OFFSETS[4], 1, None, "http://example.org/4"),
        ("moved", OFFSETS[5] - 3, 55, -3, None),
    ]
    assert get_finding_details("lost_record.warc") == [
        ("missing", OFFSETS[7], 1, None, "http://example.org/7"),
        ("moved", OFFSETS[7], 52, -len(RECORDS[7]), None),
    ]
    assert get_finding_details("inserted.warc") == [
        ("moved", OFFSETS[30] + inserted_length, 30, inserted_length, None),
        ("unexpected", OFFSETS[30], 1, None, "http://example.org/99"),
    ]
    assert [status for status, *_ in get_finding_details("copies.warc")] == [
        "corrupt",
        *["missing"] * 2,
        *["unexpected"] * 2,
    ]


def test_detects_recompressed_and_truncated_gzip_files(report):
    findings = get_findings(report, "packed.warc.gz")
    assert ("b", "corrupt", 0) in findings and any(
        replica == "c" for replica, _, _ in findings
    )


def test_tie_is_disputed_without_trusted_replica(trees, report):
    assert get_findings(report, "tie.warc") == [
        ("a", "disputed", 0),
        ("b", "disputed", 0),
        ("c", "absent", None),
    ]
    trusted_report = collect_rows(
        compare_replicas(trees, ["a", "b"], trusted="b", spans=SPANS)
    )
    assert get_findings(trusted_report, "tie.warc") == [("a", "corrupt", 0)]


def test_skips_subtrees_with_matching_hashes(trees, report):
    tampered_trees = trees.filter(
        f"NOT (replica = 'a' AND depth = 3 AND start = {OFFSETS[40]})"
    )
    tampered_report = collect_rows(
        compare_replicas(tampered_trees, ["a", "b", "c"], spans=SPANS)
    )
    assert all(
        get_findings(tampered_report, file) == get_findings(report, file)
        for file in ("sound.warc", "deep/flipped.warc")
    )


@pytest.mark.parametrize("compress", [True, False])
def test_written_warc_files_parse_using_content_length(spark, tmp_path, compress):
    pages = [
        (1, "http://example.org/é", "<p>ü</p>", 0),
        (None, None, None, 0),
        (3, "a\r\nb", "", 0),
    ]
    pages += [(4, "http://example.org/long", "WARC/1.1\r\n\r\n" + "x" * 300_000, 0)] * 2
    write_warc(
        build_warc_records(make_df(spark, pages, PAGE_SCHEMA).coalesce(1), NOON),
        str(tmp_path / "out"),
        3,
        compress,
    )
    paths = sorted((tmp_path / "out").glob("0*"))
    assert [path.name for path in paths] == [
        f"00000{n}.warc" + ".gz" * compress for n in (0, 1)
    ]
    data = b"".join(
        gzip.decompress(path.read_bytes()) if compress else path.read_bytes()
        for path in paths
    )
    parsed = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1)
            for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        length = int(fields["Content-Length"])
        parsed.append(
            (fields["WARC-Date"], fields["WARC-Target-URI"], data[:length].decode())
        )
        data = data[length + 4 :]
    uris = [
        "http://example.org/é",
        "about:blank",
        "a%0D%0Ab",
        *["http://example.org/long"] * 2,
    ]
    assert parsed == [
        ("2024-05-01T12:00:00Z", uri, page[2] or "") for uri, page in zip(uris, pages)
    ]


def test_empty_replicas_produce_empty_report(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in "ab"}
    for replica_dir in replicas.values():
        write_warc(
            build_warc_records(make_df(spark, [], PAGE_SCHEMA), NOON), replica_dir
        )
    assert collect_rows(audit_replicas(spark, replicas)) == []
