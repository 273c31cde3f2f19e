"""Test audits of corrupted gzip-compressed WARC replicas. All corruption is synthetic."""

import gzip
import random
from collections import Counter
from itertools import accumulate

import pytest

from lendprint.llm.fixity import audit_replicas, build_merkle_trees, compare_replicas
from lendprint.llm.warc import scan_records, write_warc
from tests.llm.replicas import SPANS, get_findings, flipped, record, write_replicas
from tests.llm.support import random_text
from tests.support import collect_rows

RECORDS = [record(index, random_text(index, 30).encode()) for index in range(100)]
MEMBERS = [gzip.compress(record_bytes, mtime=0) for record_bytes in RECORDS]
OFFSETS = list(accumulate(map(len, MEMBERS), initial=0))
PACKED = b"".join(MEMBERS)
STREAM = gzip.compress(b"".join(RECORDS), mtime=0)
TRUNCATED_GZIP = PACKED[: OFFSETS[50] + 30]

# File contents for each scenario, as [trusted replica, mirror].
REPLICA_PAIRS = {
    "trusted_cut": [TRUNCATED_GZIP, PACKED],
    "trusted_stream_cut": [STREAM[:5000], STREAM],
    "cut_between_members": [PACKED[: OFFSETS[99]], PACKED],
    "both_cut": [TRUNCATED_GZIP, TRUNCATED_GZIP],
    "cut_apart": [TRUNCATED_GZIP, PACKED[: OFFSETS[52] + 30]],
    "both_unreadable": [b"no gzip", b"nor this"],
    "both_empty": [b"", b""],
    "one_byte": [PACKED, flipped(PACKED, OFFSETS[10] + 40)],
    "checksum": [flipped(PACKED, OFFSETS[21] - 6), PACKED],
    "unchecked_header": [PACKED, flipped(PACKED, OFFSETS[30] + 5)],
    "first_byte": [flipped(PACKED, 0), PACKED],
    "emptied": [b"", PACKED],
    "order_mark": [
        STREAM,
        gzip.compress("\ufeff".encode() + b"".join(RECORDS), mtime=0),
    ],
    "_hidden [1]%20é": [PACKED, flipped(PACKED, OFFSETS[99])],
    "zeroed": [
        PACKED[: OFFSETS[5] + 9]
        + bytes(OFFSETS[8] - OFFSETS[5])
        + PACKED[OFFSETS[8] + 9 :],
        PACKED,
    ],
    "lost_bytes": [PACKED[: OFFSETS[70] + 20] + PACKED[OFFSETS[70] + 23 :], PACKED],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    replicas = write_replicas(
        tmp_path_factory.mktemp("pairs"),
        {f"{name}.warc.gz": REPLICA_PAIRS[name] for name in REPLICA_PAIRS},
    )
    trees = build_merkle_trees(
        spark, {name: replicas[name] for name in "ab"}, SPANS, range_bytes=1500
    )
    return collect_rows(compare_replicas(trees, ["a", "b"], trusted="a", spans=SPANS))


def missing(start, end):
    return [("a", "missing", offset) for offset in OFFSETS[start:end]]


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "trusted_cut": [("a", "corrupt", OFFSETS[50]), *missing(51, 100)],
        "trusted_stream_cut": [("a", "corrupt", 0)],
        "cut_between_members": [
            ("a", "disputed", OFFSETS[99]),
            ("b", "disputed", OFFSETS[99]),
        ],
        "both_cut": [
            ("a", "unreadable", OFFSETS[50]),
            ("b", "unreadable", OFFSETS[50]),
        ],
        "cut_apart": [
            ("a", "corrupt", OFFSETS[50]),
            *missing(51, 52),
            ("b", "unreadable", OFFSETS[52]),
        ],
        "both_unreadable": [("a", "unreadable", 0), ("b", "unreadable", 0)],
        "both_empty": [("a", "unreadable", 0), ("b", "unreadable", 0)],
        "one_byte": [("b", "corrupt", OFFSETS[10])],
        "checksum": [("a", "corrupt", OFFSETS[20])],
        "unchecked_header": [("b", "corrupt", OFFSETS[30])],
        "first_byte": [("a", "corrupt", 0)],
        "emptied": [("a", "corrupt", 0), *missing(1, 100)],
        "order_mark": [("b", "corrupt", 0)],
        "_hidden [1]%20é": [("b", "corrupt", OFFSETS[99])],
        "zeroed": [("a", "corrupt", OFFSETS[5]), *missing(6, 9)],
        "lost_bytes": [("a", "corrupt", OFFSETS[70]), ("a", "moved", OFFSETS[71] - 3)],
    }.items(),
)
def test_corrupt_members_are_never_authoritative_and_do_not_mask_later_records(
    report, name, expected
):
    assert get_findings(report, f"{name}.warc.gz") == expected
    intact_replicas = {
        row["replica"]
        for row in report
        if row["file"] == f"{name}.warc.gz" and row["status"] == "intact"
    }
    assert intact_replicas == {"a", "b"} - {replica for replica, _, _ in expected}


def test_corrupt_member_is_reported_with_metadata_from_intact_replica(report):
    (row,) = (
        row
        for row in report
        if row["file"] == "checksum.warc.gz" and row["replica"] == "a"
    )
    metadata = [
        row[column] for column in ("target_uri", "length", "repair_from", "readable")
    ]
    assert metadata == ["http://example.org/20", len(MEMBERS[20]), "b", False]


def test_random_corruption_findings_match_bytewise_comparison(spark, tmp_path):
    rng, files = random.Random(1), {}
    for file_index in range(25):
        copies = [bytearray(PACKED) for _ in "abc"]
        for member_index in rng.sample(range(100), rng.choice([0, 1, 4, 30])):
            rng.choice(copies)[
                rng.randrange(*OFFSETS[member_index : member_index + 2])
            ] ^= rng.randint(1, 255)
        files[f"{file_index}.warc.gz"] = copies
    report = collect_rows(audit_replicas(spark, write_replicas(tmp_path, files)))
    for name, copies in files.items():
        mismatches = [
            (replica, offset)
            for replica, copy in zip("abc", copies)
            for offset, member in zip(OFFSETS, MEMBERS)
            if not copy.startswith(member, offset)
        ]
        assert (
            sorted(
                (replica, offset) for replica, _, offset in get_findings(report, name)
            )
            == mismatches
        )


@pytest.mark.parametrize("range_bytes", [97, 1000])
def test_byte_range_starting_inside_nested_gzip_adds_no_records(
    spark, tmp_path, range_bytes
):
    members = [
        *MEMBERS[:3],
        gzip.compress(record(3, PACKED[: OFFSETS[20]]), compresslevel=0),
        *MEMBERS[4:9],
    ]
    replicas = write_replicas(tmp_path, {"nested.warc.gz": [b"".join(members)]})
    rows = collect_rows(
        scan_records(spark, {"a": replicas["a"]}, range_bytes).orderBy("start")
    )
    assert [(row["length"], row["readable"]) for row in rows] == [
        (len(member), True) for member in members
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records = (
        spark.range(4, numPartitions=4)
        .filter("id > 0")
        .selectExpr("repeat('x', 1 << 8 * int(id)) AS record")
    )
    write_warc(records, str(tmp_path / "a"))
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in sorted(tmp_path.glob("a/0*"))
    ]
    assert [len(content.rstrip()) for content in decompressed] == [2**8, 2**16, 2**24]
    assert Counter(
        row["readable"]
        for row in collect_rows(scan_records(spark, {"a": str(tmp_path / "a")}))
    ) == {True: 4}
    with pytest.raises(FileExistsError):
        write_warc(records, str(tmp_path / "a"))
