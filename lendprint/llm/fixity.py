"""Audit the fixity (data integrity) of WARC replicas using Merkle trees.

Each replica is read once, and payloads are never shuffled. The stored bytes of each record are hashed, and the hashes
are combined over increasingly wide offset ranges, up to one root per file. Replicas are compared top-down, following
only mismatched or unreadable branches, so the comparison cost scales with the extent of the corruption.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lendprint.functions.sql import all_not_null, is_one_of, literal
from lendprint.llm.warc import RANGE_BYTES, scan_records
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.scratch import materialize, materialize_result

# Bytes covered by a node at each depth below the root. Records are children of the last level.
# Each span must divide the previous one.
TREE_LEVEL_SPANS = (1 << 26, 1 << 21, 1 << 16)

_NODE_COLUMNS = (
    "replica",
    "file",
    "depth",
    "start",
    "parent",
    "length",
    "n_records",
    "digest",
    "target_uri",
)
_CORRUPT_RANGE_AGGREGATES = {
    "broken_from": "min(broken_from)",
    "broken_to": "max(broken_to)",
}


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    spans: Sequence[int] = TREE_LEVEL_SPANS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Build a Merkle tree per file in the replica directories. Persisted trees can replace a replica in later audits.

    Each row is ``(replica, file, depth, start, parent, length, n_records, digest, target_uri, broken_from, broken_to)``
    and represents one node. Roots have depth 0, and leaves are the records from ``scan_records``. ``start`` is an
    offset in the stored file, and ``parent`` is the parent node's start. ``broken_from`` and ``broken_to`` bound any
    unreadable bytes in the subtree. The range is open-ended if the end of the file is unreadable.
    """
    if not spans or any(
        parent_span % child_span for parent_span, child_span in pairwise(spans)
    ):
        raise ValueError("Each span must divide the one before it")
    leaf_exprs = {
        "n_records": "1L",
        "broken_from": "IF(readable, NULL, start)",
        "broken_to": f"IF(readable, NULL, IF(start + length < size, start + length, {2**63 - 1}L))",
    }
    nodes = with_columns(scan_records(spark, replicas, range_bytes), leaf_exprs)
    levels = []
    for depth in range(len(spans) + 1, 0, -1):
        parent = f"start - start % {spans[depth - 2]}" if depth > 1 else "0L"
        levels.append(with_columns(nodes, {"depth": str(depth), "parent": parent}))
        children = "array_sort(collect_list(struct(start, concat_ws(':', start, length, hex(digest)) AS entry))).entry"
        parent_aggs = {
            "length": "sum(length)",
            "n_records": "sum(n_records)",
            "digest": f"unhex(sha2(concat('{depth} ', array_join({children}, ' ')), 256))",
            **_CORRUPT_RANGE_AGGREGATES,
        }
        parent_nodes = aggregate(
            levels[-1], ["replica", "file", "parent"], parent_aggs
        ).withColumnRenamed("parent", "start")
        nodes = materialize(parent_nodes, "tree_level")
    return union_all([*levels, with_columns(nodes, {"depth": "0"})]).select(
        *_NODE_COLUMNS, *_CORRUPT_RANGE_AGGREGATES
    )


def compare_replicas(
    trees: DataFrame,
    replicas: Sequence[str],
    trusted: str | None = None,
    spans: Sequence[int] = TREE_LEVEL_SPANS,
) -> DataFrame:
    """Compare Merkle trees and return one row per integrity issue or intact file in each replica.

    The columns are ``replica``, ``file``, ``status``, ``offset``, ``length``, ``n_records``, ``target_uri``,
    ``repair_from``, ``readable`` and ``shift``. Files that are ``intact`` or ``absent`` from a replica have a null
    offset. For other files, records that differ from the majority version are reported as ``corrupt``, ``missing``,
    or ``unexpected`` (most replicas have no record there). ``repair_from`` names a replica with the correct version.

    Bytes that are not ``readable`` never count as a version, regardless of how many replicas contain them, and provide
    no evidence about records they may have overwritten. If no replica has a valid version, the status is
    ``unreadable``. The ``trusted`` replica breaks ties up to the end of its file; otherwise all tied versions are
    ``disputed``.

    Valid records at the wrong offset, for example after deleted or inserted bytes, are reported as ``moved``. Records
    displaced forward by the same ``shift`` in bytes are aggregated into one row with the first record's offset. Only
    records displaced along with an exact duplicate are still listed individually. ``spans`` must match the spans used
    to build the trees.
    """
    if not replicas or trusted not in (None, *replicas):
        raise ValueError("Name the replicas, including the trusted one")
    trees = trees.filter(is_one_of("replica", replicas))
    roots = trees.filter("depth = 0")
    root_aggs = {
        "holders": "collect_set(struct(replica, length, broken_from, broken_to))",
        "differs": "min(digest) != max(digest) OR count(broken_from) > 0",
    }
    files = materialize(aggregate(roots, ["file"], root_aggs), "compared_roots")

    def find_damaged_records() -> DataFrame:
        mismatched_nodes = project(
            files.filter("differs"), ["file", "holders"], {"start": "0L"}
        )
        for depth in range(1, len(spans) + 2):
            branches = project(
                mismatched_nodes, ["file", "holders"], {"parent": "start"}
            )
            children = trees.filter(f"depth = {depth}").join(
                branches, ["file", "parent"]
            )
            content_expr = "struct(digest, length, target_uri, broken_from IS NULL AS readable) AS content"
            version_aggs = {"versions": f"collect_set(struct(replica, {content_expr}))"}
            node_versions = aggregate(
                children, ["file", "holders", "start"], version_aggs
            )
            is_mismatch = """size(versions) < size(holders) OR size(array_distinct(versions.content)) > 1
                OR array_contains(versions.content.readable, false)"""
            mismatched_nodes = materialize(
                node_versions.filter(is_mismatch), "suspects"
            )
        return _build_findings(_compare_to_consensus(mismatched_nodes, trusted))

    findings = materialize_result(
        trees.sparkSession, find_damaged_records, "damaged_records"
    )
    intact_roots = roots.join(
        findings.select("replica", "file").distinct(), ["replica", "file"], "left_anti"
    )
    intact_files = project(
        intact_roots, ["replica", "file", "length", "n_records"], {"status": "'intact'"}
    )
    missing_replica_expr = f"explode(array_except(array({', '.join(map(literal, replicas))}), holders.replica))"
    absent_files = project(
        files, ["file"], {"replica": missing_replica_expr, "status": "'absent'"}
    )
    absent_files = absent_files.join(
        aggregate(intact_roots, ["file"], {"repair_from": "min(replica)"}),
        "file",
        "left",
    )
    return union_all([findings, intact_files, absent_files])


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], trusted: str | None = None
) -> DataFrame:
    """Build Merkle trees for the replica directories and compare them with ``compare_replicas``."""
    return compare_replicas(
        build_merkle_trees(spark, replicas), list(replicas), trusted
    )


def _compare_to_consensus(
    mismatched_nodes: DataFrame, trusted: str | None
) -> DataFrame:
    """Return rows where a replica's ``content`` is ``disputed`` or differs from the ``expected`` consensus version.

    The absence of a record also counts as a version. Versions are ranked by vote count first. Ties over whether a
    record should exist at an offset favor fully readable files, since corruption displaces records. The trusted replica
    is the final tiebreaker, but only up to the end of its file, which may be truncated at a record boundary.
    """
    content_expr = (
        "get(filter(versions, version -> version.replica = holder.replica), 0).content"
    )
    replica_contents = with_columns(
        mismatched_nodes,
        {
            "held": f"transform(holders, holder -> struct(holder, {content_expr} AS content))"
        },
    )
    in_corrupt_range = "nvl(start >= other.holder.broken_from AND start < other.holder.broken_to, false)"
    can_vote = f"nvl(other.content.readable, NOT {in_corrupt_range})"
    is_presence_tiebreaker = (
        "size(versions) < size(holders) AND other.holder.broken_from IS NULL"
    )
    is_trusted = (
        f"other.holder.replica = {literal(trusted)} AND start < other.holder.length"
        if trusted
        else "false"
    )
    weight = (
        f"4 * size(holders) + 2 * int({is_presence_tiebreaker}) + int({is_trusted})"
    )
    votes = f"aggregate(held, 0, (n, other) -> n + IF(other.content <=> own.content AND {can_vote}, {weight}, 0))"
    replica_votes = f"transform(held, own -> struct({votes} AS votes, own.holder.replica AS replica, own.content AS content))"
    votes_df = with_columns(replica_contents, {"ballots": replica_votes})
    ranked_df = votes_df.selectExpr(
        "*", "array_max(ballots) AS best", "inline(ballots)"
    )
    is_tie = "exists(ballots, rival -> rival.votes = best.votes AND NOT rival.content <=> best.content)"
    consensus_exprs = {
        "is_lost": "best.votes = 0",
        "expected": "IF(best.votes = 0, NULL, best.content)",
        "disputed": f"best.votes > 0 AND {is_tie}",
        "repair_from": "best.replica",
    }
    consensus_df = project(
        ranked_df, ["replica", "file", "start", "content"], consensus_exprs
    )
    return consensus_df.filter("disputed OR NOT content <=> expected")


def _find_moved_records(differences: DataFrame) -> DataFrame:
    """Find each ``record`` at exactly one wrong offset (``found_at``) in a replica's file and missing at ``due_at``."""
    undisputed_df = differences.filter("NOT disputed")
    file_keys = ["replica", "file"]
    actual_df = project(
        undisputed_df, file_keys, {"record": "content", "found_at": "start"}
    )
    expected_df = project(
        undisputed_df,
        [*file_keys, "repair_from"],
        {"record": "expected", "due_at": "start"},
    )
    offset_aggs = {
        "n": "count(1)",
        **{name: f"min({name})" for name in ("found_at", "due_at", "repair_from")},
    }
    record_offsets = aggregate(
        union_all([actual_df, expected_df]).filter("record IS NOT NULL"),
        [*file_keys, "record"],
        offset_aggs,
    )
    return record_offsets.filter(f"n = 2 AND {all_not_null('found_at', 'due_at')}")


def _build_findings(differences: DataFrame) -> DataFrame:
    """Build one finding per shift distance for moved records, and one per difference not explained by a move."""
    moves = materialize(_find_moved_records(differences), "moves")
    file_keys = ["replica", "file"]
    move_aggs = {
        "offset": "min(found_at)",
        "length": "sum(record.length)",
        "n_records": "count(1)",
        "repair_from": "min(repair_from)",
    }
    move_findings = aggregate(
        moves,
        [*file_keys, "'moved' AS status", "found_at - due_at AS shift"],
        move_aggs,
    )

    for version_col, offset_col in {
        "content": "found_at",
        "expected": "due_at",
    }.items():
        flagged_df = differences.join(
            project(moves, file_keys, {"start": offset_col, "is_moved": "true"}),
            [*file_keys, "start"],
            "left",
        )
        differences = with_columns(
            flagged_df, {version_col: f"IF(is_moved, NULL, {version_col})"}
        ).drop("is_moved")
    finding_exprs = {
        "status": """CASE WHEN disputed THEN 'disputed' WHEN content IS NULL THEN 'missing'
            WHEN is_lost THEN 'unreadable' WHEN expected IS NULL THEN 'unexpected' ELSE 'corrupt' END""",
        "offset": "start",
        "length": "coalesce(content.length, expected.length)",
        "n_records": "1L",
        "target_uri": "coalesce(expected.target_uri, content.target_uri)",
        "repair_from": "IF(disputed OR is_lost, NULL, repair_from)",
        "readable": "content.readable",
    }
    return union_all(
        [
            project(
                differences.filter("disputed OR NOT content <=> expected"),
                file_keys,
                finding_exprs,
            ),
            move_findings,
        ]
    )
