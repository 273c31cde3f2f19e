"""Drop and annotate stored rows by file and row index, so that wide rows are never shuffled.

Joining against a large lookup table would shuffle every text. Instead, the lookup is grouped by file, encoded as bitmaps
when rows are only dropped, and the files are scanned in passes that each broadcast a bounded part of the lookup.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    expr,
    getbit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from lendprint.llm.tasks import unique_column_name
from lendprint.operators.frames import aggregate, union_all, with_columns
from lendprint.scratch import materialize
from lendprint.session import Limit

# Maximum bytes broadcast per scan pass. With bitmaps, this covers thousands of files.
MAX_PASS_BYTES = Limit("spark.lendprint.maxWaveBytes", 32 << 20)

_BITMAP_ROWS = 32_768
_BYTES_PER_ENTRY = 64
# Plan nodes that emit each row of a file at most once, and the same rows on every run.
_ROW_WISE_PLAN_NODES = ("LogicalRelation", "Project", "Filter", "SubqueryAlias")


class PositionedRows:
    """The ``rows`` of a DataFrame with their ``position``, a struct of ``file`` and ``row``.

    The input is materialized first unless it is a Parquet scan with only filters and projections.
    """

    def __init__(self, df: DataFrame):
        df = df if _is_parquet_scan(df) else materialize(df, "stored_rows")
        metadata = df.metadataColumn("_metadata")
        self._name = unique_column_name(df, "_position")
        position = struct(
            xxhash64(metadata["file_path"]).alias("file"),
            metadata["row_index"].alias("row"),
        )
        self.rows, self.position = df.withColumn(self._name, position), col(self._name)

    def without(self, positions_df: DataFrame) -> DataFrame:
        """Drop the rows at the given ``(file, row)`` positions."""
        aggregations = {
            "value": f"bitmap_construct_agg(row % {_BITMAP_ROWS})",
            "n_bytes": str(_BITMAP_ROWS // 8),
        }
        bitmaps_df = aggregate(
            positions_df, ["file", f"row div {_BITMAP_ROWS} AS slot"], aggregations
        )

        def drop_marked_rows(df: DataFrame, bitmap: Column) -> DataFrame:
            bit_index = (self.position["row"] % _BITMAP_ROWS).cast("int")
            byte = conv(
                F.hex(substring(bitmap, shiftright(bit_index, 3) + 1, 1)), 16, 10
            ).cast("int")
            return df.filter(bitmap.isNull() | (getbit(byte, bit_index % 8) == 0))

        return self._join(bitmaps_df, _BITMAP_ROWS, drop_marked_rows)

    def with_column(self, name: str, values_df: DataFrame) -> DataFrame:
        """Add a column with the ``value`` given for each ``(file, row)``, or null for unmatched rows."""
        lookup_df = values_df.selectExpr(
            "file",
            "row AS slot",
            "value",
            "octet_length(to_json(struct(value))) AS n_bytes",
        )
        return self._join(lookup_df, 1, lambda df, value: df.withColumn(name, value))

    def _join(
        self,
        lookup_df: DataFrame,
        rows_per_slot: int,
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Broadcast-join rows to their slot's value and apply ``transform``. Multiple passes are materialized in turn."""
        lookup_df = materialize(
            with_columns(lookup_df, {"n_bytes": f"n_bytes + {_BYTES_PER_ENTRY}"}),
            "row_notes",
        )
        temp_col = unique_column_name(self.rows, "_note")
        entry = col(temp_col)
        file = self.position["file"]
        slot = expr(f"{self._name}.row div {rows_per_slot}")

        def join_pass(scan_pass: _ScanPass) -> DataFrame:
            pass_lookup_df = lookup_df.filter(
                scan_pass.holds(col("file"), col("slot"))
            ).select(struct("*").alias(temp_col))
            join_condition = (file == entry["file"]) & (slot == entry["slot"])
            joined_df = self.rows.filter(scan_pass.holds(file, slot)).join(
                broadcast(pass_lookup_df), join_condition, "left"
            )
            return transform(joined_df, entry["value"]).drop(temp_col, self._name)

        max_bytes = MAX_PASS_BYTES.of(lookup_df.sparkSession)
        if (
            total_bytes := lookup_df.agg(F.sum("n_bytes")).first()[0] or 0
        ) <= max_bytes:
            return join_pass(_ScanPass())
        return union_all(
            [
                materialize(join_pass(scan_pass), "wave")
                for scan_pass in _plan_scan_passes(
                    lookup_df, 2 * total_bytes // max_bytes, max_bytes
                )
            ]
        )


@dataclass(frozen=True)
class _ScanPass:
    """A scan pruned to one group of files. A group with too many lookup entries is scanned once per stripe."""

    group: int = 0
    n_groups: int = 1
    stripe: int = 0
    n_stripes: int = 1

    def holds(self, file: Column, slot: Column) -> Column:
        return (pmod(file, self.n_groups) == self.group) & (
            pmod(F.hash(file, slot), self.n_stripes) == self.stripe
        )


def _plan_scan_passes(
    lookup_df: DataFrame, n_groups: int, max_bytes: int
) -> Iterator[_ScanPass]:
    bytes_by_group = dict(
        aggregate(
            lookup_df, [f"pmod(file, {n_groups})"], {"n_bytes": "sum(n_bytes)"}
        ).collect()
    )
    for group in range(n_groups):
        n_stripes = bytes_by_group.get(group, 0) // max_bytes + 1
        yield from (
            _ScanPass(group, n_groups, stripe, n_stripes) for stripe in range(n_stripes)
        )


def _is_parquet_scan(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES and node.deterministic():
        if node.children().isEmpty():
            return bool(df.inputFiles()) and node.relation().toString() == "parquet"
        node = node.children().head()
    return False
