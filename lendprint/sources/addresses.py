"""Cached reverse geocoding results and the gazetteer of known places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lendprint import schemas
from lendprint.functions.geo import parse_lat_long, to_e4
from lendprint.functions.json_text import decode_utf8, parse_object
from lendprint.functions.sql import all_not_null
from lendprint.operators.frames import (
    aggregate,
    conform_schema,
    project,
    require_columns,
    with_columns,
)

POINT_COLUMNS = ["lat_e4", "lon_e4"]
IS_USABLE = all_not_null(*POINT_COLUMNS, "address_keys")
_ROW_BITS = 36


def read_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Read an address table from Parquet. If ``entry_id`` is missing, generate it in file name and row order."""
    addresses = spark.read.parquet(path)
    require_columns(addresses, ["lat_long", "address"], f"The address table at {path}")
    if "entry_id" not in map(str.lower, addresses.columns):
        rows = project(
            addresses,
            ["lat_long", "address"],
            {"file": "_metadata.file_path", "row": "_metadata.row_index"},
        )
        numbered_files = with_columns(
            rows.select("file").distinct(),
            {"file_no": "row_number() OVER (ORDER BY file) - 1L"},
        )
        entry_id_column = {"entry_id": f"shiftleft(file_no, {_ROW_BITS}) + row"}
        addresses = with_columns(
            rows.join(broadcast(numbered_files), "file"), entry_id_column
        )
    return conform_schema(addresses, schemas.ADDRESS)


def decode_addresses(
    addresses: DataFrame, points: DataFrame | None = None
) -> DataFrame:
    """Add each entry's coordinates, ``address_text`` and distinct top-level ``address_keys`` in stored order.

    The keys are null unless the address is valid UTF-8 containing a single JSON object. If ``points`` is given, only
    entries at those coordinates are parsed and returned.
    """
    with_coordinates = with_columns(
        addresses, dict(zip(POINT_COLUMNS, parse_lat_long("lat_long")))
    )
    if points is not None:
        with_coordinates = with_coordinates.join(points, POINT_COLUMNS, "left_semi")
    decoded_addresses = with_columns(
        with_coordinates, {"address_text": decode_utf8("address")}
    )
    # Use a generator, because Spark would inline a plain expression into every filter on it and reparse each address.
    keys_expr = (
        f"explode(array(array_distinct(map_keys({parse_object('address_text')}))))"
    )
    return with_columns(decoded_addresses, {"address_keys": keys_expr})


def build_address_index(
    decoded_addresses: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per point, with the ``entry_id`` and requested ``columns`` of its first usable entry."""
    first_entries = aggregate(
        decoded_addresses.filter(IS_USABLE),
        POINT_COLUMNS,
        {"entry": f"min_by(struct({', '.join(['entry_id', *columns])}), entry_id)"},
    )
    return first_entries.selectExpr(*POINT_COLUMNS, "entry.*")


def gazetteer_places(gazetteer: DataFrame) -> DataFrame:
    """Return the places that have coordinates, as ``(place_id, lat_e4, lon_e4, address_text)``."""
    columns = {
        "lat_e4": to_e4("latitude"),
        "lon_e4": to_e4("longitude"),
        "address_text": "address",
    }
    return project(gazetteer, ["place_id"], columns).filter(
        all_not_null(*POINT_COLUMNS)
    )
