"""Jobs that backfill the address cache to prevent cache misses in feature runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lendprint import schemas
from lendprint.features.geocoding import build_geocode_backlog, add_nearest_address
from lendprint.functions.geo import format_lat_long, to_e4
from lendprint.functions.sql import all_not_null
from lendprint.operators.frames import project, union_all, with_columns
from lendprint.plans.ingest import write_quarantine
from lendprint.scratch import materialize, scratch_scope
from lendprint.sources.addresses import (
    POINT_COLUMNS,
    IS_USABLE,
    build_address_index,
    decode_addresses,
)
from lendprint.sources.geocoder import RESPONSE_SCHEMA, Geocoder
from lendprint.sources.keyed_table import KeyedTable
from lendprint.sources.tables import write_table


def upsert_address_cache(
    target_list: DataFrame,
    requests: DataFrame,
    addresses: DataFrame,
    gazetteer: DataFrame,
    output: str,
    quarantine: str,
) -> DataFrame:
    """Write a new address table deduplicated by point, adding the nearest known place for each uncached home location.

    Invalid entries are quarantined. ``action`` records whether a row was 'kept' or 'inserted', and ``source_id``
    identifies its source entry or place.
    """
    decoded = materialize(decode_addresses(addresses), "decoded")
    reason = f"IF({all_not_null(*POINT_COLUMNS)}, 'bad_address', 'bad_lat_long')"
    write_quarantine(
        project(
            decoded.filter(f"NOT {IS_USABLE}"), schemas.ADDRESS, {"reason": reason}
        ),
        quarantine,
    )

    columns = [*POINT_COLUMNS, "address_text"]
    geocoded = add_nearest_address(
        build_geocode_backlog(target_list, requests, build_address_index(decoded)),
        gazetteer,
    )
    entries = union_all(
        [
            project(
                build_address_index(decoded, ["address_text"]),
                columns,
                {"action": "'kept'", "source_id": "entry_id"},
            ),
            project(
                geocoded, columns, {"action": "'inserted'", "source_id": "place_id"}
            ),
        ]
    )
    output_exprs = {
        "entry_id": "monotonically_increasing_id()",
        "lat_long": format_lat_long(*POINT_COLUMNS),
        "address": "binary(address_text)",
    }
    return write_table(with_columns(entries, output_exprs).drop("address_text"), output)


def open_answer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a backfill's geocoder response table, which has one row per backlog point processed so far."""
    schema = {
        **dict.fromkeys(POINT_COLUMNS, "bigint"),
        "lat_long": "string",
        "n_targets": "bigint",
        **RESPONSE_SCHEMA,
    }
    return KeyedTable(spark, path, schema, POINT_COLUMNS)


def backfill_addresses(
    backlog: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    responses: KeyedTable,
    chunk_points: int = 1_000,
) -> None:
    """Geocode the output of ``build_geocode_backlog`` with ``ask`` and upsert the responses in chunks.

    An interrupted run loses at most one chunk of about ``chunk_points`` points. A rerun requests only the points
    without a response, including those for which every call failed.
    """
    with scratch_scope(responses.spark):
        unresolved = backlog.join(
            responses.read().filter("status != 'failed'"), POINT_COLUMNS, "left_anti"
        )
        hashed = with_columns(
            unresolved, {"draw": f"hash({', '.join(POINT_COLUMNS)}) + {2**31}L"}
        )
        # Sort by hash so that data skipping prunes nearly all other chunks when one is read.
        pending = materialize(hashed.sortWithinPartitions("draw"), "pending_points")
        num_chunks = -(-pending.count() // chunk_points)
        for chunk in range(num_chunks):
            low, high = (
                2**32 * boundary // num_chunks for boundary in (chunk, chunk + 1)
            )
            responses.upsert(
                ask(pending.filter(f"draw >= {low} AND draw < {high}").drop("draw"))
            )


def extend_addresses(
    addresses: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Write a new address table with the backfilled addresses appended to the existing entries."""
    next_id = addresses.selectExpr("coalesce(max(entry_id) + 1, 0)").first()[0]
    id_exprs = {"entry_id": f"{next_id}L + monotonically_increasing_id()"}
    new_entries = with_columns(responses.filter("status = 'fetched'"), id_exprs)
    return write_table(
        project(addresses, schemas.ADDRESS).union(
            project(new_entries, schemas.ADDRESS)
        ),
        output,
    )


def run_backfill_job(
    target_list: DataFrame,
    requests: DataFrame,
    addresses: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    progress: str,
    output: str,
    chunk_points: int = 1_000,
) -> DataFrame:
    """Geocode target home locations missing from ``addresses`` and write the extended table for the feature job.

    Returns the geocoder responses, which are checkpointed under ``progress`` as they arrive.
    """
    responses = open_answer_table(addresses.sparkSession, progress)
    backlog = build_geocode_backlog(
        target_list, requests, build_address_index(decode_addresses(addresses))
    )
    backfill_addresses(backlog, ask, responses, chunk_points)
    extend_addresses(addresses, responses.read(), output)
    return responses.read()


def find_address(
    addresses: DataFrame, lat: float, lon: float, geocoder: Geocoder | None = None
) -> Mapping | None:
    """Return the cached address for a coordinate, falling back to ``geocoder``, if given, on a cache miss."""
    predicate = " AND ".join(
        f"{axis} = {to_e4(f'{float(value)!r}D')}"
        for axis, value in zip(POINT_COLUMNS, (lat, lon))
    )
    cached = build_address_index(
        decode_addresses(addresses).filter(predicate), ["address_text"]
    ).first()
    if cached is not None:
        return json.loads(cached.address_text)
    return geocoder(lat, lon) if geocoder else None
