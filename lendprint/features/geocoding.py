"""Reverse geocoding from the address cache, falling back to the nearest gazetteer place."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.features.places import compute_modal_location
from lendprint.features.targets import get_target_users
from lendprint.functions.geo import format_lat_long
from lendprint.functions.sql import all_not_null
from lendprint.operators.frames import aggregate, project, union_all
from lendprint.operators.nearest import find_nearest_place
from lendprint.operators.skew import HeavyKeys, skew_join
from lendprint.scratch import materialize
from lendprint.sources.addresses import (
    POINT_COLUMNS,
    build_address_index,
    decode_addresses,
    gazetteer_places,
)
from lendprint.sources.requests import distinct_events


def add_nearest_address(points: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the ``place_id`` and ``address_text`` of the nearest gazetteer place to distinct points."""
    places = gazetteer_places(gazetteer)
    matched = materialize(find_nearest_place(points, places), "nearest")
    addresses = project(places, ["place_id", "address_text"])
    return skew_join(
        matched,
        addresses,
        ["place_id"],
        HeavyKeys.find(matched, ["place_id"]),
        ", ".join(POINT_COLUMNS),
    )


def resolve_addresses(
    requests: DataFrame, addresses: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return every visited point with its event count, address and address source (cache or gazetteer)."""
    points = aggregate(
        distinct_events(requests, POINT_COLUMNS).filter(all_not_null(*POINT_COLUMNS)),
        POINT_COLUMNS,
        {"n_events": "count(*)"},
    )
    index = build_address_index(decode_addresses(addresses), ["address_text"])
    lookup_results = materialize(points.join(index, POINT_COLUMNS, "left"), "looked_up")
    cache_misses = project(lookup_results.filter("entry_id IS NULL"), points.columns)
    matches_by_source = {
        "cache": (lookup_results.filter("entry_id IS NOT NULL"), "entry_id"),
        "gazetteer": (add_nearest_address(cache_misses, gazetteer), "place_id"),
    }
    return union_all(
        project(
            matches,
            points.columns,
            {"source": f"'{source}'", "source_id": id_col, "address": "address_text"},
        )
        for source, (matches, id_col) in matches_by_source.items()
    )


def build_geocode_backlog(
    target_list: DataFrame, requests: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the targets' modal points that are missing from the address index, with the target count for each."""
    homes = compute_modal_location(
        distinct_events(requests, ["user_id", *POINT_COLUMNS])
    ).join(get_target_users(target_list), "user_id")
    missing = (
        aggregate(homes, POINT_COLUMNS, {"n_targets": "count(*)"})
        .join(index, POINT_COLUMNS, "left")
        .filter("entry_id IS NULL")
    )
    return project(
        missing,
        POINT_COLUMNS,
        {"lat_long": format_lat_long(*POINT_COLUMNS), "n_targets": "n_targets"},
    )
