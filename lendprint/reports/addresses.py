"""Profiling reports for the address cache."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.features.places import ADDRESS_FLAG_EXPRS
from lendprint.functions.sql import is_one_of
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize
from lendprint.sources.addresses import decode_addresses
from lendprint.vocabulary import ADDRESS_KEYS


def build_address_flags(addresses: DataFrame) -> DataFrame:
    """Return each entry's top-level keys and seven address flags. Undecodable entries have no keys and no flags set."""
    key_exprs = {
        "decoded": "address_keys IS NOT NULL",
        "address_keys": "coalesce(address_keys, array())",
    }
    return project(
        decode_addresses(addresses),
        ["entry_id", "lat_long"],
        {**key_exprs, **ADDRESS_FLAG_EXPRS},
    )


def count_address_keys(addresses: DataFrame) -> DataFrame:
    """Return the count and fraction of decodable entries that contain each top-level key."""
    # Append a null sentinel key to each decodable entry so that the same pass also counts the entries.
    keys = decode_addresses(addresses).selectExpr(
        "explode(array_append(address_keys, NULL)) AS address_key"
    )
    counts = materialize(
        aggregate(keys, ["address_key"], {"n_entries": "count(*)"}), "address_keys"
    )
    n_decoded = (
        counts.filter("address_key IS NULL").selectExpr("max(n_entries)").scalar()
    )
    shares = counts.filter("address_key IS NOT NULL").withColumn(
        "entry_share", counts["n_entries"] / n_decoded
    )
    return with_columns(shares, {"is_flag": is_one_of("address_key", ADDRESS_KEYS)})
