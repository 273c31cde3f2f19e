"""Read the flat telemetry archive and extract cleaned, deduplicated events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendprint import schemas
from lendprint.functions.clock import day_period, minute_of_day, second_of_day
from lendprint.functions.geo import overflows_e4, to_e3, to_e4
from lendprint.functions.labels import (
    bucket_category,
    carrier_bucket,
    normalize_page,
    extract_url_token,
)
from lendprint.functions.values import blank_to_null, finite
from lendprint.operators.frames import (
    coalesce_aliases,
    conform_schema,
    project,
    require_columns,
)
from lendprint.vocabulary import BRANDS, FIELD_SPELLINGS, PAGES

_CLEANERS = {"string": blank_to_null, "double": finite}

# SQL expressions for all event columns: source columns (with '' and non-finite numbers as null) and derived columns.
EVENT_COLUMNS = {
    **{
        name: _CLEANERS.get(sql_type, str)(name)
        for name, sql_type in schemas.REQUEST.items()
    },
    "event_id": "event_id",
    "day_period": day_period("updated_at"),
    "minute_of_day": minute_of_day("updated_at"),
    "second_of_day": second_of_day("updated_at"),
    "token": extract_url_token("url"),
    "page": normalize_page(extract_url_token("url")),
    "page_bucket": bucket_category(normalize_page(extract_url_token("url")), PAGES),
    "brand_bucket": bucket_category("brand", BRANDS),
    "carrier_bucket": f"IF(carrier != '', {carrier_bucket('carrier')}, NULL)",
    "os_text": blank_to_null("os_version", "nan"),
    "locale_text": blank_to_null("locale", "nan"),
    "has_lat": f"{finite('latitude')} IS NOT NULL",
    "has_lon": f"{finite('longitude')} IS NOT NULL",
    "lat_e4": to_e4("latitude"),
    "lon_e4": to_e4("longitude"),
    "lat_e3": to_e3("latitude"),
    "lon_e3": to_e3("longitude"),
}
IS_OFF_GRID = f"{overflows_e4('latitude')} OR {overflows_e4('longitude')}"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet archive, resolving column aliases from the source documents to their canonical names.

    A missing required column is an error; missing optional columns are filled with null.
    """
    df = coalesce_aliases(spark.read.parquet(path), FIELD_SPELLINGS)
    extra_required = ["longitude"] if "latitude" in df.columns else []
    require_columns(
        df,
        [*schemas.REQUIRED_REQUEST_COLUMNS, *extra_required],
        f"The telemetry at {path}",
    )
    return conform_schema(df, schemas.REQUEST)


def select_event_columns(requests: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given ``EVENT_COLUMNS`` without deduplicating."""
    return project(requests, [], {name: EVENT_COLUMNS[name] for name in columns})


def distinct_events(requests: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per ``event_id``, with the given ``EVENT_COLUMNS``.

    Rows with the same ID are exact duplicates, so only the requested columns are read and shuffled, and each task
    deduplicates locally before the shuffle.
    """
    return select_event_columns(requests, ["event_id", *columns]).distinct()


def off_grid_events(requests: DataFrame) -> DataFrame:
    """Return events with a coordinate that overflows the integer grid.

    They still count as location data for their device, but produce no grid point.
    """
    return distinct_events(
        requests.filter(IS_OFF_GRID), ["user_id", "device", "latitude", "longitude"]
    )
