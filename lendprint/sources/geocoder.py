"""Reverse geocoding, either by calling a service from executors with rate limiting and retries, or from a response log.

Both add to each point its ``address`` as JSON bytes, a ``status`` ('fetched', 'no_address' or 'failed'), the
number of ``attempts`` and, if they all failed, the last ``error``.
"""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from lendprint.functions.json_text import parse_object
from lendprint.functions.sql import to_ddl
from lendprint.operators.frames import aggregate, project
from lendprint.sources.addresses import POINT_COLUMNS

# Takes a latitude and a longitude in degrees. Returns the address, or None if the point has none; raises on failure.
Geocoder = Callable[[float, float], Mapping | None]

RESPONSE_SCHEMA = {
    "address": "binary",
    "status": "string",
    "attempts": "bigint",
    "error": "string",
}
_ARROW_RESPONSE_SCHEMA = pa.schema(
    zip(RESPONSE_SCHEMA, (pa.binary(), pa.string(), pa.int64(), pa.string()))
)
# The backoff delay stops doubling after this many failures.
_MAX_BACKOFF_EXPONENT = 6


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit and retry settings: ``connections`` tasks share a limit of ``calls_per_second``.

    After ``max_attempts`` failures, a point is deferred to the next run. None retries indefinitely.
    """

    connections: int = 4
    calls_per_second: float = 1.0
    max_attempts: int | None = 5


def http_geocoder(
    url_template: str, user_agent: str, timeout_seconds: float = 10.0
) -> Geocoder:
    """Build a geocoder for a URL template with ``{lat}`` and ``{lon}``, reading ``address`` from the JSON response."""

    def geocode(lat: float, lon: float) -> Mapping | None:
        url = url_template.format(lat=f"{lat:.4f}", lon=f"{lon:.4f}")
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return json.load(response).get("address")

    return geocode


def reverse_geocode(
    points: DataFrame, geocoder: Geocoder, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Add the geocoder response to each point, retrying failed calls with exponential backoff.

    Write the result before using it: every evaluation calls the service again.
    """
    base_delay_seconds = policy.connections / policy.calls_per_second
    max_attempts = policy.max_attempts

    def geocode_with_retries(lat_e4: int, lon_e4: int) -> dict:
        last_error = None
        for attempt in count(1) if max_attempts is None else range(1, max_attempts + 1):
            time.sleep(
                base_delay_seconds * 2 ** min(attempt - 1, _MAX_BACKOFF_EXPONENT)
            )
            try:
                address = geocoder(lat_e4 / 1e4, lon_e4 / 1e4)
            except Exception as exc:
                last_error = repr(exc)
                continue
            if address is None:
                return {"status": "no_address", "attempts": attempt}
            return {
                "address": json.dumps(address).encode(),
                "status": "fetched",
                "attempts": attempt,
            }
        return {"status": "failed", "attempts": max_attempts, "error": last_error}

    def geocode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                geocode_with_retries(**point)
                for point in batch.select(POINT_COLUMNS).to_pylist()
            ]
            responses = pa.RecordBatch.from_pylist(rows, _ARROW_RESPONSE_SCHEMA)
            yield pa.record_batch(
                [*batch.columns, *responses.columns],
                names=[*batch.column_names, *RESPONSE_SCHEMA],
            )

    repartitioned_df = points.repartition(policy.connections, *POINT_COLUMNS)
    return repartitioned_df.mapInArrow(
        geocode_batches, f"{points.schema.toDDL()}, {to_ddl(RESPONSE_SCHEMA)}"
    )


def recorded_answers(points: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each point to its response from a log of ``(reply_id, point, attempt, error, address)``.

    Uses the first response with no error and a valid JSON object, regardless of its attempt number, and falls back to
    the last response. ``attempts`` and ``error`` come from that response, or are 0 and null for points not in the log.
    """
    is_success = f"IF(error IS NULL, {parse_object('address')} IS NOT NULL, false)"
    outcome_aggs = {
        "answer": f"min(IF({is_success}, struct(attempt, reply_id, address), NULL))",
        "last": "max(struct(attempt, reply_id, error))",
    }
    response_exprs = {
        "address": "binary(answer.address)",
        "status": "IF(answer IS NULL, 'failed', 'fetched')",
        "attempts": "coalesce(answer.attempt, last.attempt, 0)",
        "error": "IF(answer IS NULL, last.error, NULL)",
    }
    outcomes = aggregate(
        replies.join(points, POINT_COLUMNS, "left_semi"), POINT_COLUMNS, outcome_aggs
    )
    return project(
        points.join(outcomes, POINT_COLUMNS, "left"), points.columns, response_exprs
    )
