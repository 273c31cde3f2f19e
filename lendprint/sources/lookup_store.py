"""An indexed copy of the archive, for looking up a few applicants' telemetry without a full scan.

Each event has one storage key (``shelf``): its device or, if it has none, its user. Events are bucketed and sorted by
this key, and a small index maps each user to their keys. These cover exactly the user's own events and all events on
their devices. Within a key, events are sorted by user ID hash (``owner``), so looking up a user's own events is fast
even on a device shared by thousands of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint import schemas
from lendprint.operators.frames import project, with_columns
from lendprint.scratch import materialize
from lendprint.sources.keyed_table import KeyedTable
from lendprint.sources.requests import select_event_columns

STORAGE_KEY = (
    "IF(device != '', 'device ' || device, 'user ' || coalesce(string(user_id), ''))"
)
_LOOKUP_KEY_EXPRS = {"shelf": STORAGE_KEY, "owner": "xxhash64(bigint(user_id))"}


class LookupStore:
    """A persistent event store at ``path`` that later runs can reopen."""

    def __init__(self, spark: SparkSession, path: str):
        event_schema = {"shelf": "string", "owner": "bigint", **schemas.REQUEST}
        index_schema = {"user_id": "bigint", "shelf": "string", "device": "string"}
        self._events = KeyedTable(
            spark, f"{path}/events", event_schema, [*_LOOKUP_KEY_EXPRS, "event_id"]
        )
        self._index = KeyedTable(
            spark, f"{path}/shelves", index_schema, ["user_id", "shelf"]
        )

    def add(self, requests: DataFrame) -> None:
        """Upsert the cleaned, deduplicated events from ``requests``. This operation is idempotent."""
        self._events.upsert(
            with_columns(
                select_event_columns(requests, schemas.REQUEST), _LOOKUP_KEY_EXPRS
            ),
            drop_copies=True,
        )
        index_entries = project(
            requests,
            ["user_id"],
            {"shelf": STORAGE_KEY, "device": "nullif(device, '')"},
        )
        self._index.upsert(index_entries.filter("user_id IS NOT NULL").distinct())

    def shelves_of(self, users: DataFrame) -> DataFrame:
        """Return the materialized ``(user_id, shelf, device)`` index entries for the given users."""
        return materialize(self._index.matching(users), "shelves")

    def fetch_shelves(self, storage_keys: DataFrame) -> DataFrame:
        return self._events.matching(storage_keys).drop(*_LOOKUP_KEY_EXPRS)

    def fetch_users(self, users: DataFrame) -> DataFrame:
        """Return the users' own events and all other events on their devices, without duplicates."""
        return self.fetch_shelves(self.shelves_of(users))

    def fetch_own(self, users: DataFrame) -> DataFrame:
        """Return the users' own distinct events, including those with no device."""
        lookup_keys = with_columns(
            self.shelves_of(users), {"owner": _LOOKUP_KEY_EXPRS["owner"]}
        )
        return project(
            self._events.matching(lookup_keys, len(_LOOKUP_KEY_EXPRS)), schemas.REQUEST
        )

    def fetch_devices(self, devices: DataFrame) -> DataFrame:
        """Return all distinct events on the given devices, regardless of user."""
        return self.fetch_shelves(
            project(devices, [], {"shelf": "'device ' || device"})
        )
