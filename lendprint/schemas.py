"""Column names and SQL types of the input tables."""

EVENT = {
    "event_id": "string",
    "user_id": "bigint",
    "device": "string",
    "updated_at": "timestamp_ntz",
    "url": "string",
    "build": "double",
    "brand": "string",
    "os_version": "string",
    "locale": "string",
    "carrier": "string",
    "platform": "string",
    "battery": "double",
    "battery_state": "string",
    "pin_or_fingerprint_set": "string",
    "memory_used": "double",
    "memory_total": "double",
    "disk_total": "double",
    "disk_available": "double",
    "speed": "double",
    "altitude": "double",
    "latitude": "double",
    "longitude": "double",
}

# An archived request is an event plus the timestamp of the load that first ingested it.
REQUEST = {**EVENT, "archived_at": "timestamp_ntz"}

# Telemetry missing any of these columns is rejected. Other missing columns are read as null.
REQUIRED_REQUEST_COLUMNS = (
    "event_id",
    "user_id",
    "device",
    "updated_at",
    "url",
    "build",
    "brand",
    "os_version",
    "locale",
)

DOCUMENT_LINE = {"line_id": "bigint", "export_file": "string", "doc": "string"}

TARGET = {
    "user_id": "bigint",
    "decided_at": "timestamp_ntz",
    "profitable": "int",
    "profit": "double",
    "channel": "string",
}

ADDRESS = {"entry_id": "bigint", "lat_long": "string", "address": "binary"}
