"""Helpers for building synthetic WARC replicas and inspecting their audit reports."""

SPANS = (4096, 512)


def record(record_id, payload):
    header = f"WARC/1.0\r\nWARC-Target-URI: http://example.org/{record_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def flipped(data, offset, mask=1):
    return data[:offset] + bytes([data[offset] ^ mask]) + data[offset + 1 :]


def write_replicas(root, files):
    for name, versions in files.items():
        for replica, content in zip("abc", versions):
            if content is not None:
                path = root / replica / name
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(content)
    return {replica: str(root / replica) for replica in "abc"}


def get_findings(report, file_name):
    rows = [
        row for row in report if row["file"] == file_name and row["status"] != "intact"
    ]
    return sorted((row["replica"], row["status"], row["offset"]) for row in rows)
