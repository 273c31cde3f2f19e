"""Generate a small dataset of edge cases. All users, devices, addresses and malformed lines are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from lendprint import schemas
from lendprint.vocabulary import ADDRESS_KEYS, FIELD_SPELLINGS, PAGES
from tests.support import write_parquet

UPLOAD_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
PLACE_SCHEMA = {
    "place_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "address": "string",
}
REPLY_SCHEMA = {
    **dict.fromkeys(["reply_id", "lat_e4", "lon_e4", "attempt"], "bigint"),
    "error": "string",
    "address": "string",
}
LEGACY_FEATURES_SCHEMA = {
    "row_id": "bigint",
    "user_id": "bigint",
    "run_date": "date",
    "total_entries": "bigint",
    "associated_devices": "bigint",
    "disk_pct": "double",
    "pin_or_fingerprint_ratio": "double",
    "latest_os_version": "double",
    "battery_state": "string",
    "median_battery": "double",
}

USERS = [-5, 0, *range(1, 46), 2**62]
SKEWED_USER_ID = 7
_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_TEXTS = {
    "url": [
        *(f"/v1/{page}" for page in PAGES),
        "/v1/qr?x=/1",
        "/v1",
        "/v1/",
        "/v1//x",
        "https://h.example/a",
        "/v1/wp",
    ],
    "brand": ["vivo", "oppo", "poco", "OPPO", "vivo ", "Other"],
    "os_version": [
        "9",
        "10",
        "8.1.0",
        "13.10",
        "13.1",
        "Android 12",
        "nan",
        "Preview",
        ".",
        "7.",
    ],
    "locale": ["en-IN", "hi-IN", "und", "nan", "e", "EN", " en", "हिं"],
    "carrier": [
        "Jio 4G",
        "airtel-jio",
        "Vi India",
        "No service",
        "!dea",
        "IDEA",
        "bsnl",
        "MTNL",
        "AirTel",
        "nan",
        " ",
    ],
    "platform": ["android"],
    "battery_state": ["charging", "full", ' a,"b"\\ ', "two\nlines", "NA"],
    "pin_or_fingerprint_set": ["yes", "no", "Yes", "yes "],
}
_NUMBERS = {
    "build": [100, 101, 205.5],
    "battery": [-1, 0, 15, 50, 50.5, 99],
    "memory_used": [1, 2, 3],
    "memory_total": [0, 8],
    "disk_total": [0, 64],
    "disk_available": [0, 10, 20],
    "speed": [-1, 0, 0.1, 7.25],
    "altitude": [-3, 12.5, 800],
}


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    requests = _requests(rng)
    tables = {
        "app_requests": (
            requests + rng.choices(requests, k=60) + requests[:1] * 200,
            schemas.REQUEST,
        ),
        "request_docs": (_make_documents(rng, requests), schemas.DOCUMENT_LINE),
        "target_list": (_make_targets(rng, requests), schemas.TARGET),
        "target_uploads": (_make_uploads(), UPLOAD_SCHEMA),
        "earlier_features": (_make_legacy_features(rng), LEGACY_FEATURES_SCHEMA),
        "address_cache": (_make_addresses(rng, requests), schemas.ADDRESS),
        "gazetteer": (_places(rng), PLACE_SCHEMA),
        "geocoder_replies": (_make_replies(rng, requests), REPLY_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(
            f"{output_dir}/{name}.parquet", rng.sample(rows, len(rows)), schema
        )
    return str(output_dir)


def _requests(rng):
    rows = []
    for row_idx in range(900):
        user_id = rng.choice([SKEWED_USER_ID, *rng.choices([None, *USERS], k=2)])
        user_idx = (
            USERS.index(user_id) if user_id is not None else rng.randrange(len(USERS))
        )
        devices = [
            f"own-{user_idx}",
            f"chain-{user_idx}",
            f"chain-{user_idx + 1}",
            f"blind-{user_idx // 4}",
            None,
            "",
        ]
        device = rng.choice(
            [devices, devices[1:3], devices[1:], devices[:3], devices[3:], devices[4:]][
                user_idx % 6
            ]
        )
        if user_idx % 4 == 0 and rng.random() < 0.5:
            device = "emulator"
        day = datetime(
            2024,
            *rng.choice(
                [(3, 10), (3, 10), (6, 27), (6, 29)] if user_idx % 3 == 0 else [(3, 10)]
            ),
        )
        offsets = [
            0,
            20,
            1800,
            3600.5,
            5401.5,
            9000,
            25199.999999,
            25200,
            43200,
            61200,
            79200,
            rng.randrange(86400),
        ]
        timestamp = day + timedelta(
            seconds=rng.choice(offsets[: [2, 3, 12, 12, 12][user_idx % 5]])
        )
        location_idx = rng.randrange([1, 2, 3, 5, 40, 40, 400][(user_idx + 5) % 7])
        position = {
            "latitude": rng.choice(
                [
                    *[25.00149 + location_idx * 0.0015] * 8,
                    *[0.0, 25.0625, -0.00004][: location_idx % 4],
                ]
            ),
            "longitude": -85.00005 + location_idx**2 % 17 * 0.001,
        }
        if device and device.startswith("blind"):
            position["longitude"] = None
        row = {
            "event_id": f"{rng.choice('aZé')}{row_idx}",
            "user_id": user_id,
            "device": device,
            "updated_at": timestamp,
            "archived_at": timestamp + timedelta(hours=rng.choice([0, 1, 24, 25])),
            **{
                name: rng.choice([*values, *values, None, ""])
                for name, values in _TEXTS.items()
            },
        }
        for name, value in {
            **position,
            **{name: float(rng.choice(v)) for name, v in _NUMBERS.items()},
        }.items():
            missing_rate = 0.15 if name in position else [0.2, 0.6, 0.95][user_idx % 3]
            row[name] = (
                rng.choice(_NULL_AND_NON_FINITE)
                if rng.random() < missing_rate
                else value
            )
        rows.append(row)
    new_user_fields = {
        "event_id": "new",
        "user_id": 99,
        "device": "own-0",
        "archived_at": datetime(2024, 6, 28),
    }
    return [*rows, {**rows[0], **new_user_fields}]


def _make_documents(rng, requests):
    lines = [
        "",
        "null",
        "[]",
        '[{"id":"x"}]',
        "{}",
        '{"id":"cut',
        '{"id":"a"}{"id":"b"}',
        '{"_id":"","id":"hidden"}',
    ]
    invalid_timestamps = [
        None,
        "",
        "soon",
        1704067200,
        "2024-02-30T01:00:00",
        "2024-01-01 24:00:00",
        "13/01/2024 00:00:00",
    ]
    lines += [
        json.dumps({"id": "undated", "updatedAt": ts}) for ts in invalid_timestamps
    ]
    for row in rng.choices(requests[:300], k=400):
        ts = row["updated_at"] + timedelta(seconds=rng.choice([-1, 0, 0, 1]))
        event_id = rng.choice([row["event_id"], f"doc-{row['event_id']}"])
        ts_variants = [
            ts.isoformat(),
            f"{ts}+05:30",
            {"$date": f"{ts.isoformat()}Z"},
            f"{ts:%m/%d/%Y %H:%M:%S}",
        ]
        values = {
            **row,
            "event_id": rng.choice([event_id, {"$oid": event_id}]),
            "updated_at": rng.choice(ts_variants),
        }
        document = {"model": rng.choice(["X1", 7, True, [1], {"a": None}])}
        for column, dtype in schemas.EVENT.items():
            value = values[column]
            if dtype == "double" and value is not None:
                value = (
                    rng.choice([value, f" {value} ", "1e2", "1d", "1,5"])
                    if math.isfinite(value)
                    else str(value)
                )
            aliases = FIELD_SPELLINGS.get(column, [column])
            if rng.random() < 0.1:
                document[rng.choice(aliases)] = rng.choice([None, "", "17"])
            document[rng.choice(aliases)] = value
        lines.append(json.dumps(document))
    lines += rng.choices(lines, k=20)
    return [
        (3 * line_idx, f"day-{line_idx % 4}.jsonl", line)
        for line_idx, line in enumerate(lines)
    ]


def _make_targets(rng, requests):
    channels = [
        "ads, search",
        'say "hi"',
        "back\\slash\\",
        " padded ",
        "",
        None,
        "NA",
        "a\nb",
        "c\r\nd",
        "e\rf",
        "मेला",
    ]
    timestamps = [None, datetime(2023, 1, 1)]
    timestamps += [
        row[name] for row in requests[:40] for name in ("updated_at", "archived_at")
    ]
    rows = [
        (
            user_id,
            rng.choice(timestamps),
            rng.choice([0, 1, 1, 1, 1, 1, None]),
            rng.choice([-20.5, 1e-7, 300.0, None]),
            channel,
        )
        for user_id in [
            None,
            None,
            1,
            99,
            1000,
            *USERS[:-6],
            USERS[-1],
            *[SKEWED_USER_ID] * 12,
        ]
        for channel in [rng.choice(channels)]
    ]
    return (
        rows + rows[:6] + [(2, None, None, math.nan, channel) for channel in channels]
    )


def _make_uploads():
    files = {
        "plain.csv": [
            "user_id,profitable,profit,channel",
            "1,1,2.5,ads",
            "",
            ' 2.0 , 0 , 1e3 ," a,""b"" "',
            "3,1",
            ",,,",
        ],
        "moved.csv": [
            ',"channel",user_id',
            "0,back\\,7",
            '1,"open,8',
            "2,,2.00",
            "3,x,1234567890123456789",
            '4,"",9',
        ],
        "wrong.csv": ["User_ID,profit", "5,1.0"],
        "junk.csv": [
            "user_id,profit,profitable",
            "6,inf,1.0",
            '7,"1,250.00",yes',
            "-8,1,1",
            "9,1,1,extra",
            " ",
        ],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [*lines, ("headless.csv", 2, "1")]


def _make_legacy_features(rng):
    return [
        (
            row_id,
            user_id,
            date(2023, 4, 1),
            rng.choice([5, None]),
            1,
            rng.choice([1 / 3, None]),
            0.5,
            12.1,
            state,
            50.0,
        )
        for row_id, user_id in enumerate([1, 2, 2, 3, 4, 4, 4, 500, *USERS[10:20]])
        for state in [rng.choice(["0", "", None, "full"])]
    ]


def _make_addresses(rng, requests):
    malformed = [
        None,
        b"",
        b"null",
        b'["city"]',
        b'{"city": "cu',
        b'{"town": "\xe0\xa4"}',
        b'{"city": 1} x',
    ]
    edge_cases = [
        b"{}",
        b'{"City": 1, "x": {"city": 1}}',
        b'{"town": 1, "\\u0063ity": null, "town": 2}',
    ]
    lat_longs = [None, "", "nan,nan", "1,2,3", "2.5e1,0", "-0.0000,0"]
    for row in requests[:150]:
        if all(
            row[axis] is not None and math.isfinite(row[axis])
            for axis in ("latitude", "longitude")
        ):
            lat_longs.append(
                rng.choice(["{:.4f},{:.4f}", " {} , {} "]).format(
                    row["latitude"], row["longitude"]
                )
            )
    return [
        (
            entry_id,
            lat_long,
            rng.choice(
                [
                    rng.choice(malformed),
                    rng.choice(edge_cases),
                    _make_address(rng).encode(),
                ]
            ),
        )
        for entry_id, lat_long in enumerate(lat_longs)
    ]


def _places(rng):
    points = [
        (25 + rng.randrange(60) / 100, -85 + rng.randrange(3) / 100) for _ in range(40)
    ]
    return [
        (place_id, *point, _make_address(rng))
        for place_id, point in enumerate([(math.nan, 0.0), *points, *points[:5]])
    ]


def _make_replies(rng, requests):
    coordinates = [(row["latitude"], row["longitude"]) for row in requests]
    finite_points = [
        point
        for point in coordinates
        if None not in point and all(map(math.isfinite, point))
    ]
    calls = [
        (
            *point,
            rng.choice([1, 2, 2, 7, 30]),
            rng.choice([None, "timeout"]),
            rng.choice(responses),
        )
        for point in sorted(
            {(round(lat * 1e4), round(lon * 1e4)) for lat, lon in finite_points}
        )
        for responses in [[None, "", '{"city": "cu', "[]", "{}", _make_address(rng)]]
        * rng.randrange(6)
    ]
    return [(reply_id, *call) for reply_id, call in enumerate(calls)]


def _make_address(rng):
    return json.dumps(
        dict.fromkeys(rng.sample([*ADDRESS_KEYS, "road"], 3), "Žéफ़"),
        ensure_ascii=False,
    )
