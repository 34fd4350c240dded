"""Generate small random tables with many edge cases. All data, including the corrupt bytes, is synthetic.

Timestamps cluster around batch, hour and day boundaries and differ by as little as a microsecond. Offsets cross bitmap
word and scan slice boundaries. Sizes fall on both sides of the packet limit. Rows are duplicated and shuffled.
"""

import gzip
import random
from datetime import UTC, datetime, timedelta

from logmirror.schemas import MAX_PACKET_BYTES
from tests.support import at, place

PARTITION_SIZES = {
    ("device.telemetry", 0): 260,
    ("device.telemetry", 1): 40,
    ("account.profiles", 0): 80,
    ("app.logs", 0): 30,
    ("App.Logs", 0): 30,
    ("meter.counts", 3): 60,
    ("shop.checkouts", 0): 70,
    ("odd topic/=%*ü", 0): 20,
    ("007", 0): 1,
}
CONSUMER_GROUPS = {
    "mirror-core": ("hub-core", ["device.telemetry", "account.profiles"]),
    "mirror-shop": ("hub-gzip", ["shop.checkouts", "account.profiles"]),
    "Mirror-Core": ("hub-core", ["device.telemetry", "App.Logs", "007"]),
}
KEYS = [
    None,
    None,
    b"",
    b"k",
    b"K",
    b"k ",
    b"hot",
    b"hot",
    b"hot",
    b"\xff\x00",
    b"\xed\xa0\x80",
    b"12345678",
]
TEXTS = [
    None,
    b"",
    b"same",
    b"same",
    b"\xef\xbb\xbfmark",
    "� é 😀".encode(),
    b"\xe2\x82 cut",
    b"\x00\r\n",
]
SIZES = [
    127,
    128,
    9_000,
    16_384,
    16_385,
    100_000,
    MAX_PACKET_BYTES // 2,
    MAX_PACKET_BYTES,
]
LONGS = [
    number.to_bytes(8, signed=True)
    for number in (0, 1, -1, 2**53 + 1, 2**63 - 1, -(2**63))
]
CHECKOUTS = [
    b'{"cart":"a","currency":"EUR","lines":[{"qty":2,"cents":150},{"qty":-1,"cents":20,"sku":"x"}]}',
    b' { "lines" : [ ] , "currency" : "" , "cart" : "\\u00e9\\n" , "gift" : { "cart" : 1 } } ',
    b'{"cart":"a","Cart":7,"currency":"EUR","lines":[{"qty":3000000000,"cents":3000000000}]}',
    b'{"Cart":"a","currency":"EUR","lines":[]}',
    b'{"cart":1,"currency":"EUR","lines":[]}',
    b'{"cart":"a","currency":null,"lines":[]}',
    b'{"cart":"a","currency":"EUR","lines":{}}',
    b'{"cart":"a","currency":"EUR","lines":"[]"}',
    b'{"cart":"a","currency":"EUR","lines":[null]}',
    b'{"cart":"a","currency":"EUR","lines":[{"qty":"2","cents":1}]}',
    b'{"cart":"a","currency":"EUR","lines":[{"qty":1.0,"cents":1}]}',
    b'{"cart":"a","currency":"EUR","lines":[{"qty":true,"cents":1}]}',
    b'{"cart":"a","currency":"EUR","lines":[{"qty":1}]}',
    b'{"cart":"a","currency":"EUR","lines":[]} x',
    b'{"cart":"a","currency":"EUR","lines":[]}]',
    b'{"cart":"a","currency":"EUR","lines":[]},1',
    b'{"cart":"\xff","currency":"EUR","lines":[]}',
    b"{'cart':'a','currency':'EUR','lines':[]}",
    b'[{"cart":"a","currency":"EUR","lines":[]}]',
    b'{"cart":"a","currency":"EUR","lines":[',
    b"null",
]
HEADERS = [
    None,
    ("a", b"1"),
    ("a", b"2"),
    ("A", b""),
    ("a", None),
    (None, b"x"),
    ("b", b"\xc3"),
    ("", "é".encode()),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    records = [
        row
        for partition, size in PARTITION_SIZES.items()
        for row in _generate_records(rng, *partition, size)
    ]
    tables = {
        "log_records": _with_duplicates(rng, records) + 40 * [rng.choice(records)],
        "hub_deliveries": _generate_deliveries(rng, records),
        "offset_commits": _with_duplicates(rng, _generate_commits(rng, records)),
        "send_attempts": _with_duplicates(rng, _generate_attempts(rng)),
        "partition_marks": _with_duplicates(rng, _generate_marks(rng, records)),
        "mirror_jobs": _generate_jobs(rng),
        "consumer_settings": _generate_settings(),
        "topic_formats": _generate_formats(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    attempts, deliveries = _generate_logged_sends(rng, records)
    tables["send_attempts"] += _with_duplicates(rng, attempts)
    tables["hub_deliveries"] += deliveries
    return tables


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _jitter_timestamp(rng, timestamp, jitter_seconds):
    return timestamp + timedelta(
        seconds=rng.choice(jitter_seconds),
        microseconds=rng.choice([0, 0, 0, 1, -1, 999, 1_500]),
    )


def _random_timestamp(rng, progress):
    return _jitter_timestamp(
        rng,
        at(days=int(7 * progress), hours=rng.choice([0, 0, 0, 1])),
        [-60, -1, 0, 0, 0, 0, 5, 59, 120, 300],
    )


def _random_value(rng, topic, progress):
    if topic == "meter.counts":
        return rng.choice([*LONGS, *LONGS, None, b"", b"1234567", b"123456789"])
    if topic == "shop.checkouts":
        return rng.choice([*CHECKOUTS, *CHECKOUTS[:3], None, b""])
    if progress > 0.45 and rng.random() < 0.03:
        return rng.choice(
            [b"x" * (MAX_PACKET_BYTES + 1), rng.randbytes(MAX_PACKET_BYTES + 1)]
        )
    if rng.random() < 0.2:
        return b"y" * rng.choice(SIZES)
    return rng.choice([*TEXTS, *(rng.randbytes(rng.randrange(90)) for _ in range(6))])


def _random_headers(rng):
    pairs = rng.choices(HEADERS, k=rng.randrange(5))
    entries = [
        pair and {"header_key": pair[0], "header_value": pair[1]} for pair in pairs
    ]
    return rng.choice([None, entries, entries, entries])


def _generate_records(rng, topic, partition, n_records):
    offset = rng.choice([-70, 0, 65_500, 2**32 - 30])
    for index in range(n_records):
        offset += rng.choices(
            [1, 2, 63, 65_536, 2**22 - 5, 2**33], [80, 6, 3, 3, 2, 1]
        )[0]
        progress = (
            index / n_records
            if rng.random() < 0.97
            else rng.random() * index / n_records
        )
        arrived_at = _random_timestamp(rng, progress)
        before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
        yield {
            "topic": topic,
            "src_partition": partition,
            "src_offset": offset,
            "record_key": rng.choice(
                KEYS + 3 * LONGS if topic == "meter.counts" else KEYS
            ),
            "record_value": _random_value(rng, topic, progress),
            "headers": _random_headers(rng),
            "created_at": rng.choice(
                [
                    None,
                    before_epoch,
                    *6 * [_jitter_timestamp(rng, arrived_at, [0, 0, -700, -4_200, 90])],
                ]
            ),
            "arrived_at": arrived_at,
        }


def _random_body(rng, value, hub):
    value = value and value[:20_000]
    if value is None or rng.random() < 0.03:
        return rng.choice([None, None, b"", b"z", gzip.compress(b"", mtime=0)])
    payload = rng.choice(
        [*12 * [value], value[: len(value) // 2], value[1:], value + b"!", value[::-1]]
    )
    if hub != "hub-gzip":
        return payload
    body = gzip.compress(payload, mtime=0)
    bad_checksum = body[:-8] + bytes([body[-8] ^ 1]) + body[-7:]
    return rng.choice(
        [
            *8 * [body],
            payload,
            body[:-1],
            body[:2],
            body[:1],
            bad_checksum,
            body + body,
            body + b"x",
        ]
    )


def _generate_deliveries(rng, records):
    rows = []
    for group, (hub, topics) in CONSUMER_GROUPS.items():
        sources = [row for row in records if row["topic"] in topics]
        offset_shifts = [-(2**34), -1, 1, 2**40]
        sources += [
            row | {"src_offset": row["src_offset"] + rng.choice(offset_shifts)}
            for row in rng.sample(sources, 30)
        ]
        sources += [sources[0] | {"src_partition": 9}, *25 * [rng.choice(sources)]]
        in_outage = False
        for source in sources:
            in_outage = rng.random() < (0.7 if in_outage else 0.08)
            for _ in range(0 if in_outage else rng.choice([1, 1, 1, 2, 4])):
                rows.append(
                    source
                    | {
                        "group_id": group,
                        "hub_name": hub if rng.random() < 0.95 else "hub-other",
                        "hub_partition": rng.randrange(2),
                        "batch_id": rng.choice([0, 1, 70_000]),
                        "send_id": rng.randrange(3),
                        "enqueued_at": _jitter_timestamp(
                            rng,
                            source["arrived_at"],
                            [-2, 0, 1, 60, 120, 125, 179, 240, 3_599],
                        ),
                        "body": _random_body(rng, source["record_value"], hub),
                        "properties": rng.choice(
                            [
                                None,
                                {},
                                {"key": None},
                                {"key": "k", "origin": "o"},
                                {"Key": "x"},
                            ]
                        ),
                    }
                )
    return [
        row | {"delivery_id": delivery_id}
        for delivery_id, row in enumerate(rng.sample(rows, len(rows)), start=-5)
    ]


def _generate_commits(rng, records):
    rows = []
    for group in [*CONSUMER_GROUPS, "idle"]:
        for source in rng.sample(records, 70) + [records[0] | {"topic": "no.records"}]:
            offset = source["src_offset"]
            rows.append(
                source
                | {
                    "group_id": group,
                    "next_offset": rng.choice(
                        [
                            None,
                            offset,
                            offset + 1,
                            offset + 1,
                            offset - 40,
                            offset + 2**35,
                        ]
                    ),
                    "committed_at": _jitter_timestamp(
                        rng, source["arrived_at"], [0, 0, 1, 60, 4_000]
                    ),
                }
            )
    return [
        row | {"commit_id": commit_id}
        for commit_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_attempts(rng):
    rows = []
    for send_id in range(250):
        started_at = _random_timestamp(rng, rng.random())
        for attempt_no in rng.choice(
            [[0], [0], [0], [0, 1], [0, 1, 2], [2, 29], [0, 30], [31]]
        ):
            worker = rng.choice([None, "w", "w", "W", "w ", "one-size"])
            rows.append(
                {
                    "send_id": send_id,
                    "attempt_no": attempt_no,
                    "group_id": rng.choice(["g", "g", "G"]),
                    "batch_id": 0,
                    "topic": "t",
                    "src_partition": 0,
                    "worker": worker,
                    "n_events": 1,
                    "n_bytes": (
                        777
                        if worker == "one-size"
                        else rng.choice([0, rng.randrange(300_000)])
                    ),
                    "started_at": _jitter_timestamp(
                        rng, started_at, [0, 0, 1, -1, 300]
                    ),
                    "duration_ms": rng.choice(
                        [None, 0, -5, 1, 1_000, 5_000, 70_000, rng.randrange(200_000)]
                    ),
                    "outcome": rng.choice(
                        [
                            None,
                            "ok",
                            "ok",
                            "OK",
                            "busy",
                            "busy",
                            "Busy",
                            "timeout",
                            "too_large",
                        ]
                    ),
                }
            )
    return rows


def _generate_logged_sends(rng, records):
    """Generate paired attempts and deliveries, with the hub's event count below, at or above the acknowledged count."""
    attempts, deliveries = [], []
    for send_id, source in enumerate(rng.sample(records, 60), start=1_000):
        n_events = rng.choice([1, 2, 3])
        started_at = _jitter_timestamp(rng, at(), [0, 0, 4, 5])
        send = source | {
            "send_id": send_id,
            "group_id": "twice",
            "batch_id": send_id // 2,
            "started_at": started_at,
        }
        packet = send | {
            "n_events": n_events,
            "n_bytes": rng.choice([0, 29 * n_events, 29 * n_events, 100]),
        }
        for attempt_no, outcome in enumerate(
            rng.choices(["ok", "busy", "timeout", None], k=rng.choice([1, 2]))
        ):
            attempt = {
                "attempt_no": attempt_no,
                "outcome": outcome,
                "duration_ms": rng.choice([None, -9, 1, 1_000]),
            }
            attempts.append(packet | attempt)
        event = send | {
            "hub_name": "hub",
            "hub_partition": 0,
            "enqueued_at": started_at,
            "body": b"12345",
        }
        deliveries += rng.choice([0, 1, n_events, n_events, 2 * n_events]) * [event]
    return attempts, [
        row | {"delivery_id": delivery_id}
        for delivery_id, row in enumerate(deliveries, start=10**6)
    ]


def _generate_marks(rng, records):
    polls = {}
    for source in rng.sample(records[40:], 200) + [
        records[0] | {"src_partition": 7},
        records[0] | {"topic": "idle"},
    ]:
        if source["topic"] != "App.Logs":
            polled_at = _jitter_timestamp(
                rng, source["arrived_at"], [0, 0, 1, 60, 4_000]
            )
            polls[*place(source)[:2], polled_at] = source | {
                "polled_at": polled_at,
                "start_offset": rng.choice(
                    [None, *4 * [source["src_offset"] - rng.choice([20, 2**23])]]
                ),
                "end_offset": rng.choice([None, *4 * [source["src_offset"] + 1]]),
            }
    return list(polls.values())


def _generate_jobs(rng):
    valid_job = {
        "batch_duration": "5s",
        "hub_conn": "Endpoint=sb://hubs.invalid/;",
        "hub_name": "hub",
        "topics": "app.logs",
        "broker_list": "log.invalid:9092",
        "zookeeper": "keeper.invalid:2181",
        "group_id": "twice",
    }
    overrides = [
        {
            "topics": "App.Logs, app.logs,,App.Logs,odd topic/=%*ü",
            "hub_name": "../{a,b}*",
            "batch_duration": "007  ms",
        },
        {
            "topics": "device.telemetry,007",
            "compression": "GZip",
            "adapter_name": "tagged",
            "batch_duration": "9000h",
        },
        {
            "topics": "meter.counts,app.logs",
            "settings_name": "typed",
            "batch_duration": "1min",
        },
        {"topics": ","},
        {
            "settings_name": "eager",
            "forced": True,
            "group_id": None,
            "zookeeper": None,
            "topics": "account.profiles",
        },
        *(
            {"batch_duration": text}
            for text in (
                None,
                "0s",
                "5s\n",
                " 5s",
                "5S",
                "-5s",
                "1.5s",
                "5m",
                "5\ts",
                "٥s",
            )
        ),
        *(
            {name: None}
            for name in (
                "hub_conn",
                "hub_name",
                "topics",
                "broker_list",
                "zookeeper",
                "group_id",
            )
        ),
        {"topics": ""},
        {"compression": ""},
        {"settings_name": "eager", "forced": rng.choice([None, False])},
        {"settings_name": "os:environ", "forced": True},
        {"settings_name": "typed", "group_id": None, "adapter_name": "json"},
        {"adapter_name": "os:getcwd"},
    ]
    return [
        valid_job | override | {"job_id": job_id}
        for job_id, override in enumerate(overrides, start=-1)
    ]


def _generate_settings():
    settings_by_name = {
        "eager": {"enable.auto.commit": "True", "group.id": None},
        "typed": {
            "value.deserializer": "long",
            "auto.offset.reset": "latest",
            "group.id": "from-map",
        },
    }
    return [
        {"settings_name": name, "setting": setting, "setting_value": value}
        for name, settings in settings_by_name.items()
        for setting, value in settings.items()
    ]


def _generate_formats():
    formats = [
        ("device.telemetry", "string", "string", True),
        ("account.profiles", "long", "string", True),
        ("app.logs", "String", "string ", None),
        ("meter.counts", "long", "long", False),
        ("shop.checkouts", None, None, False),
        ("no.records", "string", "string", True),
    ]
    return [
        dict(zip(["topic", "key_format", "value_format", "compacted"], row))
        for row in formats
    ]
