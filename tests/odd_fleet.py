"""Generate a small fleet dataset with many edge cases.

All data here, including the malformed payloads and lines, is synthetic test data.
"""

import json
import math
import random
from pathlib import Path

from fleetgauge import schemas
from fleetgauge.sensors import SENSORS, VALID_RANGE
from tests.support import START_MS, at, write_table

DEVICES = [
    "rig-01",
    "rig-01",
    "rig-01",
    "room-1",
    "ROOM-1",
    "unknown",
    "007",
    'a b/é=%,"x',
    "",
]
NON_FINITE_VALUES = [None, None, math.nan, math.inf, -math.inf]

# Raw JSON fragments that each replace one field of a valid payload.
EDGE_CASE_FIELDS = {
    "device_id": [
        '""',
        "7",
        "null",
        '"other"',
        '"rig-01\\n"',
        '"rig\\u002d01"',
        f'"{"x" * 33}"',
        '"é"',
        '["rig-01"]',
    ],
    "seq": [
        "1.0",
        "1e2",
        '"1"',
        "true",
        "-1",
        "-0",
        "null",
        "NaN",
        str(2**63),
        '3,"seq":4',
        "01",
    ],
    "uptime_s": ["null", "-1", "2.0", '"long"', "true", "Infinity", str(2**63 - 1)],
    "ts": [
        "0",
        "-5",
        "null",
        "true",
        f'"{START_MS}"',
        f"{START_MS}.0",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**64),
    ],
    "temperature": [
        "-40",
        "80",
        "80.01",
        "-40.5",
        "999",
        "2.5e1",
        "1e999",
        "NaN",
        "-Infinity",
        "nan",
        "+1",
        ".5",
        "-NaN",
    ],
    "humidity": [
        '"7"',
        '"NaN"',
        "[1]",
        '{"a":1,"a":2}',
        "true",
        "null",
        "100.000001",
        "-0.0",
        "0." + "3" * 60,
    ],
    "rssi": [
        "0",
        "-120",
        "1",
        '"weak"',
        '""',
        '"Infinity"',
        "+Infinity",
        "[" * 500 + "]" * 500,
    ],
    "note": [
        '"a \\" NaN \\\\"',
        '{"seq":-1}',
        '"\t"',
        '"\\ud83d\\ude00 \u2028"',
        '"NaN' + "\\n" * 30000 + '"',
    ],
}
EDGE_CASE_PAYLOADS = [
    b"",
    b" ",
    b"null",
    b"NaN",
    b"7",
    b'"x"',
    b"[]",
    b"{}",
    b"{",
    b"{'seq':1}",
    b'{"a":1,}',
    b"\xff\xfe{}",
]
EDGE_CASE_SUFFIXES = [
    b" \r\n",
    b" ok",
    b"{}",
    b",1",
    b",1]",
    b"]",
    b"\x00",
    b"\xe2\x82",
]
EDGE_CASE_TOPICS = [
    "site/iot/amber/{}",
    "site/iot/amber//{}",
    "site/iot/amber/rig-01/v2/{}",
    "/{}",
    "{}",
    "a/b/c/d/{}/",
    "a/b/{}",
]


def write_tables(folder: Path) -> str:
    builders = [
        (schemas.MESSAGES, messages),
        (schemas.READINGS, _generate_readings),
        (schemas.QUALITY_EVENTS, _generate_quality_events),
        (schemas.REJECTIONS, _generate_rejections),
        (schemas.LATENCY_METRICS, _generate_metrics),
        (schemas.WINDOW_LEVELS, _generate_windows),
        (schemas.FIELD_VALUES, _generate_field_values),
        (schemas.POINT_LOG_LINES, _generate_log_lines),
        (schemas.BUFFER_LINES, _generate_buffer_lines),
        (schemas.CSV_FILES, _generate_csv_files),
    ]
    for spec, build in builders:
        rng = random.Random(spec.name)
        rows = build(rng)
        rng.shuffle(rows)
        write_table(folder, spec, rows)
    return str(folder)


def _build_payload(**fields: object) -> bytes:
    return (
        "{" + ",".join(f'"{name}":{text}' for name, text in fields.items()) + "}"
    ).encode()


def messages(chance: random.Random) -> list[dict]:
    rows, now_ms = [], START_MS

    def add_message(topic: str, payload: bytes) -> None:
        timings = {
            name: chance.choice([0.25, 0.0, 3.5, 8.0, 1.5, -1.0, None, math.nan])
            for name in ("proc_ms", "write_ms")
        }
        rows.append({"topic": topic, "payload": payload, "recv_ms": now_ms} | timings)

    def make_valid_fields(device: str = "rig-01") -> dict:
        device_ms = now_ms - chance.choice(
            [120, 120, 120 + now_ms % 5000, 30_000, 30_001, -30_000, -30_001]
        )
        counters = {
            "seq": len(rows) // 3 % 40 + chance.randrange(4),
            "uptime_s": chance.choice([len(rows) // 9 % 14, "null"]),
        }
        return {
            "device_id": f'"{device}"',
            "ts": device_ms,
            "temperature": 21.5,
            "light_lux": len(rows),
        } | counters

    telemetry_topic = "site/iot/amber/rig-01/telemetry"
    for name, texts in EDGE_CASE_FIELDS.items():
        for text in texts:
            now_ms += chance.choice([0, 1, 700])
            add_message(
                telemetry_topic, _build_payload(**make_valid_fields() | {name: text})
            )
        add_message(
            telemetry_topic,
            _build_payload(
                **{
                    key: text
                    for key, text in make_valid_fields().items()
                    if key != name
                }
            ),
        )
    for payload in EDGE_CASE_PAYLOADS + [
        _build_payload(**make_valid_fields()) + suffix for suffix in EDGE_CASE_SUFFIXES
    ]:
        add_message(telemetry_topic, payload)
    for topic in EDGE_CASE_TOPICS:
        add_message(topic.format("pong"), _build_payload(t=now_ms - 40))
        add_message(topic.format("telemetry"), _build_payload(**make_valid_fields()))
        add_message(
            topic.format("telemetry"), _build_payload(**make_valid_fields("unknown"))
        )
        add_message(
            topic.format("telemetry"),
            _build_payload(device_id='"rig-01"', seq=1, rssi=-60),
        )
        add_message(
            topic.format("status"),
            chance.choice(
                [b"online", b"", b"Online ", b"off\xffline", b"a, b=c\\", b"\n"]
            ),
        )
    for seq in (1, 2**63 - 2, 2**63 - 1, 2**63 - 2):
        now_ms += 1
        for device in ("wild-1", "wild-2"):
            add_message(
                f"site/iot/birch/{device}/telemetry",
                _build_payload(**make_valid_fields(device) | {"seq": seq}),
            )
    for _ in range(600):
        now_ms += chance.choice([0, 0, 1, 1000, 5000, 29_999, 30_000])
        device = chance.choice(DEVICES[:5])
        if chance.random() < 0.25:
            sent_ms = now_ms - chance.choice([0, 81, 59_999, 60_000, -1])
            sent_json = chance.choice(
                [
                    sent_ms,
                    sent_ms,
                    f"{sent_ms}.9",
                    f'"{sent_ms}"',
                    f'" {sent_ms}"',
                    "true",
                    "1e30",
                    "NaN",
                ]
            )
            add_message(
                f"site/iot/amber/{device}/pong", _build_payload(n=1, t=sent_json)
            )
        else:
            add_message(
                f"site/iot/amber/{device}/telemetry",
                _build_payload(**make_valid_fields(device)),
            )
    now_ms += 30_000
    add_message("site/iot/amber/room-1/config", b"{}")
    return [
        row | {"msg_id": msg_id}
        for row, msg_id in zip(
            rows, chance.sample(range(10**6), len(rows)), strict=True
        )
    ]


def _generate_timestamps(chance: random.Random, count: int) -> list:
    steps = [
        0,
        0.001,
        1,
        5,
        5,
        5,
        5,
        5,
        5,
        10,
        15,
        29.999,
        30,
        60,
        120,
        150,
        180,
        210,
        600,
    ]
    seconds = chance.choice([0, -8 * 86400, 2 * 86400])
    return [at(seconds := seconds + chance.choice(steps)) for _ in range(count)]


def _generate_sensor_value(chance: random.Random, name: str) -> float | None:
    low, high = VALID_RANGE[name]
    baseline = {
        "temperature": 34.5,
        "humidity": 30.5,
        "distance_cm": 20.0,
        "light_lux": 500.0,
        "rssi": -70.0,
    }[name]
    if chance.random() < 0.2:
        return chance.choice(
            [*NON_FINITE_VALUES, low, high, low - 0.01, high + 0.01, baseline + 15]
        )
    return baseline + round(chance.gauss(0, 1), 1)


def _generate_readings(chance: random.Random) -> list[dict]:
    rows = []

    def add_reading(device: str, event_time, **values: float | None) -> None:
        tags = {
            "group_name": chance.choice(["amber"] * 5 + [""]),
            "ts_source": chance.choice(["device"] * 3 + ["gateway"]),
        }
        rows.append(
            {
                "device_id": device,
                "event_time": event_time,
                "seq": len(rows),
                "proc_latency_ms": 0.3,
            }
            | tags
            | values
        )

    for device in DEVICES:
        installed_sensors = [
            name for name in VALID_RANGE if device == "rig-01" or chance.random() < 0.8
        ]
        for event_time in _generate_timestamps(chance, 120):
            add_reading(
                device,
                event_time,
                **{
                    name: _generate_sensor_value(chance, name)
                    for name in installed_sensors
                },
            )
    for count in range(1, 6):
        for index in range(count):
            add_reading(
                f"few-{count}",
                at(5 * index),
                temperature=[20.0, 20.0, 60.0, 20.0, 20.0][index],
            )
    for index in range(90):
        add_reading(
            "stuck",
            at(10 * index),
            temperature=0.1,
            humidity=0.0,
            distance_cm=2.0,
            light_lux=7.7,
        )
        add_reading("blind", at(10 * index))
        add_reading(
            "three-values",
            at(index),
            temperature=20.0,
            humidity={40: 50.0, 41: 90.0, 42: 50.0}.get(index),
        )
        add_reading("copies", at(0), temperature=float(index))
    rows = [
        row | {"write_id": write_id}
        for row, write_id in zip(
            rows, chance.sample(range(10**6), len(rows)), strict=True
        )
    ]
    return rows + chance.sample(rows, 60)


def _events(chance: random.Random, kinds: list[str]) -> list[dict]:
    rows = [
        {
            "device_id": device,
            "event_time": event_time,
            "kind": chance.choice(kinds),
            "event_count": chance.randint(1, 3),
        }
        | {"lost": chance.choice([None, 0, 4])}
        for device in [*DEVICES, "elsewhere"]
        for event_time in _generate_timestamps(chance, 40)
        for _ in range(chance.choice([1, 1, 2]))
    ]
    return rows + chance.sample(rows, 40)


def _generate_quality_events(chance: random.Random) -> list[dict]:
    return _events(
        chance,
        [
            "gap",
            "gap",
            "duplicate",
            "restart",
            "status_online",
            "status_offline",
            "status_Online",
            "status_😀",
            "status_ｚ",
        ],
    )


def _generate_rejections(chance: random.Random) -> list[dict]:
    return _events(chance, ["invalid_json", "bad_device_id,bad_seq", "duplicate"])


def _generate_metrics(chance: random.Random) -> list[dict]:
    def sample_latency() -> float | None:
        return chance.choice(
            [
                *NON_FINITE_VALUES,
                0.0,
                7.0,
                7.0,
                -chance.random(),
                *[chance.lognormvariate(4, 2)] * 8,
            ]
        )

    columns = ("write_ms", "proc_ms", "net_ms", "clock_skew_ms", "e2e_ms")
    rows = [
        row | {name: sample_latency() for name in columns}
        for row in _events(chance, ["write", "rtt"])
    ]
    return [
        *rows,
        {"device_id": "pinged", "kind": "rtt", "event_time": at(0), "rtt_ms": 40.0},
    ]


def _generate_windows(chance: random.Random) -> list[dict]:
    return [
        {
            "device_id": device,
            "window_rule": rule,
            "outlier_method": method,
            "window_start": at(origin + 30 * index),
        }
        | {"n_samples": index % 7, "n_outliers": index % 2}
        | {name: _generate_sensor_value(chance, name) for name in SENSORS}
        | {
            "light_lux": {"stuck": 7.7, "room-1": None}.get(
                device, 500 + chance.random()
            )
        }
        for device in sorted({*DEVICES, "stuck"})
        for rule, method, origin, count in [
            ("30s", "iqr", 0, 150),
            ("30s", "zscore", -40 * 86400, 9),
            ("1min", "iqr", 0, 1),
        ]
        for index in range(count)
        if index % 60 < 35 and chance.random() < 0.95
    ]


def _generate_field_values(chance: random.Random) -> list[dict]:
    keys = {
        (
            device,
            chance.choice(["sensor_raw", "Sensor_raw"]),
            chance.choice(["device", ""]),
            name,
            event_time,
        )
        for device in DEVICES[2:]
        for event_time in _generate_timestamps(chance, 30)
        for name in chance.sample(
            ["temperature", "seq", "rtt_ms", "voltage", "Temperature"], 2
        )
    }
    rows = [
        dict(zip(schemas.FIELD_VALUES.key, key, strict=True))
        | {
            "field_value": chance.choice(
                [*NON_FINITE_VALUES[2:], *[chance.random()] * 9]
            )
        }
        for key in sorted(keys)
    ]
    return rows + chance.sample(rows, 40)


def _build_lines_with_faults(lines: list[str]) -> list[dict]:
    edge_case_lines = [
        "",
        " ",
        lines[0][:-4],
        lines[0] + lines[1],
        lines[0] + " x",
        "null",
        "[1]",
        f" {lines[1]} ",
    ]
    return [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines + edge_case_lines + lines[2:5])
    ]


def _generate_log_lines(chance: random.Random) -> list[dict]:
    valid_points = [
        {
            "measurement": "sensor_raw",
            "tags": {"device_id": device},
            "time_ms": round(event_time.timestamp() * 1000),
        }
        | {
            "fields": {
                "seq": 1,
                "temperature": round(chance.gauss(20, 1), 2),
                "humidity": chance.choice([50, 51.5, 999]),
            }
        }
        for device in DEVICES[2:]
        for event_time in _generate_timestamps(chance, 25)
    ]
    overrides = [
        {"measurement": 7},
        {"measurement": "Sensor_raw"},
        {"tags": None},
        {"tags": []},
        {"tags": {}},
        {"tags": {"device_id": 7, "kind": " é\n"}},
        {"fields": "x"},
        {"fields": {}, "tags": {"device_id": "bare"}},
        {
            "fields": {
                "seq": 1.0,
                "lost": True,
                "detail": 5,
                "rssi": "-60",
                "humidity": None,
                "Z": [],
                "é": 1,
            }
        },
        {"fields": {"seq": 2**63 - 1, "detail": "a;b", "rtt_ms": 3}},
        {"time_ms": 1.5},
        {"time_ms": "1"},
    ]
    return _build_lines_with_faults(
        [
            json.dumps(point)
            for point in valid_points
            + [valid_points[0] | override for override in overrides]
        ]
    )


def _generate_buffer_lines(_: random.Random) -> list[dict]:
    records = [
        "sensor_raw,device_id=a,group_name=g,ts_source=device temperature=20.5,seq=1i,humidity=40",
        "sensor_raw,ts_source=device,site=x,group_name=g,device_id=a temperature=-2e1,seq=-2i",
        r"quality_event,device_id=a\ b\,kind\=c\d,kind=status_é\  event_count=1i",
        r'quality_event,device_id=a,kind=field_dropped detail="x=1, \"y\" \\ \n 5",event_count=2i,detail2=""',
        "quality_event,device_id=first,device_id=second lost=1i,seq=2i,lost=3i",
        "other value=1",
        "no_fields,device_id=a ",
        "bad,device_id=a value=yes",
        'bad,device_id=a value="open',
        f"glued value=1 {START_MS}glued value=2",
    ]
    return _build_lines_with_faults(
        [json.dumps(f"{record} {START_MS}") for record in records]
        + ['"no_time value=1"']
    )


def _generate_csv_files(chance: random.Random) -> list[dict]:
    cells = [
        "20.5",
        " 21 ",
        '"22.5"',
        '" 23 "',
        "2.4e1",
        "+.5",
        "7.",
        "",
        "NaN",
        "inf",
        "1e999",
        "19.4C",
        '"21,5"',
        "1d",
        "0x1",
    ]
    time_formats = [
        "2025-03-09T05:00:{:02}Z",
        "2025-03-09 05:01:{:02}.25",
        "2025-03-09 12:02:{:02}.123456789+07:00",
    ]
    body = [
        f'{fmt.format(second)},"a,""b""",{cell},50'
        for fmt in time_formats
        for second, cell in enumerate(cells)
    ]
    header = "time,note,temperature,humidity"
    malformed_lines = [
        "",
        header,
        "NaT,,1,2",
        "2025-02-30 00:00:00,,1,2",
        "2025-03-09 24:00:00,,1,2",
        "0000-01-01 00:00:00,,1,2",
        "2025-03-09,,1,2",
        time_formats[0].format(50),
        f'"{time_formats[0].format(51)}",,1,2,3,4',
    ]
    files = [
        ("room-1", "\n".join([header, *body, *malformed_lines]) + "\n"),
        (
            "room-1",
            "\r\n".join([',x,humidity,"temperature"', *chance.sample(body, 30)]),
        ),
        (None, "\n".join(["temperature,Humidity,light_lux, distance_cm", *body])),
        ("ROOM-1", header),
        ("empty", ""),
    ]
    return [
        {"file_id": file_id, "device_id": device, "csv_text": text}
        for file_id, (device, text) in enumerate(files)
    ]
