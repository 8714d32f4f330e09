"""A small snapshot full of ties, nulls, boundary values and names with special characters.

All data is synthetic, including the card numbers, the people and the deliberately corrupted text.
Values are sampled from short lists, so they collide far more often than in real data.
"""

import json
import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from feedworks.feeds.regional import FIELDS
from tests.support import (
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    at,
    encode_value,
    message,
    to_epoch_millis,
)

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "junk",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '{"location":"Alda","ID":"1"',
    '[{"location":"A"}]',
]
SPELLING_VARIANTS = [
    "alda",
    "Alda ",
    "Zürn",
    "Zu\N{COMBINING DIAERESIS}rn",
    "Åby",
    "\N{REPLACEMENT CHARACTER}",
    "😀",
]
LOCATIONS = ["Alda"] * 8 + [*SPELLING_VARIANTS, "Bel", "Cor", "Dun", "", None, 12]
FLAGS = [
    "1",
    "01",
    "+1",
    " 1",
    "1\r\n",
    "1\N{NO-BREAK SPACE}",
    "1\N{LINE SEPARATOR}",
    "1.0",
    "true",
    "-1",
    "",
]
COUNTRY_CODES = ["aa"] * 8 + ["bb", "cc", "dd", "AA", " aa ", "\taa", "zz", "", None]
POSITIONS = [
    *[(10.0, 20.0 + step * 0.07) for step in range(6)],
    (12.5, -45.25),
    (0.0, 0.0),
    (-0.0, 5.0),
    (0, 5),
    (5.0, 179.98),
    (5.01, -179.97),
    (89.99, 10.0),
    (89.98, -170.0),
    (91.0, 0.5),
    (None, 3.0),
    ("10.0", 20.0),
]
COUNTS = [0, 1, 5, 5, 6, 9, 40, 2**40, -1, None, "7", 7.0, 2**63, True, {"n": 1}]
INTEGER_STRINGS = ["1", "12", " 12", "+3", "-4", "007"]
NUMERIC_STRINGS = [
    *INTEGER_STRINGS,
    "7.0",
    "1e3",
    "N/A",
    "NaN",
    "1,204",
    "١٢",
    "9" * 20,
    ".5",
    "5.",
    "",
]
DATE_STRINGS = ["03/04/2024"] * 3 + [
    "03/10/2024",
    "03/11/2024",
    "02/29/2024",
    "02/30/2024",
    "3/4/2024",
    "2024-03-04",
    "",
]
FILE_NAMES = [
    "a",
    "b",
    " b c+d ",
    "100%",
    "%41",
    "é=1",
    "_hidden",
    ".dot",
    "x:y",
    "[q]*{r}",
    "n" * 300,
    "~",
    "a\\b",
]
FOLDERS = [
    "in/",
    "in/day=1/",
    "in/day=2/",
    "inbox/",
    "hold/",
    "in//",
    "in/../",
    "in/_tmp/",
    "In/",
    "/",
    "in",
]


def write_edge_case_snapshot(folder: Path, seed: int) -> Path:
    """Write all tables of a snapshot into ``folder`` and return its path."""
    draw = random.Random(seed)
    files = _random_landed_files(draw)
    employee_schema = pa.schema(
        {
            "employee_id": pa.int64(),
            **dict.fromkeys(["employee_name", "city", "country_code"], pa.string()),
            **dict.fromkeys(["latitude", "longitude"], pa.float64()),
            "updated_at": TIMESTAMP,
        }
    )
    tables = {
        "case_messages": _topic(draw, 900, _random_case_report),
        "regional_messages": _topic(draw, 80, _random_regional_message),
        "geocode_messages": _topic(draw, 300, _random_geocode_reply),
        "post_messages": _topic(draw, 300, _random_post),
        "card_messages": _topic(draw, 400, _random_payment),
        "landed_files": pa.Table.from_pylist(files),
        "arrival_notices": pa.Table.from_pylist(
            _random_file_notifications(draw, files)
        ),
        "country_lookup": pa.table(
            {
                "country_code": ["aa", "bb", "cc"],
                "country_name": ["Aland", None, "Cland"],
            }
        ),
        "country_edits": pa.table(
            {
                "country_code": ["aa", "cc", "dd"],
                "country_name": ["New Aland", None, "Dland"],
            }
        ),
        "case_store": pa.Table.from_pylist(_random_stored_cases(draw)),
        "employee_store": pa.Table.from_pylist(
            [_random_employee(draw, employee_id) for employee_id in range(30)],
            employee_schema,
        ),
        "employee_geo": pa.Table.from_pylist(
            [
                _random_employee(draw, draw.choice([None, *range(20, 60)]))
                for _ in range(120)
            ],
            employee_schema,
        ),
    }
    tables["employee_geo"] = pa.concat_tables(
        [tables["employee_geo"], tables["employee_store"].slice(0, 8)]
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def _random_timestamp(draw):
    """Sample from timestamps that tie or are exactly one hour, one day or three days apart, plus or minus a microsecond."""
    day = draw.choice([0, 1, 4, 13, 14, 20, 21, 27, 28, 29, 38, 41])
    return at(
        days=day,
        hours=draw.choice([0, 0, 1, 23]),
        microseconds=draw.choice([0, 0, 0, 1, -1]),
    )


def _topic(draw, num_messages, make_payload):
    """Generate a topic with a skewed partition and many duplicates. Offsets have gaps and are unrelated to timestamps."""
    messages, offset = [], 2**14 - 40
    for _ in range(num_messages):
        offset += draw.choice([1] * 12 + [2, 2**14])
        time = _random_timestamp(draw)
        key = draw.choice(["k", "k", "K", "", None])
        value = make_payload(draw, time)
        if draw.random() < 0.08:
            value = draw.choice(MALFORMED_PAYLOADS)
        elif messages and draw.random() < 0.15:
            original = draw.choice(messages[:10])
            key = original["msg_key"]
            value = original["msg_value"]
        messages.append(
            message(offset, value, time, key, draw.choice([0] * 8 + [1, 7]))
        )
    draw.shuffle(messages)
    return pa.Table.from_pylist(messages, ENVELOPE_SCHEMA)


def _fuzz_json(draw, record, spread_over_lines=True):
    sampled_fields = {
        name: value for name, value in record.items() if draw.random() > 0.02
    }
    indent = draw.choice([None, None, 2]) if spread_over_lines else None
    return json.dumps(sampled_fields, ensure_ascii=draw.random() < 0.3, indent=indent)


def _random_case_report(draw, time):
    lags = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 24, 72, 720, -1)]
    event_ms = to_epoch_millis(time - draw.choice(lags)) + draw.choice([0, 0, 0, 1, -1])
    latitude, longitude = draw.choice(POSITIONS)
    report = {
        "location": draw.choice(LOCATIONS),
        "country_code": draw.choice(COUNTRY_CODES),
        "latitude": latitude,
        "longitude": longitude,
        **{
            name: draw.choice(COUNTS)
            for name in ("confirmed", "dead", "recovered", "velocity_confirmed")
        },
        "updated_date": draw.choice(["today", "", ["a", 1], {"z": 1, "a": "é"}]),
        "eventTimeLong": draw.choice(
            [event_ms] * 20
            + [event_ms // 1000, event_ms * 1_000_000 + 1, -5, 2**63 - 1, str(event_ms)]
        ),
        draw.choice(["tested", "Location", "a.b", ""]): draw.choice(
            [1.5, 1e30, "x", None, [], {}]
        ),
    }
    return _fuzz_json(draw, report)


def _random_geocode_reply(draw, _):
    latitude, longitude = draw.choice(POSITIONS[4:])
    format_coord = draw.choice(["{}", "{}", "{}000", " {} ", "{}e0", "{},0"]).format
    reply = {
        "city": draw.choice(LOCATIONS),
        "postalCode": draw.choice(["007", 1584, "", None]),
        "countryCode": "AAA",
    }
    return _fuzz_json(
        draw,
        {
            **reply,
            draw.choice(["lat"] * 9 + ["latitude"]): format_coord(latitude),
            "long": format_coord(longitude),
        },
    )


def _random_post(draw, _):
    words = [
        "#a",
        "#A",
        "#b_1",
        "x#c#d",
        "#",
        "#é",
        "#fé",
        "😀",
        "\n",
        "created_at",
        *[f"#t{n}" for n in range(12)],
    ]
    text = draw.choice(
        [" ".join(draw.choices(words, k=6))] * 8 + [None, 404, {"tag": "#inner"}]
    )
    return _fuzz_json(
        draw, {draw.choice(["created_at"] * 5 + ["CREATED_AT"]): "today", "text": text}
    )


def _random_payment(draw, _):
    flag = draw.choice(["0"] * 6 + ["1", *FLAGS])
    amount, distance, seconds = draw.choices([*NUMERIC_STRINGS, "9" * 400], k=3)
    card_number = draw.choice(["0001"] * 4 + ["1", "0002", " 0002", ""])
    fields = [
        card_number,
        "t1",
        seconds,
        "Shop",
        draw.choice(["fuel", "", "new"]),
        amount,
        "tap",
        "aa",
        "",
        distance,
        flag,
    ]
    return "|".join(draw.choice([fields] * 8 + [fields[:-1], [*fields, "1"]]))


def _random_regional_fields(draw):
    report_id = draw.choice([*map(str, range(40)), "007", " 7", "x", ""])
    country = draw.choice(["Aland", "Aland", "Land, The", ""])
    region_fields = [
        country,
        draw.choice(["North", "north", ""]),
        draw.choice(["", "", "D"]),
    ]
    numeric_fields = (
        ["1"] * 8 if draw.random() < 0.5 else draw.choices(NUMERIC_STRINGS, k=8)
    )
    if report_id in ("1", "2"):
        return [
            report_id,
            DATE_STRINGS[0],
            *["1"] * 8,
            "AA",
            "AAA",
            "Aland",
            "North",
            "",
        ]
    return [
        report_id,
        draw.choice(DATE_STRINGS),
        *numeric_fields,
        "AA",
        "#AA",
        *region_fields,
    ]


def _random_regional_message(draw, _):
    return _fuzz_json(draw, dict(zip(FIELDS, _random_regional_fields(draw))))


def _fuzz_csv_line(draw, fields):
    fields = draw.choice([fields] * 8 + [fields[:1], [*fields, "extra"]])
    return ",".join(
        f'"{field}"' if "," in field or draw.random() < 0.1 else field
        for field in fields
    )


def _fuzz_json_line(draw, make_record):
    records = [
        _fuzz_json(draw, make_record(draw), spread_over_lines=False) for _ in range(3)
    ]
    json_array = f"[{', '.join(records)}]"
    malformed_lines = [
        json_array[:-9],
        records[0][:-1],
        f"[{records[0]}, 5]",
        f"[{records[0]}, null]",
        "7",
        "null",
    ]
    return draw.choice(
        [records[0]] * 8 + [f" {json_array}"] * 6 + ["[]", "{}", *malformed_lines]
    )


def _random_daily_record(draw):
    date_ms = to_epoch_millis(
        at(
            days=draw.choice([0, 1, 2, 3, 6, 7, 26, 32, 33, 34]),
            hours=draw.choice([0, 23]),
        )
    )
    return {
        "Country": draw.choice(["Aland"] * 5 + ["", None, 5]),
        "Province": draw.choice(["North", "", None]),
        "Date": draw.choice(
            [date_ms] * 12
            + [-1, 0, 4102444800000, 4102444799999, date_ms * 1000, str(date_ms)]
        ),
        "Type": draw.choice(
            ["Confirmed"] * 4 + ["Deaths", "Recovered", "confirmed", None]
        ),
        "Count": draw.choice(COUNTS),
        "Difference": draw.choice([0, 1.0, 4, -4.0, 0.5, None, "1"]),
        "Country Latest": draw.choice([3, None]),
        "Latitude": draw.choice([1, 2.5]),
        "Estimated": draw.choice([True, None]),
        "Parts": draw.choice([[], [1, "a"]]),
        "Detail": draw.choice([{}, {"a": 1}]),
        "Mixed": draw.choice([1, False]),
        "Nothing": None,
    }


def _random_geocode_record(draw):
    latitude, longitude = draw.choice(POSITIONS[:3])
    return {
        "api_timestamp": draw.choice(["1", 2]),
        "latitude": str(latitude),
        "longitude": longitude,
        "city": "Åby",
    }


def _random_travel_document(draw):
    texts = [
        "stay home",
        "stay home",
        "go\nout",
        "",
        None,
        {"level": 2, "rules": ["é"]},
        3,
    ]
    notices = [
        {"location": draw.choice(LOCATIONS), "data": draw.choice(texts)}
        for _ in range(5)
    ]
    document = json.dumps(
        draw.choice([notices] * 4 + [notices[0], []]), indent=2, ensure_ascii=False
    )
    return draw.choice([document] * 8 + [document[:-3], " \n"])


def _random_landed_files(draw):
    def generate_lines(make_line, header_lines=()):
        lines = [
            *header_lines,
            *(
                draw.choice([make_line()] * 8 + ["", " "])
                for _ in range(draw.randrange(12))
            ),
        ]
        return draw.choice(["\n", "\r\n"]).join(
            [*draw.choice([[], [], [""]]), *lines, *draw.choice([[], [""]])]
        )

    header = ",".join(FIELDS)
    texts = ["hello", " spaced ", "a,b", "", "#1", "Ünï 😀", "null"]

    def make_regional_line():
        return draw.choice(
            [_fuzz_csv_line(draw, _random_regional_fields(draw))] * 20 + [header]
        )

    content_factories = {
        "drop-regional": lambda: generate_lines(make_regional_line, [header]),
        "drop-text": lambda: generate_lines(
            lambda: _fuzz_csv_line(draw, draw.choices(texts, k=2))
        ),
        "drop-daily": lambda: generate_lines(
            lambda: _fuzz_json_line(draw, _random_daily_record)
        ),
        "drop-geo": lambda: generate_lines(
            lambda: _fuzz_json_line(draw, _random_geocode_record)
        ),
        "drop-travel": lambda: _random_travel_document(draw),
    }
    suffixes = [".json"] * 5 + [
        ".JSON",
        ".jsonl",
        ".json.gz",
        ".json.GZ",
        ".json/part",
        ".json/",
        ".csv",
        "",
    ]
    files = []
    for bucket, make_content in content_factories.items():
        keys = {
            draw.choice(FOLDERS) + draw.choice(FILE_NAMES) + draw.choice(suffixes)
            for _ in range(40)
        }
        duplicate_content = make_content()
        for key in sorted({*keys, "in/set.json", "in/set.json/part"}):
            body = encode_value(
                draw.choice([make_content()] * 8 + [duplicate_content, ""])
            )
            metadata = {
                "object_key": key,
                "bucket": bucket,
                "size_bytes": len(body),
                "modified_at": _random_timestamp(draw),
            }
            files.append({**metadata, "content": body})
    draw.shuffle(files)
    return files


def _random_file_notifications(draw, files):
    def make_record():
        file = draw.choice(files)
        key = draw.choice(
            [quote_plus(file["object_key"], safe="/")] * 9
            + ["gone+100%.json", "%2541%zz%4", None]
        )
        s3_event = {"s3": {"bucket": {"name": file["bucket"]}, "object": {"key": key}}}
        return draw.choice([s3_event] * 9 + [None, 5, {"s3": 1}])

    notifications = []
    for notice_id in range(150):
        payload = json.dumps(
            {"Records": [make_record() for _ in range(draw.randrange(4))]}
        )
        payload = draw.choice(
            [payload] * 12 + [payload[:-2], None, '{"Event": "test"}', f"[{payload}]"]
        )
        notifications.append(
            {
                "notice_id": notice_id,
                "sent_at": _random_timestamp(draw),
                "payload": payload,
            }
        )
    return notifications + notifications[:10]


def _random_stored_cases(draw):
    numeric_fields = {
        "latitude": 1.0,
        "longitude": float("nan"),
        "confirmed": 3,
        "dead": 0,
    }
    return [
        {
            "location": location,
            "country_code": code,
            "country_name": draw.choice(["Old", "New Aland", None]),
            **numeric_fields,
        }
        for location in ("Alda", "Quiet", "")
        for code in ("aa", "bb", "cc", "dd", "qq")
    ]


def _random_employee(draw, employee_id):
    valid_coords = [
        (10.01, 20.11),
        (10.2, 20.3),
        (5.0, -179.999),
        (90.0, 0.0),
        (0.0, 0.0),
        (0.0, 5.1),
    ]
    latitude, longitude = draw.choice(
        [*valid_coords, (None, 1.0), (95.0, 1.0), (float("nan"), 20.0)]
    )
    return {
        "employee_id": employee_id,
        "employee_name": draw.choice(
            ["Ann", "ann", "Éva", "😀", "\N{REPLACEMENT CHARACTER}", None]
        ),
        "city": draw.choice(["Alda", "Alda", "alda", "Zürn", "Nowhere", "", None]),
        "country_code": draw.choice(["aa", None]),
        "latitude": latitude,
        "longitude": longitude,
        "updated_at": draw.choice([_random_timestamp(draw), at(), None]),
    }
