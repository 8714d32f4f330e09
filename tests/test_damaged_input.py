"""Compare the parsers with Python's standard library on synthetic text truncated or corrupted at every position."""

import csv
import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType
from feedworks.functions.payloads import is_json_object
from feedworks.operators.records import parse_object, parse_record_lists
from feedworks.sources.files import open_files
from tests.support import to_row_multiset, write_files, rows

SCHEMA = StructType().add("n", LongType()).add("d", DoubleType()).add("s", StringType())
RECORDS = [
    '{"n": 12, "x": {"n": [1, "}"]}, "d": -1.5, "s": "a\\"\\u00e9]"}',
    '{"s": {"k": [true, null]}, "n": "7", "d": 3}',
    '{"d": [1, {"s": "in"}], "n": 7.0, "s": false}',
]


def generate_corrupted_texts(texts):
    """Return the texts and their variants with a truncation, deletion or structural character substitution at each position."""
    variants = set(texts)
    for text in texts:
        for pos in range(len(text)):
            variants |= {
                text[:pos],
                *(
                    text[:pos] + replacement + text[pos + 1 :]
                    for replacement in ["", *'{}[]",:\\ 0\t']
                ),
            }
    return sorted(filter(has_one_reading, variants))


def has_one_reading(text):
    """Return False for JSON with trailing data or duplicate keys, which parsers may handle differently."""
    duplicate_key_flags = []
    try:
        json.loads(
            text,
            object_pairs_hook=lambda pairs: duplicate_key_flags.append(
                len(dict(pairs)) < len(pairs)
            ),
        )
    except json.JSONDecodeError as error:
        return error.msg != "Extra data"
    return not any(duplicate_key_flags)


def try_parse_json(text):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None


def fields(record):
    long_value, double_value, string_value = (record.get(name) for name in SCHEMA.names)
    if not isinstance(string_value, str | None):
        string_value = json.dumps(
            string_value, separators=(",", ":"), ensure_ascii=False
        )
    return (
        long_value if type(long_value) is int else None,
        float(double_value) if type(double_value) in (int, float) else None,
        string_value,
    )


def make_text_df(spark, texts):
    return spark.createDataFrame(
        [(text, text) for text in texts], "original string, text string"
    )


def test_corrupted_messages_match_stdlib_parser(spark):
    parsed_df = parse_object(
        make_text_df(spark, generate_corrupted_texts(RECORDS)),
        F.col("text"),
        SCHEMA,
        keep=["text"],
    )
    for text, *values, is_object in parsed_df.withColumn(
        "is_object", is_json_object(F.col("text"))
    ).collect():
        record = try_parse_json(text)
        assert is_object == isinstance(record, dict), text
        assert tuple(values) == fields(record if is_object else {}), text


def test_corrupted_json_lines_match_stdlib_parser(spark):
    lines_df = make_text_df(
        spark, generate_corrupted_texts([RECORDS[0], f"[{', '.join(RECORDS)}]"])
    )
    for text, records in parse_record_lists(lines_df, SCHEMA).collect():
        value = try_parse_json(text)
        elements = value if isinstance(value, list) else [value]
        is_valid = all(isinstance(element, dict) for element in elements)
        assert records == (
            [fields(element) for element in elements] if is_valid else None
        ), text


def test_csv_parses_identically_from_folder_and_dataframe(spark, tmp_path):
    rng = random.Random(1)
    field_values = [
        "",
        '""',
        "a",
        " a ",
        '" a,b "',
        '","',
        "#",
        "\t",
        "null",
        "é\N{LINE SEPARATOR}😀",
        "'",
        "x" * 5000,
    ]
    lines = [
        ",".join(rng.choices(field_values, k=rng.randint(1, 4))) for _ in range(1000)
    ]
    content = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode()
    reader = csv.reader(line for line in lines if line.strip())
    expected = to_row_multiset(
        *[tuple(field or None for field in [*row, "", ""][:3]) for row in reader]
    )

    files_df = spark.createDataFrame(
        [("a", None, content)],
        "object_key string, modified_at timestamp, content binary",
    )
    for source in (write_files(tmp_path, {"a": content}), files_df):
        parsed_df = open_files(spark, source).csv(
            StructType.fromDDL("a string, b string, c string"), header=False
        )
        assert rows(parsed_df.select("a", "b", "c")) == expected
