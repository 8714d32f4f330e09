"""Tests for JSON parsing. The malformed payloads are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.feeds.cases import CASE_REPORTS
from feedworks.operators.records import parse_object, parse_records, schema_from_sample
from tests.support import to_row_multiset, rows


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "number int, text string")


@pytest.mark.parametrize(
    "sample",
    ['{"z": 1, "A b": 2.0, "m": null}', '[{"z": 1, "A b": 2}, {"A b": 2.5, "m": "7"}]'],
)
def test_schema_from_sample_infers_types_and_preserves_field_order(spark, sample):
    assert schema_from_sample(spark, sample) == StructType.fromDDL(
        "z bigint, `A b` double, m string"
    )


@pytest.mark.parametrize("sample", ["[]", "7", '[{"a": 1}, 2]', "junk"])
def test_schema_from_sample_requires_json_objects(spark, sample):
    with pytest.raises(ValueError):
        schema_from_sample(spark, sample)


def test_type_mismatch_nulls_one_field_and_malformed_json_nulls_all_fields(spark):
    malformed_payloads = [
        None,
        "",
        "junk",
        '[{"a":1}]',
        '{"a":1,"d":2',
        '{"a":1,"s":"\\x}',
        '{"a":1,"s":{"k":}}',
    ]
    expected = {
        '{"a":1,"d":2,"s":"x","other":3}': (1, 2.0, "x"),
        '{"a":"7","d":"NaN","s":5}': (None, None, "5"),
        '{"a":7.0,"d":1.5,"s":{"k": [1, "é"]}}': (None, 1.5, '{"k":[1,"é"]}'),
        '{"a":{"d":5},"A":1,"s":""}': (None, None, ""),
        **dict.fromkeys(malformed_payloads, (None, None, None)),
    }
    schema = StructType.fromDDL("a bigint, d double, s string")
    parsed_df = parse_object(
        texts(spark, expected), F.col("text"), schema, keep=["text"]
    )
    assert {row.text: row[1:] for row in parsed_df.collect()} == expected


@pytest.mark.parametrize("keep_unreadable", [False, True])
def test_malformed_lines_are_not_partially_parsed(spark, keep_unreadable):
    lines = [
        '{"a":1}',
        ' [{"a":"x"},{"a":3}]',
        "[]",
        '[{"a":4},{"a":5',
        '[{"a":6},null]',
        '[{"a":7},8]',
        "9",
    ]
    parsed_df = parse_records(
        texts(spark, lines), StructType.fromDDL("a bigint"), keep_unreadable
    )
    malformed_rows = [
        (line_number, None) for line_number in range(3, 7) if keep_unreadable
    ]
    assert rows(parsed_df) == to_row_multiset(
        (0, 1), (1, None), (1, 3), *malformed_rows
    )


def test_invalid_utf8_bytes_decode_to_replacement_characters(spark):
    messages_df = spark.createDataFrame(
        [(b'{"location":"a\xffb\xe2\x82","dead":"x"}',)], "msg_value binary"
    )
    parsed_df = CASE_REPORTS.parse(messages_df, ["location", "dead"]).select(
        F.col("location").cast("binary")
    )
    assert rows(parsed_df) == to_row_multiset(("a\ufffdb\ufffd".encode(),))


def test_numbers_in_string_fields_keep_original_formatting(spark):
    expected = {
        '{"s":-0.0001,"d":1.50}': ("-0.0001", 1.5),
        '{"x":{"s":[1.0,"]"]},"y":"\\"s\\":2.0", "s" : 12.50000}': ("12.50000", None),
        '{"s":{"s":1.5}}': ('{"s":1.5}', None),
        '{"y":"'
        + "long \\n" * 20_000
        + '","x":['
        + "{},[1]," * 20_000
        + '0],"s":1E3}': ("1E3", None),
    }
    schema = StructType.fromDDL("s string, d double")
    parsed_df = parse_records(
        texts(spark, [*expected, '[{"s":1.10},{"s":2.20}]']),
        schema,
        keep_unreadable=True,
    )
    assert [row[1:] for row in sorted(parsed_df.collect())] == [
        *expected.values(),
        ("1.10", None),
        ("2.20", None),
    ]
