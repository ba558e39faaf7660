import json
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, struct, timestamp_micros

from cartwheel.functions import strict_json, times
from cartwheel.sources.tables import create_small_dataframe
from tests.support import at, values

INVALID_JSON = object()


def apply_column_function(
    spark, column_fn, inputs: list, data_type: str = "string"
) -> list:
    df = create_small_dataframe(
        spark, list(enumerate(inputs)), f"index int, input {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in values(
            df.select("index", column_fn(col("input")).alias("result"))
        )
    ]


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return INVALID_JSON


def make_corrupted_documents() -> list[str]:
    """Fuzz a synthetic JSON document by truncating it and deleting, inserting or replacing characters at each position."""
    valid_json = '{"name": "a \\"b\\"", "list": [{"x": 1}, "s", null], "other": {"count": [2]}, "count": 12, "z": true}'
    rng = random.Random(5)
    texts = [
        valid_json,
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json + "]",
    ]
    suffixes = (
        '],"x":[1',
        '],"closed":true} junk',
        ']},"envelope":{"body":[1',
        "]}} junk",
        ',null],"x":[',
    )
    texts += [valid_json + suffix for suffix in suffixes]
    for position in range(len(valid_json)):
        head, tail = valid_json[:position], valid_json[position:]
        texts += [head, tail, head + tail[1:]]
        texts += [
            head + char + tail[rng.randrange(2) :]
            for char in rng.sample('{}[]",:.\\\t 1', 6)
        ]
    return texts


def test_is_json_matches_python_json_parser(spark):
    texts = make_corrupted_documents()
    assert apply_column_function(spark, strict_json.is_json, texts) == [
        try_parse_json(text) is not INVALID_JSON for text in texts
    ]


def test_decode_requires_valid_object_and_nulls_only_mistyped_fields(spark):
    texts = make_corrupted_documents()
    schema = "struct<name: string, list: array<string>, count: int>"
    for text, decoded in zip(
        texts,
        apply_column_function(
            spark, lambda column: strict_json.decode(column, schema), texts
        ),
    ):
        expected = try_parse_json(text)
        assert (decoded is not None) == isinstance(expected, dict), text
        if decoded:
            assert decoded["name"] == expected.get("name")
            assert decoded["count"] == (
                expected["count"] if type(expected.get("count")) is int else None
            )


def test_field_types_are_inferred_from_literal_syntax(spark):
    text = (
        '{"a": 1, "a": "1", "huge": 123456789012345678901234567890123456789012345, "zero": -0, "point": 1.0, '
        '"power": 1e2, "vast": 1e999, "flag": false, "word": "true", "": null, "q\\"\\\\": "[", "l": [], "o": {"i": 1}}'
    )
    field_types, *other_results = apply_column_function(
        spark, strict_json.field_types, [text, "{}", "[1]", '{"a": "cut', None]
    )
    assert other_results == [[], None, None, None]
    assert [(entry["field"], entry["json_type"]) for entry in field_types] == [
        ("a", "string"),
        ("huge", "integer"),
        ("zero", "integer"),
        ("point", "float"),
        ("power", "float"),
        ("vast", "float"),
        ("flag", "boolean"),
        ("word", "string"),
        ("", "null"),
        ('q"\\', "string"),
        ("l", "array"),
        ("o", "object"),
    ]


def test_long_documents_are_fully_parsed(spark):
    text = json.dumps({"note": 'say "hi" ' * 50_000, "last": 1})
    full_result, truncated_result = apply_column_function(
        spark, strict_json.field_types, [text, text[:-20]]
    )
    assert [entry["field"] for entry in full_result] == ["note", "last"]
    assert truncated_result is None


def test_parses_iso_timestamps(spark):
    expected = {
        "2025-03-01T00:00:00Z": at(),
        "2025-03-01T00:00:00": at(),
        "2025-03-01T00:00:00.0000019Z": at(0, 1),
        "2025-03-01T05:30:00+05:30": at(),
        "2025-03-01T05:30:00.5+0530": at(0, 500_000),
        "2025-02-28T23:00:00-01": at(),
        "2025-03-01T10:05Z": at(605),
        "20250301T100500Z": at(605),
        "20250301T1105+0100": at(605),
        "2025-03-01T10:05:00,25": at(605, 250_000),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-02-29T00:00:00Z",
        "2025-03-01T25:00:00Z",
        "2025-03-01",
        "2025",
        "now",
        "",
        None,
    ]
    invalid_inputs += [
        "2025-03-01T00:00:00Z\n",
        "2025-03-01T00:00:00 Europe/Paris",
        "2025-03-01T00:00:00+99:00",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, times.from_iso, list(expected)) == list(
        expected.values()
    )


def test_slots_and_dates_at_epoch_boundary(spark):
    def extract_time_parts(micros):
        timestamp = timestamp_micros(micros)
        return struct(
            times.slot_index(timestamp),
            times.ceil_slot_index(timestamp),
            times.utc_hour(timestamp),
            times.utc_date(timestamp),
        )

    actual = [
        tuple(row.values())
        for row in apply_column_function(
            spark, extract_time_parts, [-1, 0, 1], "bigint"
        )
    ]
    assert actual == [
        (-1, 0, 23, date(1969, 12, 31)),
        (0, 0, 0, date(1970, 1, 1)),
        (0, 1, 0, date(1970, 1, 1)),
    ]
