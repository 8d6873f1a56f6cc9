import json as python_json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from tallyhouse.functions import json
from tallyhouse.operators.sets import literal_rows
from tests.support import at, evaluate, rows

TEXTS = st.text(
    st.characters(codec="utf-8") | st.sampled_from('"\\{}[]:, 1-\ufdd0'), max_size=8
)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=8,
)


def read(spark, reader, raw_values: list[str]) -> list:
    """Parse each raw JSON value as an object field, apply ``reader`` and return the results in input order."""
    documents_df = literal_rows(
        spark,
        [(n, f'{{"v": {value}}}') for n, value in enumerate(raw_values)],
        "n int, x string",
    )
    parsed_df = documents_df.withColumn("x", json.parse("x", json.shape("v")))
    return [
        result
        for _, result in rows(parsed_df.select("n", reader("x.v").alias("result")))
    ]


def test_text_reads_only_scalars_and_preserves_formatting(spark):
    raw_values = [
        "24.50",
        "-0.0",
        "1E+3",
        '"24.50"',
        "true",
        "null",
        '{"a": 1}',
        "[1]",
        r'"{\"a\": 1}"',
        '"[1]"',
        '""',
    ]
    expected = [
        "24.50",
        "-0.0",
        "1E+3",
        "24.50",
        "true",
        None,
        None,
        None,
        '{"a": 1}',
        "[1]",
        "",
    ]
    assert read(spark, json.text, raw_values) == expected


def test_strings_are_preserved_regardless_of_escaping(spark):
    raw_values = [
        r'"\u005bx]"',
        r'"\u007B"',
        r'"\uFDD012"',
        '"\ufdd012"',
        '"a\ufdd0b"',
        r'"say \"[1]\" \"\ufdd07"',
    ]
    assert read(spark, json.text, raw_values) == list(
        map(python_json.loads, raw_values)
    )
    assert read(spark, json.money, raw_values) == [None] * len(raw_values)
    json_array = f"[{', '.join(raw_values)}]"
    assert python_json.loads(
        *read(spark, json.serialize, [json_array])
    ) == python_json.loads(json_array)


def test_money_is_exact_and_accepts_only_json_numbers(spark):
    raw_values = [
        "12345678901234567890.123456789",
        "-1e2",
        '"12.5"',
        '"[1]"',
        "true",
        "1e99",
    ]
    assert read(spark, json.money, raw_values) == [
        Decimal(raw_values[0]),
        -100,
        None,
        None,
        None,
        None,
    ]


def test_parses_timestamps_from_iso_strings_or_epoch_millis(spark):
    expected = {
        '"2026-03-01T10:00:00.250Z"': at("2026-03-01T10:00:00.250"),
        '"2026-03-01T10:00:00+02:00"': at("2026-03-01T08:00"),
        '"2026-03-01T10:00-0130"': at("2026-03-01T11:30"),
        '"2026-03-01 10:00:00"': at("2026-03-01T10:00"),
        '"2026-03-01"': at("2026-03-01"),
        "1772359200000": at("2026-03-01T10:00"),
        '"1772359200000"': None,
        '"2026"': None,
        '"2026-02-30T00:00:00Z"': None,
        '"now"': None,
        "1e30": None,
    }
    assert read(spark, json.instant, list(expected)) == list(expected.values())
    assert read(spark, json.iso_time, ["1772359200000"]) == [None]


def test_extract_text_returns_null_for_invalid_documents(spark):
    # Synthetic documents, deliberately corrupted for this test.
    invalid = [
        '{"v": "a"',
        '{"v": "a"} more',
        '{"v": "a"}}',
        '{"v": "a"},{}',
        "{'v': 'a'}",
        '{"v": "a",}',
        "",
        None,
    ]
    invalid += [
        '{"v": "a", "w": NaN}',
        '{"v": "a", "w": 01}',
        '{"v": "a", "w": {"x": tru}}',
        '[{"v": "a"}]',
    ]
    assert evaluate(
        spark, json.extract_text("x", "v"), [' {"v": "a"}\n', *invalid]
    ) == ["a", *[None] * len(invalid)]


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = json.shape("last", flag="boolean", card=json.shape("name"), legs=json.LIST)
    document = (
        '{"flag": "true", "card": [{"name": "a"}], "legs": {"a": []}, "last": "kept"}'
    )
    assert evaluate(spark, json.parse("x", schema), [document]) == [
        {"last": "kept", "flag": None, "card": None, "legs": None}
    ]


def test_long_strings_are_not_truncated(spark):
    long_text = 'a "quoted" 12, ' * 50_000
    assert evaluate(
        spark,
        json.extract_text("x", "v"),
        [python_json.dumps({"v": long_text, "n": 1})],
    ) == [long_text]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.dictionaries(TEXTS, VALUES, max_size=4), min_size=30, max_size=30))
def test_objects_round_trip_through_parse_sort_and_serialize(spark, objects):
    documents = [
        (n, python_json.dumps(value, indent=n % 2 or None))
        for n, value in enumerate(objects)
    ]
    parsed_df = literal_rows(spark, documents, "n int, x string").withColumn(
        "x", json.parse("x", "string")
    )
    sorted_df = parsed_df.withColumn("ordered", json.with_sorted_keys("x"))
    for n, texts in rows(
        sorted_df.select(
            "n", array(json.serialize("x"), json.serialize("ordered")).alias("texts")
        )
    ):
        assert [python_json.loads(text) for text in texts] == [objects[n], objects[n]]
