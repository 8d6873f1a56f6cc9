"""Strict, lossless JSON parsing.

Fields are read as strings and cast afterwards, so a type mismatch nulls only the affected field.
By default, Spark reformats numbers while parsing (``24.50`` becomes ``24.5``), and a string is indistinguishable
from a number or object with the same text. Keys and monetary amounts need both the original formatting and type.
``parse`` therefore encodes each number as a string with a marker prefix, and also prefixes each string that starts
with a bracket or with the marker itself, whether literal or Unicode-escaped. These encoded fields are called
*values* in this module, and the functions that decode them strip only the added marker.

Documents and values are passed as SQL expressions, usually just a column name such as ``leg.amount``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

# Schemas for an array and for an object with arbitrary keys. Elements stay encoded, so a bad one doesn't affect others.
LIST, MAP = "array<string>", "map<string, string>"

# A Unicode noncharacter, reserved for internal use by applications.
_MARKER = "\ufdd0"
_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match starts where the previous one ended and skips whole strings, so digits inside strings never match.
_NEXT_NUMBER = rf'\G([^"\d-]*+(?:{_STRING}[^"\d-]*+)*+)({_NUMBER})(?=\s*+[,\]}}])'
# An unescaped quote is an opening quote if the next character can't follow a closing quote.
_OPENING_QUOTE = r'"(?<!\\")'
_AMBIGUOUS_START = (
    rf"{_OPENING_QUOTE}(?=[{{\[{_MARKER}]|\\u(?i:005b|007b|{ord(_MARKER):x}))"
)

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# Valid timestamp range (years 1 to 9999), in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def shape(*string_fields: str, **typed_fields: str) -> str:
    """Build a DDL struct schema, e.g. ``shape("id", public="boolean", card=shape("name"), legs=LIST)``."""
    fields = dict.fromkeys(string_fields, "string") | typed_fields
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def parse(document: str, declared: str) -> Column:
    """Parse JSON text with the ``declared`` schema; return null if it is malformed or of the wrong top-level type."""
    return expr(_parse_strict(_add_markers(document), declared))


def outline(document: str, declared: str) -> Column:
    """Parse JSON text without adding markers. Faster than ``parse``, but only suitable for inspecting structure."""
    return expr(_parse_strict(document, declared))


def extract_text(document: str, key: str) -> Column:
    """Extract one top-level scalar from raw JSON text. For multiple fields, parse the text once instead."""
    return text(f"{_parse_strict(_add_markers(document), shape(key))}.`{key}`")


def extract_text_entries(document: str) -> Column:
    """Extract all top-level fields from raw JSON text as an array of ``(key, value)``, decoded like ``text``."""
    entries = f"map_entries({_parse_strict(_add_markers(document), MAP)})"
    return expr(
        f"transform({entries}, it -> struct({_strip_marker('it.key')} AS key, {_text('it.value')} AS value))"
    )


def unpack(value: str, declared: str) -> Column:
    """Parse a nested object or array with the ``declared`` schema."""
    return expr(_parse_nested(value, declared))


def get_member(value: str, key: str) -> str:
    """Return a SQL expression for one field of an object. For multiple fields, ``unpack`` it once instead."""
    return f"{_parse_nested(value, shape(key))}.`{key}`"


def with_sorted_keys(value: str) -> Column:
    """Return the value with its object keys sorted recursively."""
    return expr(
        f"coalesce(to_json(try_parse_json(if({_is_nested(value)}, {value}, NULL))), {value})"
    )


def serialize(value: str) -> Column:
    """Serialize a value to compact JSON, preserving the original number formatting."""
    with_numbers = (
        f"""regexp_replace({value}, r'{_OPENING_QUOTE}{_MARKER}({_NUMBER})"', '$1')"""
    )
    return expr(
        f"""CASE WHEN {_is_nested(value)} THEN regexp_replace({with_numbers}, r'{_OPENING_QUOTE}{_MARKER}', '"')
                 WHEN {_is_number(value)} OR {value} IN ('true', 'false') THEN {_strip_marker(value)}
                 ELSE btrim(to_json(array({_strip_marker(value)})), '[]') END"""
    )


def text(value: str) -> Column:
    """Return a scalar's original text without quotes, or null for objects and arrays."""
    return expr(_text(value))


def number_text(value: str) -> Column:
    """Return a JSON number as a string with its original formatting."""
    return expr(_to_number(value, "string"))


def money(value: str) -> Column:
    """Cast a JSON number to an exact decimal."""
    return expr(_to_number(value, "decimal(38,9)"))


def iso_time(value: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    # Spark accepts an offset only if the timestamp includes seconds.
    with_seconds = f"regexp_replace({value}, '^(.{{16}})(?=[Z+-])', '$1:00')"
    parsed = f"coalesce(try_cast({value} AS timestamp), try_cast({with_seconds} AS timestamp))"
    return expr(f"if({value} RLIKE r'{_ISO_TIME}', {parsed}, NULL)")


def instant(value: str) -> Column:
    """Parse a timestamp from an ISO 8601 string or a number of epoch milliseconds."""
    millis = _to_number(value, "decimal(18,3)")
    micros = f"if({millis} BETWEEN {_FIRST_MILLI} AND {_LAST_MILLI}, bigint({millis} * 1000), NULL)"
    return coalesce(iso_time(value), expr(f"timestamp_micros({micros})"))


def _add_markers(document: str) -> str:
    marked_strings = (
        f"""regexp_replace({document}, r'{_AMBIGUOUS_START}', '"{_MARKER}')"""
    )
    return rf"""regexp_replace({marked_strings}, r'{_NEXT_NUMBER}', r'$1"\\u{ord(_MARKER):x}$2"')"""


def _strip_marker(value: str) -> str:
    return f"substr({value}, 1 + int(startswith({value}, '{_MARKER}')))"


def _parse_strict(document: str, declared: str) -> str:
    """Parse the document in an array with a sentinel element to detect trailing content, which Spark would ignore."""
    wrapped = f"""concat('[{{"value":', {document}, '}},{{}}]')"""
    return f"try_element_at(from_json({wrapped}, 'array<{shape(value=declared)}>', {_STRICT_OPTIONS}), -2).value"


def _parse_nested(value: str, declared: str) -> str:
    return f"from_json(if({_is_nested(value)}, {value}, NULL), '{declared}', {_STRICT_OPTIONS})"


def _text(value: str) -> str:
    return f"if({_is_nested(value)}, NULL, {_strip_marker(value)})"


def _to_number(value: str, data_type: str) -> str:
    return f"if({_is_number(value)}, try_cast({_strip_marker(value)} AS {data_type}), NULL)"


def _is_nested(value: str) -> str:
    return f"(startswith({value}, '{{') OR startswith({value}, '['))"


def _is_number(value: str) -> str:
    """Detect an encoded number with a range check: digits sort between ``-`` and ``:`` in code point order."""
    return f"({value} >= '{_MARKER}-' AND {value} < '{_MARKER}:')"
