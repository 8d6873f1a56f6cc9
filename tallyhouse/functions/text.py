"""Clean and parse manually entered text. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    nullif,
    overlay,
    regexp_extract,
    rlike,
    sha2,
    split,
    transform,
    upper,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or all whitespace; return null for null input."""
    return ~rlike(text, lit(r"\P{IsWhite_Space}"))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null, without trimming."""
    return nullif(text, lit(""))


def non_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return null_if_empty(trim_whitespace(text))


def as_number(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; ``1,200``, ``1e3`` and ``NaN`` become null."""
    return _extract_full_match(r"-?\d+(?:\.\d+)?", text).try_cast("double")


def as_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date; return null for anything else."""
    return _extract_full_match(r"(?!0000)\d{4}-\d\d-\d\d", text).try_cast("date")


def capitalize_words(text: Column | str) -> Column:
    """Upper-case the first character and each one after a space, hyphen or underscore."""
    words = split(text, "(?<=[ _-])")
    return array_join(
        transform(words, lambda word: overlay(word, upper(word.substr(1, 1)), 1, 1)), ""
    )


def surrogate_key(*cols: Column | str) -> Column:
    """Return the hex SHA-256 of the columns concatenated with ``|``, or null if any of them is null."""
    delimited = [part for col in cols for part in (lit("|"), col)][1:]
    return sha2(concat(*delimited), 256)


def _extract_full_match(pattern: str, text: Column | str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return null_if_empty(
        regexp_extract(
            text, rf"^\p{{IsWhite_Space}}*({pattern})\p{{IsWhite_Space}}*\z", 1
        )
    )
