"""Detect credentials in text by matching known formats and flagging high-entropy strings.

The whole scan is one column expression: it needs no shuffle and no Python on the executors.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import text_or_empty


class SecretFormat(NamedTuple):
    """A match of ``pattern`` is a secret if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Entropy threshold for strings over ``alphabet``: ``min_bits`` per character in some sliding ``window``."""

    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

FORMATS = (
    SecretFormat("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretFormat("access", r"AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", r"[0-9a-f]{24,}"),
)

# Most specific first: hexadecimal, single-case alphanumeric, Base64. Over 90% of random strings that are one window
# long reach the threshold, as do nearly all longer ones.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.0),
    CharacterClass("A-Z0-9=", 20, 3.5),
    CharacterClass("a-z0-9", 20, 3.5),
    CharacterClass("A-Za-z0-9+/_=-", 20, 3.8),
)

# Known high-entropy false positives. A candidate is suppressed if it contains a match for any of these patterns.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # alphabets and keyboard rows
    r"^(?:(?:[a-z]*+(?:[A-Z][a-z]{2,}+)++|[a-z]++|[A-Z]++)?[0-9]*+(?:[+/_=-]++|$))++$",  # words, names and paths
)

ENTROPY_KIND = "entropy"

_CANDIDATE = "[A-Za-z0-9+/_-]{{{shortest},}}={{0,2}}"
_FIRST_SYMBOL, _LAST_SYMBOL = ord("+"), ord("z")
_FIXED_POINT = 2**32


def scan_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, an array of (start, end, kind, entropy).

    Positions are zero-based code point offsets, and ``end`` is exclusive. Findings are sorted by start, then by kind
    in ``formats`` order, with ``entropy`` last. Only that kind has an entropy value, in bits per character of its
    highest-entropy window, and only that kind is filtered by ``allow_list``. Secret values are not returned.

    Null or empty text has no findings. Each row is scanned independently, including duplicates and rows without an id.
    """
    text = text_or_empty()
    finding_arrays = [
        _format_findings(text, secret_format, rank)
        for rank, secret_format in enumerate(formats)
    ]
    finding_arrays.append(_entropy_findings(text, classes, allow_list, len(formats)))
    findings = transform(
        sort_array(concat(*finding_arrays)), lambda finding: finding.dropFields("rank")
    )
    return docs.select("doc_id", findings.alias("findings"))


def peak_entropy(value: Column, window: int) -> Column:
    """Return the maximum Shannon entropy of any ``window`` consecutive characters, or null if ``value`` is shorter.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its symbol counts c. Each step changes two
    counts and updates the sum incrementally. The sum is a fixed-point integer to avoid floating-point drift.
    """
    weights = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT)
        for count in range(window + 2)
    ]
    weight_deltas = array(
        *(
            lit(current - previous).cast("long")
            for previous, current in pairwise(weights)
        )
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        is_full = leaving >= 0
        removed_weight = when(
            is_full, weight_deltas[state["counts"][leaving] - 1]
        ).otherwise(0)
        added_weight = weight_deltas[
            state["counts"][entering] - (entering == leaving).cast("int")
        ]
        counts = transform(
            state["counts"],
            lambda count, index: count
            + (index == entering).cast("int")
            - (index == leaving).cast("int"),
        )
        return build_state(
            counts,
            state["total"] + added_weight - removed_weight,
            least(state["lowest"], when(is_full, state["total"])),
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, index: struct(
                symbol.alias("entering"),
                coalesce(get(symbols, index - window), lit(-1)).alias("leaving"),
            ),
        )

    symbols = transform(
        split(value, ""), lambda character: F.ascii(character) - _FIRST_SYMBOL
    )
    zero_counts = array_repeat(lit(0), _LAST_SYMBOL - _FIRST_SYMBOL + 1)
    initial_state = build_state(
        zero_counts, lit(0).cast("long"), lit(None).cast("long")
    )
    min_total = aggregate(
        _let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: least(state["lowest"], state["total"]),
    )
    return when(
        length(value) >= window,
        math.log2(window) - min_total / float(window * _FIXED_POINT),
    )


def _format_findings(text: Column, secret_format: SecretFormat, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(
                regexp_extract(
                    match["value"], secret_format.pattern, secret_format.group
                )
            )
            >= secret_format.min_length
        )

    matches = F.filter(_find_matches(text, secret_format.pattern), meets_min_length)
    return transform(
        matches,
        lambda match: _build_finding(
            match, rank, secret_format.kind, lit(None).cast("double")
        ),
    )


def _entropy_findings(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rank: int,
) -> Column:
    def is_not_allow_listed(match: Column) -> Column:
        return ~array_contains(
            array(lit(False), *(match["value"].rlike(rule) for rule in allow_list)),
            True,
        )

    def entropy_if_high(value: Column) -> Column:
        entropy = lit(None).cast("double")
        for alphabet, window, min_bits in reversed(classes):
            high_entropy = _null_if_below(peak_entropy(value, window), min_bits)
            entropy = when(value.rlike(f"^[{alphabet}]+$"), high_entropy).otherwise(
                entropy
            )
        return entropy

    pattern = _CANDIDATE.format(
        shortest=min((char_class.window for char_class in classes), default=1)
    )
    candidates = F.filter(_find_matches(text, pattern), is_not_allow_listed)
    scored = transform(
        candidates,
        lambda match: _build_finding(
            match, rank, ENTROPY_KIND, entropy_if_high(match["value"])
        ),
    )
    return F.filter(scored, lambda finding: finding["entropy"].isNotNull())


def _build_finding(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.alias("entropy"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return (value, end) for each leftmost non-overlapping match. Ends are prefix sums of gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would copy it for every element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        )

    return _let(numbers, scan)


def _null_if_below(value: Column, threshold: float) -> Column:
    return _let(value, lambda x: when(x >= threshold, x))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]
