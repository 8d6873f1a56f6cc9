"""Rule-based row classification using ordered lists of regex patterns and amount ranges."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, expr, from_json, get, lit

from tallyhouse.operators.reshape import with_column_no_pushdown
from tallyhouse.session import stage

log = logging.getLogger(__name__)

RULES_PER_PASS = 2000

_RULE_SCHEMA = "struct<attribute: string, pattern: int, label: string, basis: string, low: double, high: double>"


@dataclass(frozen=True)
class TextRule:
    """Sets ``attribute`` to ``label`` when ``pattern`` matches anywhere in the text.

    If ``basis`` is set, the absolute value of the amount it names must also be between ``low`` and ``high``, inclusive.
    """

    attribute: str | None
    pattern: str | None
    label: str | None
    basis: str | None = None
    low: float | None = None
    high: float | None = None


def classify_text(
    df: DataFrame,
    text: Column,
    amounts: Mapping[str, Column],
    rules: Iterable[TextRule],
    attributes: Sequence[str],
) -> DataFrame:
    """Add one column per attribute with the label of its first matching rule, or null if none matches.

    Rules are applied in fixed-size batches, so neither the query plan nor driver memory grows with the rule count.
    A batch needs no join or shuffle, and evaluates each distinct pattern once per row. A rule with an invalid
    pattern or an unknown basis never matches.
    """
    amount_map = create_map(
        *(
            arg
            for basis, col in amounts.items()
            for arg in (lit(basis), col.cast("double"))
        )
    )
    match_cols = {
        attribute: f"_winner_{index}" for index, attribute in enumerate(attributes)
    }
    initial_matches = dict.fromkeys(match_cols.values(), lit(None).cast(_RULE_SCHEMA))
    df = df.withColumns(
        {
            "_text": text,
            "_sizes": amount_map.cast("map<string, double>"),
            **initial_matches,
        }
    )
    for index, batch in enumerate(
        batched(
            (rule for rule in rules if rule.attribute in match_cols), RULES_PER_PASS
        )
    ):
        df = _apply_rule_batch(stage(df) if index else df, batch, match_cols)
    labels = {attribute: F.col(name)["label"] for attribute, name in match_cols.items()}
    return df.withColumns(labels).drop("_text", "_sizes", *initial_matches)


def _apply_rule_batch(
    df: DataFrame, rules: Sequence[TextRule], match_cols: Mapping[str, str]
) -> DataFrame:
    """Assign the first matching rule to each still-unmatched attribute. Rules are embedded as one constant array."""
    patterns = filter(
        partial(_is_valid_java_regex, df.sparkSession),
        dict.fromkeys(rule.pattern for rule in rules),
    )
    pattern_ids = {pattern: index for index, pattern in enumerate(patterns)}
    rule_dicts = [
        vars(rule) | {"pattern": pattern_ids[rule.pattern]}
        for rule in rules
        if rule.pattern in pattern_ids
    ]
    pattern_matches = expr(
        f"array({', '.join(map(_regex_match_sql, pattern_ids))})"
    ).cast("array<boolean>")
    cond = "_found[rule.pattern] AND (rule.basis IS NULL OR abs(_sizes[rule.basis]) BETWEEN rule.low AND rule.high)"
    rule_array = from_json(lit(json.dumps(rule_dicts)), f"array<{_RULE_SCHEMA}>")

    df = with_column_no_pushdown(df, "_found", pattern_matches).withColumn(
        "_rules", rule_array
    )
    df = with_column_no_pushdown(
        df, "_holding", expr(f"filter(_rules, rule -> {cond})")
    )
    first_matches = {
        name: coalesce(name, _first_matching_rule(attribute))
        for attribute, name in match_cols.items()
    }
    return df.withColumns(first_matches).drop("_found", "_rules", "_holding")


def _first_matching_rule(attribute: str) -> Column:
    return get(F.filter("_holding", lambda rule: rule["attribute"] == attribute), 0)


def _regex_match_sql(pattern: str) -> str:
    """Build an RLIKE expression, hex-encoding the pattern to avoid escaping.

    ``(?d)`` makes line feed the only line terminator, as in most other regex engines.
    """
    return f"_text RLIKE concat('(?d)', string(X'{pattern.encode().hex()}'))"


def _is_valid_java_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Validate the pattern on the JVM, where it will run, because Python's regex syntax differs."""
    if pattern is None:
        return False
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        log.warning("Ignoring rules with the invalid pattern %r", pattern)
        return False
    return True
