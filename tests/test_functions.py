import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, numbers, rules, text
from tallyhouse.operators.sets import literal_rows
from tests.support import at, day, evaluate, rows


def test_trimming_handles_unicode_whitespace(spark):
    inputs = ["\t a b\u00a0\u3000", " \n", "", None, "\u200ba"]
    assert evaluate(spark, text.non_blank("x"), inputs) == [
        "a b",
        None,
        None,
        None,
        "\u200ba",
    ]
    assert evaluate(spark, text.is_blank("x"), inputs) == [
        False,
        True,
        True,
        None,
        False,
    ]


def test_as_number_accepts_only_plain_decimals(spark):
    invalid = ["1,200", "1e3", "NaN", "#DIV/0!", "+1", ".5", "1.", "1d", "١٢", "", None]
    assert evaluate(spark, text.as_number("x"), [" -1.50\u00a0", "007", *invalid]) == [
        -1.5,
        7,
        *[None] * len(invalid),
    ]


def test_as_date_accepts_only_complete_valid_iso_dates(spark):
    invalid = ["2025-02-30", "2025-2-3", "2025", "2025-02-03T00:00", "03.02.2025", None]
    assert evaluate(spark, text.as_date("x"), ["\t2024-02-29", *invalid]) == [
        day("2024-02-29"),
        *[None] * len(invalid),
    ]


def test_names_are_capitalized_after_separators(spark):
    assert evaluate(
        spark, text.capitalize_words("x"), ["ann-élise o'hara_x  y", ""]
    ) == ["Ann-Élise O'hara_X  Y", ""]


def test_surrogate_key_is_null_if_any_part_is_null(spark):
    expected = hashlib.sha256("ü|1".encode()).hexdigest()
    assert evaluate(spark, text.surrogate_key("x", lit(1)), ["ü", None]) == [
        expected,
        None,
    ]


def test_term_months_matches_spreadsheet_semantics(spark):
    end_dates = [
        day(end) for end in ("2025-02-28", "2025-03-31", "2026-01-30", "2024-12-31")
    ]
    assert evaluate(
        spark, dates.term_months(lit(day("2025-01-31")), "x"), end_dates, "date"
    ) == [1, 3, 12, 0]


def test_week_labels_use_the_iso_year(spark):
    days = [day("2027-01-01"), day("2025-12-29")]
    assert evaluate(spark, dates.iso_week_label("x"), days, "date") == [
        "53/2026",
        "01/2026",
    ]


def test_local_date_handles_daylight_saving_time(spark):
    timestamps = [at("2026-01-10T22:30"), at("2026-07-10T22:30")]
    local_dates = evaluate(
        spark, dates.local_date("x", "Europe/Zurich"), timestamps, "timestamp"
    )
    assert local_dates == [day("2026-01-10"), day("2026-07-11")]


def test_general_format_matches_printf_g(spark):
    rng = random.Random(1)
    samples = [
        18.0,
        0.594,
        1_500_000.0,
        999_999.5,
        100_000.5,
        100_001.5,
        0.0001,
        -12.34565,
        1_234_565.0,
    ]
    samples += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-2, 8), rng.randint(1, 4))
        for _ in range(5000)
    ]
    formatted = evaluate(
        spark, numbers.general_format(col("x")), [*samples, -0.0, None], "double"
    )
    assert formatted == [*(f"{sample + 0:g}" for sample in samples), "0", None]


def test_round_half_up_ignores_floating_point_noise(spark):
    samples = [1.0049999999, -2.675, 1.004999]
    assert evaluate(spark, numbers.round_half_up("x", 2), samples, "double") == [
        1.01,
        -2.68,
        1.0,
    ]


def test_fixed_rate_conversion_is_exact(spark):
    converted = numbers.convert_fixed_rate(
        lit(Decimal("-0.125")), col("x"), {"CHF": 1.0, "USD": 0.84}
    )
    assert evaluate(spark, converted, ["CHF", "USD", "JPY", None]) == [
        Decimal("-0.13"),
        Decimal("-0.11"),
        None,
        None,
    ]


def test_discounted_amount_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    lines = [(1.0, 1.005, 0.0), (3.0, 0.05, 110.0)]
    for _ in range(2000):
        lines.append(
            tuple(
                round(rng.uniform(0, upper), rng.randint(0, 6))
                for upper in (1e4, 1e6, 150)
            )
        )
    amount = numbers.discounted_amount(col("q"), col("p"), col("d"))
    for *line, actual in rows(
        literal_rows(spark, lines, "q double, p double, d double").withColumn(
            "amount", amount
        )
    ):
        quantity, price, discount = (Decimal(str(number)) for number in line)
        with localcontext(prec=60):
            assert actual == (quantity * price * (1 - discount / 100)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )


def test_first_matching_rule_takes_precedence(spark):
    size = rules.first_match(
        [("x > 10", "large"), (col("x") > 1, "medium")], default="other"
    )
    assert evaluate(spark, size, [11, 2, 0, None], "long") == [
        "large",
        "medium",
        "other",
        "other",
    ]


def test_flags_are_listed_in_order(spark):
    labels = rules.flag_labels({"positive": "x > 0", "even": "x % 2 = 0"})
    assert evaluate(spark, labels, [2, 1, -1, None], "long") == [
        "positive,even",
        "positive",
        None,
        None,
    ]
