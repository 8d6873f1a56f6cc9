"""All credentials here are made up for the tests."""

import random
import string

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.secret_scan import peak_entropy, scan_secrets
from tests.llm import brute_force
from tests.llm.samples import documents, get_executed_plan
from tests.support import evaluate, rows

RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Wy6Hk3Md5"


def collect_findings(spark, *texts, **options) -> list[list[tuple]]:
    results = rows(scan_secrets(documents(spark, *texts), **options))
    return [
        [(finding["kind"], finding["start"], finding["end"]) for finding in findings]
        for _, findings in results
    ]


def test_known_format_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "Password",
        "api_key",
        "APIKEY",
        "token",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "é😀",
        "x",
    ]
    parts += ["0123abcd4567", "Q7ZP2LX9", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(400)]
    texts += [
        "token=token: abcdefgh",
        "AKIA" + "7" * 24,
        "secret=12345 secret=123456",
        "😀 " + "ab" * 12,
    ]
    expected = [brute_force.find_known_secrets(text) for text in texts]
    assert {kind for findings in expected for kind, _, _ in findings} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_findings(spark, *texts, classes=()) == expected


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    alphabets = ["a", "ab", string.hexdigits, string.ascii_letters + "+/_=-"]
    values = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    expected = [brute_force.peak_entropy(value, 12) for value in values]
    assert evaluate(spark, peak_entropy(col("x"), 12), values) == pytest.approx(
        expected, abs=1e-6
    )


def test_entropy_detects_unknown_key_formats_even_with_padding(spark):
    padded = "A" * 300 + RANDOM_KEY + "A" * 300
    assert collect_findings(spark, f"😀 use {RANDOM_KEY}.", padded, "A1" * 300) == [
        [("entropy", 6, 32)],
        [("entropy", 0, 626)],
        [],
    ]


def test_each_character_class_has_its_own_threshold(spark):
    as_hex = "A1B2C3D4E5E5D4C3B2A1"
    as_base64 = "x1B2y3D4z5z5D4y3B2x1"
    assert brute_force.peak_entropy(as_hex, 20) == brute_force.peak_entropy(
        as_base64, 20
    )
    assert collect_findings(spark, as_hex, as_base64) == [[("entropy", 0, 20)], []]


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(3)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    assert sum(map(bool, collect_findings(spark, *keys))) >= 0.97 * len(keys)


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2b8c1d-9e4a-47d6-b5c0-7a1e6f9d2b84",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "src/main/QuickBrownFoxJumps_v2",
        "pneumonoultramicroscopicsilicovolcano",
    ]
    assert collect_findings(spark, *non_secrets, "token=EXAMPLE") == [[]] * len(
        non_secrets
    ) + [[("assign", 0, 13)]]
    assert all(collect_findings(spark, *non_secrets[1:4], allow_list=()))


def test_handles_many_secrets_and_very_long_secret(spark):
    many_findings, long_findings = collect_findings(
        spark, "é passwd=hunter22 " * 20_000, "a-" * 100_000 + RANDOM_KEY
    )
    assert many_findings == [("assign", 18 * i + 2, 18 * i + 17) for i in range(20_000)]
    assert long_findings == [("entropy", 0, 200_026)]


def test_scan_uses_no_shuffle_or_python_udfs(spark):
    plan = get_executed_plan(
        scan_secrets(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )
