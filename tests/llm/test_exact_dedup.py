from hashlib import sha256

from pyspark.sql.functions import length

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.corpus import select_key_and_text
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tallyhouse.llm.runtime import materialize
from tests.llm.samples import documents, get_executed_plan, table
from tests.support import rows, spark_settings

TEXTS = ["a b", "a \t\r\nb", "A b", "a\xa0b", " a b", None, "", "\n", " ", "a\x0bb"]
EXPECTED_KEEP_IDS = [0, 0, 2, 3, 4, 5, 5, 7, 7, 0]


def test_normalizes_only_ascii_whitespace_runs(spark):
    actual = rows(
        find_duplicate_groups(documents(spark, *TEXTS)),
        "doc_id keep_id group_size kept text_sha256",
    )
    assert [row[:4] for row in actual] == [
        (i, keep_id, EXPECTED_KEEP_IDS.count(keep_id), i == keep_id)
        for i, keep_id in enumerate(EXPECTED_KEEP_IDS)
    ]
    assert actual[1][4] == sha256(b"a b").hexdigest()


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups = find_duplicate_groups(
        documents(spark, *TEXTS), content_hash=lambda content: length(content) % 2
    )
    assert rows(groups, "doc_id keep_id") == list(enumerate(EXPECTED_KEEP_IDS))


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark):
    docs = table(
        spark,
        "documents",
        [(7, "x"), (7, "x"), (None, "x"), (7, "y"), (None, "z"), (-1, "y")],
    )
    assert rows(drop_exact_duplicates(docs)) == [(None, "z"), (-1, "y"), (7, "x")]


def test_lookup_with_saturated_bloom_filter_shuffles_each_side_once_and_drops_false_positives(
    spark,
):
    texts = select_key_and_text(materialize(documents(spark, *map(str, range(2000)))))
    keys = materialize(texts.filter("key.id < 1000").select("key"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fetched = exact_dedup._lookup_texts(texts, keys, cell_bits=1)
        assert get_executed_plan(fetched).count("Exchange hashpartitioning(key") == 2
        assert sorted(int(row.text) for row in fetched.collect()) == list(range(1000))
