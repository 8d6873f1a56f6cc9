import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.operators import (
    hierarchy,
    history,
    intervals,
    joins,
    merge,
    ranking,
    reshape,
    schema,
)
from tallyhouse.operators.classify import TextRule, classify_text
from tallyhouse.operators.sets import literal_rows
from tests.support import at, day, rows, values


@pytest.fixture
def table(spark):
    return lambda ddl, *records: literal_rows(spark, records, ddl)


def test_null_keys_match_only_in_null_safe_joins(table):
    facts_df = table("k int", (1,), (2,), (None,))
    lookup_df = table("k int, v string", (1, "one"), (None, "none"))
    assert rows(joins.lookup(facts_df, lookup_df, "k")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert values(joins.keep_matching(facts_df, lookup_df, "k"), "k") == [1]
    assert values(joins.drop_matching(facts_df, lookup_df, "k"), "k") == [None, 2]
    assert values(
        joins.drop_matching(facts_df, lookup_df, "k", nulls_equal=True), "k"
    ) == [2]
    assert rows(
        joins.flag_matching(facts_df, lookup_df.union(lookup_df), "k", "found")
    ) == [(None, False), (1, True), (2, False)]


def test_fan_out_join_matches_left_join(table):
    facts_df = table("k int", (1,), (2,), (None,))
    matches_df = table("k int, v string", (1, "a"), (1, "b"), (None, "c"), (3, "d"))
    assert rows(joins.fan_out_join(facts_df, matches_df, "k")) == rows(
        facts_df.join(matches_df, "k", "left")
    )


def test_wildcard_rule_expands_to_all_group_members(table):
    rules_df = table(
        "g int, m int, rule string",
        (1, None, "all"),
        (1, 10, "own"),
        (2, 10, "wrong group"),
    )
    members_df = table("g int, m int", (1, 10), (1, 11), (3, 30))
    assert rows(joins.expand_wildcard(rules_df, members_df, "g", "m"), "m rule") == [
        (10, "all"),
        (10, "own"),
        (11, "all"),
    ]


def test_reconcile_keeps_keys_from_both_sides(table):
    left_df = table("k int, a int", (1, 5), (2, 3))
    right_df = table("k int, b int", (2, 1), (3, 4))
    reconciled_df = joins.reconcile(left_df, right_df, ["k"], ("a", "b"))
    assert rows(reconciled_df, "k difference") == [(1, 5), (2, 2), (3, -4)]


def test_ranking_sorts_nulls_lowest(table):
    versions_df = table(
        "k int, a int, b int",
        (1, None, 9),
        (1, 2, 1),
        (1, 2, None),
        (None, 1, 1),
        (None, 2, 2),
    )
    assert rows(ranking.latest_by_key(versions_df, ["k"], ["a", "b"])) == [
        (None, 2, 2),
        (1, 2, 1),
    ]
    assert rows(ranking.first_by_key(versions_df, ["k"], ["a", "b"])) == [
        (None, 1, 1),
        (1, None, 9),
    ]
    assert values(ranking.latest_snapshot(versions_df, "a"), "b") == [None, 1, 2]


def test_primary_and_others_preserves_order_and_duplicates(table):
    offers_df = table(
        "k int, place int, v int",
        (1, 3, 7),
        (1, None, None),
        (1, 2, None),
        (1, 1, 8),
        (1, 4, 8),
        (2, 1, 5),
    )
    ranked_df = ranking.primary_and_others(offers_df, ["k"], ["place"], "v", "others")
    assert rows(ranked_df, "k v others") == [(1, None, [8, 7, 8]), (2, 5, [])]


def test_transfer_splits_into_two_offsetting_legs(table):
    legs_df = reshape.to_signed_legs(
        table("a int, b int, q double", (1, None, 2.5)), "a", "b", "q"
    )
    assert rows(legs_df, "leg a signed_qty") == [("dest", None, 2.5), ("src", 1, -2.5)]


def test_conforms_to_new_schema_and_detects_type_changes(table):
    old_df = table("`a b` int, gone string", (1, "x"))
    new_df = table("added date, `a b` string")
    assert rows(schema.conform_to_schema(old_df, new_df.schema)) == [(None, "1")]
    assert schema.find_type_changes(old_df, new_df) == {"a b": ("int", "string")}


def test_upsert_can_remove_replaced_keys(table):
    target_df = table(
        "k int, v string", (1, "old"), (2, "old"), (3, "old"), (None, "old")
    )
    batch_df = table("k int, v string", (1, None), (None, "new"))
    assert rows(merge.upsert(target_df, batch_df, ["k"])) == [
        (None, "new"),
        (1, None),
        (2, "old"),
        (3, "old"),
    ]
    replaced_keys_df = table("k int", (1,), (2,), (None,))
    assert values(merge.upsert(target_df, batch_df, ["k"], replaced_keys_df), "k") == [
        None,
        1,
        3,
    ]


def test_incremental_merge_replaces_whole_rows_and_is_idempotent(table):
    target_df = table(
        "k int, v string, since int", (1, "old", None), (2, "untouched", 0)
    )
    batch = [(1, "a", 1, 1), (1, None, 2, 2), (3, "c", 2, 2), (3, "b", 1, 1)]
    changes_df = table("k int, v string, since int, n int", *batch)
    merged_df = merge.merge_increment(
        target_df, changes_df, ["k"], ["n"], keep_first=["since"]
    )
    assert rows(merged_df) == [(1, None, None), (2, "untouched", 0), (3, "c", 1)]
    assert rows(
        merge.merge_increment(merged_df, changes_df, ["k"], ["n"], keep_first=["since"])
    ) == rows(merged_df)


def test_snapshot_merge_updates_restores_and_soft_deletes_rows(table):
    first = at("2026-07-01")
    second = at("2026-07-02")
    third = at("2026-07-03")
    mirror_df = merge.merge_snapshot(
        None,
        table("id int, fax string", *((n, "f") for n in (1, 2, 3, 4, None))),
        first,
    )
    mirror_df = merge.merge_snapshot(
        mirror_df, table("id int, fax string", (1, "g"), (2, None)), second
    )
    mirror_df = merge.merge_snapshot(
        mirror_df, table("id int, mail string", (1, "m"), (3, "m"), (5, "m")), third
    )
    assert rows(mirror_df, "id fax mail _synced_at _deleted_at") == [
        (1, "g", "m", third, None),
        (2, None, None, third, third),
        (3, "f", "m", third, None),
        (4, "f", None, second, second),
        (5, None, "m", third, None),
    ]


def test_keyless_rows_are_deduplicated_by_content(table):
    tags_df = table(
        "a string, b string", ("x", None), ("x", None), (None, "x"), ("x", "")
    )
    assert merge.merge_snapshot(None, tags_df, at("2026-07-01")).count() == 3


def test_months_are_expanded_within_calendar_bounds(table):
    terms_df = table(
        "k int, start date, end date",
        (1, day("2025-11-30"), day("2026-05-01")),
        (2, day("2026-02-01"), day("2026-01-31")),
        (3, None, day("2026-02-01")),
    )
    months_df = intervals.expand_months(
        terms_df, "start", "end", first=day("2025-12-01"), last=day("2026-02-01")
    )
    assert rows(months_df, "k month_date") == [
        (1, day(month)) for month in ("2025-12-01", "2026-01-01", "2026-02-01")
    ]


def test_asof_join_matches_linear_search(table):
    rng, start = random.Random(3), day("2025-01-01")
    series = [
        (key, start + timedelta(offset), rng.choice([offset, offset, None]))
        for key in "ab"
        for offset in rng.sample(range(400), 12)
    ]
    facts = [
        (key, start + timedelta(offset))
        for key in ("a", "b", "c", None)
        for offset in range(-40, 500)
    ]
    joined_df = intervals.asof_join(
        table("k string, d date", *facts, ("a", None)),
        table("k string, s date, v int", *series),
        "k",
        "d",
        "s",
    )
    actual = rows(joined_df, "k d v")
    assert len(actual) == len(facts) + 1
    for key, as_of_date, value in actual:
        candidates = [
            row
            for row in series
            if row[0] == key and as_of_date and row[1] <= as_of_date
        ]
        assert value == (max(candidates)[2] if candidates else None)


@pytest.mark.parametrize("limit", [1, 2, 5, 8])
def test_walk_hierarchy_matches_brute_force_path_enumeration(table, limit):
    rng = random.Random(limit)
    edges = [
        (rng.randrange(9), rng.randrange(9), rng.choice([1.0, 2.0, 0.5, None]))
        for _ in range(15)
    ]
    expected = defaultdict(list)

    def collect_paths(root, node, depth, quantity):
        for parent, child, weight in edges:
            if parent == node and depth < limit:
                path_quantity = quantity and weight and quantity * weight
                expected[root, child].append((depth + 1, path_quantity))
                collect_paths(root, child, depth + 1, path_quantity)

    for root in range(9):
        collect_paths(root, root, 0, 1.0)
    edges_df = table(
        "parent int, child int, quantity double, depth int, paths long",
        *((*edge, 1, 1) for edge in edges)
    )
    assert rows(
        hierarchy.summarize_paths(hierarchy.walk_hierarchy(edges_df, limit))
    ) == [
        (
            *endpoints,
            max(depth for depth, _ in paths),
            sum(quantity or 0 for _, quantity in paths) or None,
            len(paths),
        )
        for endpoints, paths in sorted(expected.items())
    ]


def test_previous_values_cross_block_boundaries(table):
    series_df = table(
        "k int, n int, v string",
        (1, 1, "a"),
        (1, 2, None),
        (1, 7, "c"),
        (1, 9, "d"),
        (2, 3, "x"),
    )
    lagged_df = history.with_previous(series_df, ["k"], ["n"], "v", expr("n DIV 3"))
    assert [row[-1] for row in rows(lagged_df, "k n previous_v")] == [
        None,
        "a",
        None,
        "c",
        None,
    ]


def test_history_matches_gap_filled_snapshots(table):
    rng = random.Random(4)
    days = [day("2026-01-01") + timedelta(10 * step) for step in range(7)]
    observations = {
        (k, d): rng.choice(["a", "a", "b", None])
        for k in range(40)
        for d in days
        if rng.random() < 0.6
    }
    expected = []
    for key in sorted({key for key, _ in observations}):
        timeline = [
            d
            for d in days
            if d >= min(snapshot_date for k, snapshot_date in observations if k == key)
        ]
        states = {
            d: ((key, d) in observations, observations.get((key, d))) for d in timeline
        }
        for version_no, (state, version_dates) in enumerate(
            groupby(timeline, states.get), 1
        ):
            version_dates = list(version_dates)
            valid_to = (
                None
                if version_dates[-1] == days[-1]
                else version_dates[-1] + timedelta(9)
            )
            expected.append(
                (key, version_no, *state, version_dates[0], version_dates[-1], valid_to)
            )
    snapshots_df = table(
        "k int, d date, v string",
        *((*row_key, value) for row_key, value in observations.items())
    )
    versions_df = history.snapshots_to_history(
        snapshots_df, "k", "d", tracked=["v"], carried=[]
    )
    assert (
        rows(versions_df, "k version_no is_present v valid_from last_observed valid_to")
        == expected
    )


def test_rule_lists_are_independent_and_skip_invalid_rules(table):
    rules = [
        TextRule("kind", "(unclosed", "broken pattern"),
        TextRule("kind", None, "no pattern"),
        TextRule("kind", "tool", "unknown basis", "miles", 0, 99),
        TextRule("kind", "tool", "no bound", "paid", 0, None),
        TextRule("kind", "^tool$", "seat", "paid", 18, 24),
        TextRule("kind", "free", None),
        TextRule("kind", "tool", "usage"),
        TextRule("vendor", "^tool", "Tool Co"),
    ]
    payments_df = table(
        "t string, a double",
        ("tool", -24.0),
        ("tool", 24.01),
        ("free tool", 0.0),
        (None, 20.0),
    )
    classified_df = classify_text(
        payments_df, col("t"), {"paid": col("a")}, rules, ["kind", "vendor", "unruled"]
    )
    assert rows(classified_df) == [
        (None, 20.0, None, None, None),
        ("free tool", 0.0, None, None, None),
        ("tool", -24.0, "seat", "Tool Co", None),
        ("tool", 24.01, "usage", "Tool Co", None),
    ]
