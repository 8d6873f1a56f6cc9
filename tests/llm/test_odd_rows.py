"""Edge cases: nulls, empty and very long texts, duplicate rows and IDs, conflicting column names, and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tests.llm import brute_force
from tests.llm.samples import SCHEMAS, make_arrow_table, make_text

ITEM, TWICE = make_text(30, 1), make_text(90, 2)
# A long text that ends with a fake password, a license notice and the benchmark item.
LONG_TEXT = f"{make_text(60_000, 3)} password=hunter22 under the MIT license {ITEM}"
TABLES = {
    "documents": [
        (1, None),
        (2, ""),
        (3, LONG_TEXT),
        (4, TWICE),
        (4, TWICE),
        (5, "one"),
        (5, "other"),
        (None, "one"),
    ],
    "labels": [(1, 0), (2, None), (3, 0), (3, 0), (5, 0), (None, 1), (99, 1)],
    "benchmark": [(1, ITEM), (1, ITEM), (2, None), (None, "")],
    "pages": [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>Hi."),
        (None, "u", "<p>Hi."),
        (3, "u", f"<p>{LONG_TEXT}"),
    ],
}
CONFLICTING_COLUMNS = "key row hash score toxic fingerprint kept count ids length piece offset start a.b _copy_number".split()
TOKEN_COUNTS = [
    1,
    1,
    len(brute_force.token_ids(LONG_TEXT)),
    len(brute_force.token_ids(TWICE)),
    2,
    2,
    2,
]

# Maps each job to the columns to check and their expected rows, sorted.
EXPECTED = {
    jobs.secret_report: ("n_assign", [(0,)] * 7 + [(1,)]),
    jobs.exact_duplicates: (
        "doc_id keep_id",
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (5, 5), (None, 5)],
    ),
    jobs.page_texts: (
        "page_id n_chars",
        [(1, 0), (2, 0), (3, len(LONG_TEXT)), (None, 3), (None, 3)],
    ),
    jobs.token_files: (
        "doc_id n_tokens",
        list(zip([1, 2, 3, 4, 5, 5, None], TOKEN_COUNTS)),
    ),
    jobs.benchmark_leaks: (
        "doc_id n_items",
        [(1, 0), (2, 0), (3, 1), (4, 0), (5, 0), (5, 0), (None, 0)],
    ),
    jobs.toxicity_scores: ("predicted", [(0,)] * 8),
    jobs.passage_removal: ("n_removed", [(0,)] * 7),
    jobs.near_duplicates: (
        "doc_id component_id",
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (5, 5), (None, 5)],
    ),
    jobs.license_report: ("labels", [("",)] * 7 + [("mit",)]),
    jobs.packing_plan: (
        "piece",
        [(0,)] * 6 + [(piece,) for piece in range(-(-TOKEN_COUNTS[2] // 1024))],
    ),
}
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 2, 3, 4, 4, 5, 5, None],
    "exact_dedup": [1, 3, 4, 5, 5],
    "simhash_near_dedup": [1, 3, 4, 5, 5],
    "benchmark_decontamination": [1, 2, 4, 4, 5, 5, None],
}
STAGES = dict(corpus_pipeline.STAGES)


def run_jobs_and_stages(
    spark, data_dir: Path, tables: dict[str, list]
) -> dict[object, Future]:
    for name, records in tables.items():
        table = make_arrow_table(name, records)
        for column in (
            column
            for column in CONFLICTING_COLUMNS
            if column not in SCHEMAS[name].names
        ):
            table = table.append_column(
                column, pa.array([column] * len(records), pa.string())
            )
        pq.write_table(
            table.append_column("lang", pa.nulls(len(records), pa.string())),
            data_dir / f"{name}.parquet",
        )

    def run_stage(name: str) -> pa.Table:
        return STAGES[name](
            spark, read_table(spark, str(data_dir), "documents"), str(data_dir)
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, str(data_dir)).toArrow(), job)
            for job in EXPECTED
        }
        return futures | {name: pool.submit(run_stage, name) for name in STAGES}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> dict[object, Future]:
    return run_jobs_and_stages(spark, tmp_path_factory.mktemp("odd"), TABLES)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> dict[object, Future]:
    return run_jobs_and_stages(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, [])
    )


def to_sorted_rows(result: pa.Table, columns: str) -> list[tuple]:
    selected = result.select(columns.split()).sort_by(
        [(name, "ascending") for name in columns.split()]
    )
    return [tuple(row.values()) for row in selected.to_pylist()]


@pytest.mark.parametrize("job", EXPECTED)
def test_job_handles_edge_case_rows(odd, job):
    columns, expected = EXPECTED[job]
    assert to_sorted_rows(odd[job].result(), columns) == expected


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_filter_stage_handles_edge_case_rows_and_preserves_columns(odd, name):
    result = odd[name].result()
    assert result.column_names == ["doc_id", "text", *CONFLICTING_COLUMNS, "lang"]
    assert to_sorted_rows(result, "doc_id") == [
        (doc_id,) for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]
    assert all(
        set(result[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
    )


def test_packing_stage_packs_each_edge_case_document_once(odd):
    placements = to_sorted_rows(
        odd["best_fit_packing"].result(), "sequence_id offset length"
    )
    brute_force.assert_gapless(placements, 1024)
    assert sum(length for *_, length in placements) == sum(TOKEN_COUNTS)


@pytest.mark.parametrize("step", [*EXPECTED, *STAGES])
def test_empty_input_returns_no_rows_with_same_schema(odd, empty, step):
    assert len(empty[step].result()) == 0
    assert empty[step].result().schema == odd[step].result().schema
