"""Test retries of tasks that fail after producing all their output, simulating executor loss."""

from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallyhouse import create_session
from tallyhouse.llm import jobs
from tallyhouse.session import CHECKPOINT_DIR_SETTING
from tests.llm.samples import make_arrow_table, make_text
from tests.support import rows

JOBS = [
    jobs.token_files,
    jobs.benchmark_leaks,
    jobs.passage_removal,
    jobs.near_duplicates,
    jobs.packing_plan,
]


def run_calmly_and_with_failures(folder: Path) -> list[list]:
    """Run the jobs without and then with injected task failures, and return both sets of results.

    Requires a separate process because the shared test session allows only one attempt per task.
    """
    settings = {
        "spark.sql.shuffle.partitions": "2",
        CHECKPOINT_DIR_SETTING: str(folder / "shared"),
    }
    spark = create_session("local[4,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                (folder / f"died-{context.taskAttemptId()}").touch()
                raise ConnectionError("made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    def run_jobs() -> list:
        with ThreadPoolExecutor(len(JOBS)) as pool:
            return list(pool.map(lambda job: rows(job(spark, str(folder))), JOBS))

    with spark, pytest.MonkeyPatch.context() as patch:
        baseline = run_jobs()
        patch.setattr(dataframe_cls, "mapInArrow", map_and_fail_once)
        return [baseline, run_jobs()]


def test_results_are_unchanged_when_every_python_task_fails_once(tmp_path):
    item = make_text(30, 1)
    passage = make_text(100, 2)
    texts = [
        f"{make_text(17 * (n % 40), n % 40 + 3)} {[item, passage, '', ''][n % 4]}"
        for n in range(60)
    ]
    pq.write_table(
        make_arrow_table("documents", enumerate(texts)), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("benchmark", [(1, item)]), tmp_path / "benchmark.parquet"
    )

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        baseline, retried = pool.submit(run_calmly_and_with_failures, tmp_path).result()
    assert len(list(tmp_path.glob("died-*"))) > len(JOBS)
    assert all(baseline) and retried == baseline
