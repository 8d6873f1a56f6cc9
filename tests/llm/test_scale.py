"""Test query plan properties that only matter on large or skewed corpora."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import keep_documents, select_key_and_text, read_table
from tallyhouse.llm.runtime import materialize
from tests.llm.samples import get_executed_plan
from tests.support import spark_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_keep_documents_shuffles_documents_once_after_partial_deduplication(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    with spark_settings(spark, NO_BROADCASTS):
        plan = get_executed_plan(
            keep_documents(
                docs_df, materialize(select_key_and_text(docs_df).select("key"))
            )
        )
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job", [jobs.secret_report, jobs.page_texts, jobs.license_report]
)
def test_scan_job_reads_table_once_without_shuffle(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_exact_deduplication_runs_entirely_in_jvm(spark, sample_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_executed_plan(jobs.exact_duplicates(spark, sample_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
