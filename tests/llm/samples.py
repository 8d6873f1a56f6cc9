"""Helpers for building small test corpora."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def make_words(count: int, seed: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def make_text(count: int, seed: int) -> str:
    return " ".join(make_words(count, seed))


# The insults are made-up words.
VOCABULARY = make_words(200, 1)
INSULTS = ["grobnik", "snarfling", "Ümpelkopf"]


def make_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate (text, toxic) pairs. Every fourth text contains insults with optional random suffixes."""
    rng, examples = random.Random(seed), []
    for index in range(count):
        words, toxic = rng.choices(VOCABULARY, k=rng.randint(10, 150)), int(
            index % 4 == 0
        )
        words += [
            rng.choice(INSULTS) + rng.choice(["", "s", "ish", "!"])
            for _ in range(2 * toxic)
        ]
        examples.append((" ".join(rng.sample(words, len(words))), toxic))
    return examples


def make_arrow_table(name: str, records: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def table(spark: SparkSession, name: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records))


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def read_sample_texts(sample_dir: str, name: str = "documents") -> dict[int, str]:
    """Read a sample table's texts into a dict keyed by ID."""
    sample = pq.read_table(
        Path(sample_dir, f"{name}.parquet"), columns=SCHEMAS[name].names
    )
    return {
        row_id: text or ""
        for row_id, text in zip(
            sample[0].to_pylist(), sample[-1].to_pylist(), strict=True
        )
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
