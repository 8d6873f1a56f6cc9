import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import make_arrow_table, make_labelled_texts, make_text
from tests.support import rows


def test_pipeline_drops_toxic_duplicate_and_contaminated_documents_then_packs(
    spark, tmp_path
):
    examples = make_labelled_texts(120, seed=3)
    long_text = make_text(3000, 1)
    item = make_text(30, 2)
    texts = dict(enumerate(text for text, _ in examples))
    texts |= {
        200: examples[1][0].replace(" ", "\n "),
        201: long_text,
        202: f"{long_text} more",
        203: f"{make_text(50, 3)} {item}",
    }
    tables = {
        "documents": texts.items(),
        "labels": enumerate(toxic for _, toxic in examples),
        "benchmark": [(1, item)],
    }
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), tmp_path / f"{name}.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    restored = {}
    for doc_id, _, ids in rows(packed_df, "doc_id piece ids"):
        restored[doc_id] = restored.get(doc_id, b"") + ids
    expected_ids = [
        doc_id for doc_id, (_, toxic) in enumerate(examples) if not toxic
    ] + [201]
    assert restored == {
        doc_id: brute_force.packed_ids(brute_force.token_ids(texts[doc_id]))
        for doc_id in expected_ids
    }
    brute_force.assert_gapless(rows(packed_df, "sequence_id offset length"), 1024)
