"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import packing, toxicity
from tallyhouse.llm.corpus import select_key_and_text, read_table
from tallyhouse.llm.decontamination import find_overlaps
from tallyhouse.llm.exact_dedup import find_duplicate_groups
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.license_scan import BASE_NOTICES, scan_licenses
from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.secret_scan import ENTROPY_KIND, scan_secrets
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.session import scratch_dir


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document.

    Columns: doc_id; n_assign, n_access and n_hex for the known formats; base_sha256, a digest of their spans for
    change detection; spans, all findings as comma-separated ``kind:start:end``; n_entropy.
    """

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    known_format_findings = F.filter(
        "findings", lambda finding: finding["kind"] != ENTROPY_KIND
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(known_format_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings(ENTROPY_KIND),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Columns: doc_id, keep_id (the smallest id in the group), group_size, kept, text_sha256.
    """
    return find_duplicate_groups(read_table(spark, data_dir, "documents")).drop("key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page. Columns: page_id, url, text, n_chars."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store (temporary by default) and list the documents read back from it.

    Columns: doc_id, start (total tokens in all preceding documents), n_tokens, ids_crc32.
    """
    store = TokenStore(spark, store_dir or scratch_dir(spark))
    store.write(read_table(spark, data_dir, "documents"))
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for contamination with benchmark test items.

    Columns: doc_id, contaminated, n_items (number of matched items), coverage (highest item coverage, or 0 if none).
    """
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    leaks = overlaps.groupBy("key").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    report = (
        select_key_and_text(docs)
        .select("key")
        .distinct()
        .join(leaks, "key", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return report.selectExpr(
        "key.id AS doc_id", "n_items > 0 AS contaminated", "n_items", "coverage"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    Columns: doc_id, held_out (label excluded from training, so usable for evaluation), score, predicted.
    """
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte passages that occur more than once, and report removal statistics per document.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of 3.

    Columns: doc_id, fingerprint (16 hex digits), component_id (the smallest id in the group), kept.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.drop("key").withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices found in each document.

    Columns: doc_id; n_words; n_base, first_word, last_word and base_labels for exact matches of the MIT, Apache 2 and
    CC BY-NC notices; labels of all matches, including fuzzy ones; score of the best match, or 0 if none; spans as
    comma-separated ``label:start:end``.
    """

    def format_labels(hits: Column) -> Column:
        return array_join(sort_array(array_distinct(hits["label"])), ",")

    hits = col("hits")
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_hits = F.filter(
        hits, lambda hit: (hit["edits"] == 0) & hit["phrase"].isin(base_phrases)
    )
    spans = transform(
        hits, lambda hit: concat_ws(":", hit["label"], hit["start"], hit["end"])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_hits).cast("long").alias("n_base"),
        array_min(base_hits["first_word"]).alias("first_word"),
        array_max(base_hits["first_word"]).alias("last_word"),
        format_labels(base_hits).alias("base_labels"),
        format_labels(hits).alias("labels"),
        coalesce(array_max(hits["score"]), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token training sequences, heuristically minimizing the sequence count.

    Columns, per chunk: doc_id, piece, start (within the document), length, ids_crc32, sequence_id, offset.
    """
    return packing.pack(
        build_checksummed_chunks(read_table(spark, data_dir, "documents")).drop("ids")
    ).drop("key")


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into chunks and add an ``ids_crc32`` checksum so readers can verify each chunk's tokens."""
    return packing.chunk_documents(docs).withColumn("ids_crc32", crc32("ids"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on the labels that are not held out."""
    return toxicity.train(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    """Return the holdout predicate, which matches a deterministic 20% of ids and all rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
