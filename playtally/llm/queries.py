"""Entry points that run each corpus operator on a directory of ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    substring_index,
    transform,
    when,
)

from playtally.llm import (
    exact_dedup,
    mixing,
    pii,
    resampling,
    simhash,
    url_filter,
    warc,
)
from playtally.llm.bpe import BpeCodec
from playtally.llm.corpus import read_corpus_table
from playtally.llm.licenses import scan_licenses
from playtally.llm.quality_rules import evaluate_quality
from playtally.sources.scratch import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, with cutoffs calibrated per language."""
    results = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    The target corpus is the documents labelled good. The sampling fraction equals the fraction of
    labelled documents that are good.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    good_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return resampling.importance_resample(
        docs, resampling.sample_high_quality_documents(docs, labels), good_fraction
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, directly by a rule or via an alias."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    round_trip = BpeCodec.from_rank_file(RANK_FILE).round_trip("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip.alias("coded")).selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document, cycling source weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row_key")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    fields = col("fields")
    read_error = col("damage")
    raise_read_error = raise_error(
        format_string("%s at byte %d of %s", read_error, "start", "file")
    )
    record_type = when(read_error.isNull(), fields["warc-type"]).otherwise(
        raise_read_error
    )
    content_length = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: ([0-9]+)", 1
    )
    stored_length = octet_length("payload")
    payload_bytes = when(
        record_type == "revisit", content_length.cast("long")
    ).otherwise(stored_length)
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id(fields["warc-record-id"]).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        record_type.alias("record_type"),
        warc.extract_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using the base patterns and a model trained on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = pii.train_span_model(pii.label_by_heuristics(docs))
    detections = docs.select("doc_id", pii.detect_pii(model).alias("found"))
    counts = [
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return detections.withColumn(
        "base", F.filter("found", lambda span: span.base)
    ).select(
        "doc_id",
        *counts,
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("found").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    return simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _format_spans(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
