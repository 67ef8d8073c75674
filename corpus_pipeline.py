"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in
shared storage, so losing an executor only recomputes part of one stage. All stages except the last
preserve the input schema. The first stage drops null and empty texts, the second drops duplicate
rows, and ties are always broken by the lowest id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import exact_dedup, mixing, quality_rules, simhash
from playtally.llm.bpe import BpeCodec
from playtally.llm.corpus import read_corpus_table, to_utf8_bytes
from playtally.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from playtally.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on the labels table."""
    return quality_rules.drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether the round trip is lossless."""
    round_trip = BpeCodec.from_rank_file(RANK_FILE).round_trip("text")
    encoded_df = docs.select(
        "doc_id",
        "source",
        to_utf8_bytes("text").alias("text"),
        round_trip.alias("coded"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.ids AS token_ids",
        "coded.decoded = text AS lossless",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages, releasing each input once its output is materialized."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage_fn = STAGES[num_stages - 1]
    return materialize_result(
        spark,
        lambda: stage_fn(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir),
    )
