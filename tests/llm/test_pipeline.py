"""End-to-end tests of the corpus pipeline, with injected low-quality and duplicate documents."""

from collections import Counter

import corpus_pipeline
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text


def write_corpus(spark, corpus_dir, records, labels):
    documents(spark, records).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = create_local_dataframe(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [(n, generate_text(n, 150), "en", f"s{n % 3}") for n in range(100, 400)]
    low_quality = [
        (n, generate_text(n).replace(" ", "### "), "en", "s0") for n in range(400, 420)
    ]
    exact_duplicate = [(500, clean[0][1].replace(" ", " \t"), "en", "s1")]
    near_duplicate = [(501, clean[1][1].capitalize(), "en", "s1")]
    labels = [(doc[0], 1) for doc in clean] + [(doc[0], 0) for doc in low_quality[:10]]
    records = [
        *EDGE_CASE_DOCUMENTS,
        *clean,
        *low_quality,
        *exact_duplicate,
        *near_duplicate,
    ]
    corpus_dir = write_corpus(spark, tmp_path, records, labels)

    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == documents(spark, []).dtypes
            stage_inputs.append(
                Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = corpus_pipeline.run(spark, corpus_dir).collect()

    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs
    assert set(raw - filtered) == {1, 2, 3, 4, 5, 2**63 - 1, *range(400, 420)}
    assert filtered - exact_deduped == Counter([6, None, 500])
    assert exact_deduped - near_deduped == Counter([501])
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) >= {1, 2, 3}
    assert Counter(row.doc_id for row in tokens) == mixed
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in tokens
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_encode_tokens_handles_edge_case_rows(spark):
    tokens = corpus_pipeline.encode_tokens(
        spark, documents(spark, EDGE_CASE_DOCUMENTS).coalesce(2), ""
    )
    actual = Counter(
        (row.doc_id, row.n_tokens > 0, row.lossless) for row in tokens.collect()
    )
    assert actual == Counter(
        (doc_id, bool(text), True) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
