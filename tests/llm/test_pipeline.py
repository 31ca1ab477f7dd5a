import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    create_edge_case_documents_df,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import sort_rows
from tillworks.llm.corpus import stored


def write_labels(spark, corpus_dir):
    spark.createDataFrame(
        [(7, 1), (None, None)], "doc_id long, quality int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    write_labels(spark, tmp_path)
    original_text = generate_text(20, 200)
    # The password is a dummy value for this test.
    extra_texts = [
        (20, original_text),
        (21, apply_random_edits(original_text, 0, 1)),
        (22, f"{generate_text(22, 50)} password=made-up-1"),
        (23, "buy now " * 30),
    ]
    docs = input_df = create_edge_case_documents_df(
        spark,
        extra_texts
        + [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 140)],
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes and docs.columns[:5] == DOCUMENT_COLUMNS
        docs = stored(stage(spark, docs, str(tmp_path)))
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    def get_non_filler_ids(rows):
        return [
            doc_id
            for (doc_id,) in sort_rows([row.doc_id] for row in rows)
            if doc_id not in range(100, 140)
        ]

    assert (
        get_non_filler_ids(filtered) == [-9, 6, 7, 7, 8, 8, 20, 21, 22, None, None]
        and len(filtered) == 51
    )
    assert (
        get_non_filler_ids(deduplicated)
        == get_non_filler_ids(redacted)
        == [-9, 6, 7, 8, 8, 20, 22, None]
        and len(redacted) == 48
    )
    redacted_text = f"{generate_text(22, 50)} password=[REDACTED]"
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        (redacted_text, len(redacted_text))
    ]
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    expected = [
        (row.doc_id, library.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    assert sort_rows((row.doc_id, row.ids) for row in encoded) == sort_rows(expected)


def test_empty_corpus(spark, tmp_path):
    write_labels(spark, tmp_path)
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_end_to_end(spark, sample_warehouse):
    result_df = corpus_pipeline.run_pipeline(spark, sample_warehouse)
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
    ] and result_df.count() == pytest.approx(750, abs=120)
