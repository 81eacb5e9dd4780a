"""Tests for the full-table queries and the pipeline on edge-case and empty inputs."""

import pytest

import corpus_pipeline
from flagfall.definitions import load_sql_definition
from flagfall.llm import queries
from flagfall.sources.scratch import materialize
from tests.builders import make_df, collect_sorted_tuples, values
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    queries.page_texts,
    queries.best_segmentations,
    queries.document_shards,
    queries.packed_pieces,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.top_inner_products,
    queries.archived_pages,
    queries.url_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.top_inner_products]
)
def test_result_matches_sql_definition(spark, odd_corpus, query):
    assert_matches_sql(
        query(spark, odd_corpus), odd_corpus, load_sql_definition(query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean = [generate_text(seed, 100) for seed in range(40)] + [generate_text(40, 6000)]
    # Synthetic insults and deliberately corrupted texts.
    toxic = [f"{generate_text(seed)} You dolt, you ninny." for seed in range(100, 130)]
    low_quality = [None, "", "too short", "### ".join(generate_text(200).split())]
    duplicates = [clean[0], make_near_duplicate(clean[1], 1, 1), clean[40]]
    texts = [*clean, *duplicates, *low_quality, *toxic]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", [*enumerate(texts), (2, clean[2])]),
        "kept",
        "ids",
    )
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(n, int(text in toxic)) for n, text in enumerate(texts) if n % 5],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [clean + duplicates + low_quality, clean + duplicates, clean],
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes and set(values(docs, "doc_id")) == set(
            range(len(expected))
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(pieces.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(len(clean))
    ]
    assert set(values(pieces.filter("piece > 0"), "doc_id")) == {40}
