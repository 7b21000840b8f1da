"""Tests for the corpus pipeline against brute-force implementations of its stages."""

import pytest

import corpus_pipeline
from packyard.llm import queries
from tests.llm import test_decontamination, test_exact_dedup, test_simhash
from tests.llm.corpus import make_documents_df, sort_rows, generate_text
from tests.llm.test_byte_bpe import both_encoders
from tests.support import get_sample_dir

SOURCE_DIR = get_sample_dir("sf0.01")
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    documents = queries.read_table(spark, SOURCE_DIR, "documents")
    source_dir = str(tmp_path)
    near_duplicates = documents.filter("n_chars > 8000").selectExpr(
        "doc_id + 5000 AS doc_id", "concat(text, ' more') AS text"
    )
    documents.unionByName(near_duplicates, True).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    for table in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / table).symlink_to(f"{SOURCE_DIR}/{table}")

    rows = (
        queries.read_table(spark, source_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    benchmark_items = queries.read_table(spark, source_dir, "benchmark").collect()
    scores = queries.quality_scores(spark, source_dir).collect()
    for reference_stage in (
        lambda _: {row.doc_id for row in scores if row.predicted},
        lambda rows: {
            row[0] for row in test_exact_dedup.brute_force_dedup(rows) if row[3]
        },
        lambda rows: {
            row[0] for row in test_simhash.brute_force_simhash_dedup(rows) if row[4]
        },
        lambda rows: {
            row[0]
            for row in test_decontamination.brute_force_contamination(
                rows, benchmark_items, 10
            )
            if not row[3]
        },
    ):
        retained_ids = reference_stage(rows)
        assert 0.75 * len(rows) < len(retained_ids) < len(rows)
        rows = [row for row in rows if row.doc_id in retained_ids]

    expected = [
        (row.doc_id, both_encoders()[1].encode_ordinary(row.text)) for row in rows
    ]
    result = corpus_pipeline.run(spark, source_dir)
    assert sort_rows(result.select("doc_id", "ids").collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "stage, staying",
    [
        ("quality", [3, 4, 4, 5, 6, None]),
        ("exact_dedup", [2, 3, 4, 6, None]),
        ("near_dedup", [1, 3, 4, 6, None]),
        ("decontamination", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(spark, stage, staying):
    benchmark_text = queries.read_table(spark, SOURCE_DIR, "benchmark").first().text
    texts = {
        1: None,
        2: " ",
        3: generate_text(3, 200_000),
        4: generate_text(4, 90),
        5: generate_text(4, 90),
        6: benchmark_text,
    }
    texts[None] = generate_text(7, 90)
    documents = make_documents_df(spark, [*texts.items(), (4, texts[4])])
    result = STAGES[stage](spark, documents, SOURCE_DIR)
    expected = make_documents_df(spark, [(doc_id, texts[doc_id]) for doc_id in staying])
    assert result.dtypes == documents.dtypes and sort_rows(
        result.collect()
    ) == sort_rows(expected.collect())


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, stage):
    assert (
        STAGES[stage](spark, make_documents_df(spark, []), SOURCE_DIR).collect() == []
    )
