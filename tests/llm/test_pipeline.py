from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokehouse.scratch import materialize
from tests.llm.helpers import make_documents, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n), "en", "ab"[n % 2]) for n in range(40)]
EDGE_CASE_DOCS = [
    (None, generate_text(50), None, None),
    (41, generate_text(51, 30_000), "en", "c"),
    CLEAN_DOCS[0],
]
REJECTED_DOCS = [
    (60, None),
    (61, ""),
    (62, "spam " * 50),
    (63, generate_text(1)),
    (64, f"{generate_text(64)} {BENCHMARK_ITEM}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, folder):
    colliding_columns = (
        "kept",
        "n_words",
        "fingerprint",
        "doc_hash",
        "item_id",
        "size",
        "copies",
        "shard",
        "_result",
    )
    docs_df = make_documents(
        spark, CLEAN_DOCS + EDGE_CASE_DOCS + REJECTED_DOCS
    ).withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    expected_ids = Counter([*range(40), None, 41])
    assert ids_by_stage["quality_rules"] == expected_ids + Counter([0, 63, 64])
    assert ids_by_stage["near_dedup"] == expected_ids + Counter([64])
    assert ids_by_stage["decontamination"] == expected_ids
    assert (
        ids_by_stage["sharding"]
        == ids_by_stage["mixing"]
        == expected_ids + expected_ids - Counter([41])
    )
    assert (
        docs_df.select("shard", "slot").distinct().count()
        == ids_by_stage["mixing"].total()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(CLEAN_DOCS + REJECTED_DOCS, {"a": 40, "b": 20}), ([], {})]
)
def test_pipeline_end_to_end(spark, folder, rows, expected):
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert Counter(row.source for row in result_df.collect()) == expected
