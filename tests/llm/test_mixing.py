from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from spokehouse.llm.mixing import Mixture, mix_sources, build_mixing_plan, with_copies
from spokehouse.llm.queries import source_mix
from tests.llm.helpers import make_documents, generate_text, split_words


def reference_targets(sizes, weights, budget, max_epochs):
    caps = {source: max_epochs * size for source, size in sizes.items()}
    capped_targets = {}
    while uncapped_sources := sizes.keys() - capped_targets.keys():
        scale = (budget - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        newly_capped = {
            source: caps[source]
            for source in uncapped_sources
            if scale * weights[source] > caps[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        capped_targets |= newly_capped
    return capped_targets


def test_query_meets_targets_after_budget_redistribution(spark, tmp_path):
    doc_counts = {"B": 5, "a": 900, "b": 120, "z": 60, "é": 300, "😀": 0, None: 200}
    rows = [
        (generate_text(n, 1 + n % 40), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, "😀"), ("", "a")]
    docs_df = make_documents(
        spark, [(n, text, "en", source) for n, (text, source) in enumerate(rows)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    sizes = {
        source: sum(len(split_words(text)) for text, name in rows if name == source)
        for source in doc_counts
    }
    targets = reference_targets(
        sizes, dict(zip(doc_counts, [3, 1, 2] * 3)), 1.5 * sum(sizes.values()), 2
    )

    result = sorted(source_mix(spark, str(tmp_path)).collect())
    assert [row.size for row in result] == [len(split_words(text)) for text, _ in rows]
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        epochs = int(target / max(sizes[source], 1))
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}


def test_sampling_within_source_is_proportional_to_quality(spark):
    # Each source's budget fits only one of its two documents.
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id div 2) AS source"
    )
    mixture = Mixture(
        weights=[1], budget_factor=0.5, quality=lambda: 1 + 2 * (col("doc_id") % 2)
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in mix_sources(docs_df, mixture).collect()
    )
    assert sample_counts.total() == 3000 and sample_counts[1] / 3000 == pytest.approx(
        0.75, abs=0.03
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(spark, [(n, generate_text(n, 5)) for n in range(200)])

    def sample_doc_ids(df, seed):
        return sorted(
            row.doc_id
            for row in mix_sources(
                df, Mixture([1], budget_factor=1.5, seed=seed)
            ).collect()
        )

    baseline = sample_doc_ids(docs_df, 1)
    assert len(baseline) == 300 and baseline == sample_doc_ids(
        docs_df.repartition(5), 1
    ) != sample_doc_ids(docs_df, 2)


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs_df = make_documents(
        spark, [(n, "a b", "en", source) for n, source in enumerate(["a", "b", None])]
    )
    plan_df = build_mixing_plan(
        docs_df, Mixture({"a": 1, None: 5, "absent": 9}, budget_factor=50, max_epochs=3)
    )
    assert {row.source: (row.target, row.epochs) for row in plan_df.collect()} == {
        "a": (6, 3),
        "b": (0, 0),
        None: (6, 3),
    }
    with pytest.raises(ValueError, match="negative"):
        Mixture([1, -1])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1, 50_000), None, None),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
    ]
    extra_columns = {
        name: lit("mine") for name in ("size", "key", "pool", "epochs", "_plan")
    }
    docs_df = make_documents(spark, rows).withColumns(extra_columns)
    mixture = Mixture(
        [1],
        budget_factor=2,
        max_epochs=2,
        quality=lambda: when(col("doc_id") > 1, float("nan")),
    )
    assert Counter(mix_sources(docs_df, mixture).collect()) == Counter(
        docs_df.collect() * 2
    )
    assert sorted(row.size for row in with_copies(docs_df, mixture).collect()) == [
        0,
        0,
        2,
        2,
        50_000,
    ]
    assert mix_sources(docs_df.limit(0), mixture).isEmpty()
