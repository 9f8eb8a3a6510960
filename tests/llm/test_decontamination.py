import re

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.decontamination import (
    LeakMatchConfig,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from spokehouse.llm.queries import benchmark_leaks
from tests.llm.helpers import make_documents, executed_plan, generate_text

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} rides {1} {2} to the market every morning. {3} rides {4} {2} further than {5} does, and {6} never stops on the"
    " way. How far do {7} and {8} ride together?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Mary", 2, "Tom", "she", "Tom", "Mary"
)
SHORT_ITEM = "Which river flows through old towns?"
LONG_ITEM = generate_text(50, 80)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_ITEM),
        (3, LONG_ITEM),
        (4, None),
        (5, ""),
        (6, "of the"),
        (None, generate_text(51)),
    ]
    return spark.createDataFrame(items, "item_id bigint, text string").withColumn(
        "doc_id", lit("mine")
    )


@pytest.mark.parametrize("max_broadcast_windows", [0, 10_000])
def test_flags_exact_partial_and_reparameterised_leaks(
    spark, benchmark, max_broadcast_windows
):
    cases = [
        (ORIGINAL_QUESTION, [1], False),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n"), [1], False),
        (ORIGINAL_QUESTION.lower().replace(".", ""), [1], False),
        (
            QUESTION_TEMPLATE.format(
                "Ines", "twelve", "km", "Omar", 4.5, "Ines", "he", "Ines", "Omar"
            ),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Ines", 12, "km", "Omar", 4, "Paul", "he", "Lea", "Kim"
            ),
            [],
            False,
        ),
        (SHORT_ITEM, [2], False),
        (SHORT_ITEM.replace("old", "new"), [], False),
        (" ".join(LONG_ITEM.split()[20:35]), [3], False),
        (" ".join(LONG_ITEM.split()[20:30]), [], False),
        (f"{LONG_ITEM} {generate_text(52, 50_000)} {ORIGINAL_QUESTION}", [1, 3], False),
        ("", [], False),
    ]
    docs_df = make_documents(
        spark,
        [
            (n, f"{generate_text(n)} {passage} {generate_text(n + 100)}")
            for n, (passage, *_) in enumerate(cases)
        ],
    )
    flagged_df = with_contamination(
        docs_df, benchmark, LeakMatchConfig(max_broadcast_windows=max_broadcast_windows)
    )
    actual = [
        (row.contaminated, row.item_ids, row.reparameterised)
        for row in sorted(flagged_df.collect())
    ]
    assert actual == [
        (bool(item_ids), item_ids, reparameterised)
        for _, item_ids, reparameterised in cases
    ]


def test_multiple_variants_in_one_document_do_not_conflict(spark, benchmark):
    names = [("Ali", "Bo"), ("Cy", "Di"), ("Ed", "Flo")]
    variants = (
        QUESTION_TEMPLATE.format(a, 5, "km", b, 6, a, "he", a, b) for a, b in names
    )
    (leak,) = find_leaks(
        make_documents(spark, [(1, " ".join(variants))]), benchmark
    ).collect()
    assert (leak.item_id, leak.coverage, leak.changed_slots) == (1, 1.0, 10)


def test_detects_mostly_numeric_question_with_all_numbers_changed(spark):
    # These questions are synthetic test data.
    item = "What is the mean of 3, 7, 12, 15, 21, 30 and 44?"
    texts = [
        "What is the mean of 4, 8, 13, 16, 22, 31 and 45?",
        "What is the median of 4, 8, 13, 16, 22, 31 and 45?",
        "See pages 4, 8, 13, 16, 22, 31 and 45.",
    ]
    benchmark_df = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    leaks = find_leaks(make_documents(spark, enumerate(texts)), benchmark_df).collect()
    assert [(leak.doc_id, leak.coverage, leak.changed_slots) for leak in leaks] == [
        (0, 1.0, 7)
    ]


def test_large_benchmark_broadcasts_only_bloom_filter(spark, benchmark):
    leaks_df = find_leaks(
        make_documents(spark, [(1, "a")]),
        benchmark,
        LeakMatchConfig(max_broadcast_windows=10),
    )
    assert re.findall(
        r"(?s)BroadcastExchange.*?functions=\[(\w+)", executed_plan(leaks_df)
    ) == ["bit_or"]
    assert executed_plan(leaks_df).count("BroadcastExchange") == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark, benchmark):
    rows = [
        (1, None, None, None),
        (2, ""),
        (None, generate_text(1)),
        *[(3, generate_text(2))] * 2,
        *[(3, ORIGINAL_QUESTION)] * 2,
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("item_id", "coverage", "doc_hash", "width", "_result")
    }
    docs_df = make_documents(spark, [*rows, (None, generate_text(51))]).withColumns(
        extra_columns
    )
    input_rows = docs_df.collect()
    assert (
        sorted(drop_contaminated(docs_df, benchmark).collect(), key=input_rows.index)
        == input_rows[:5]
    )
    assert (
        sorted(row.coverage for row in with_contamination(docs_df, benchmark).collect())
        == [0.0] * 5 + [1.0] * 3
    )
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == len(input_rows)
    assert with_contamination(docs_df.limit(0), benchmark).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = {
        row.doc_id: row.text.casefold()
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = benchmark_leaks(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.contaminated} == expected_ids != set()
