import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.quality import Rule, drop_low_quality, with_quality
from spokehouse.llm.queries import document_quality
from tests.llm.helpers import (
    assert_native_plan,
    make_documents,
    executed_plan,
    generate_text,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a",
        "b",
        "é😀",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 100_000)} {generate_text(1, 12)}",
    ]
    for row in with_quality(make_documents(spark, enumerate(texts))).collect():
        assert extract_counts(row) == reference_counts(row.text)


# Deliberately corrupted synthetic texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": " ".join([generate_text(1, 10)] * 5),
    "word_length": " ".join(f"the {'x' * 30}{n}" for n in range(20)),
    "symbols": generate_text(1).replace(" ", " | "),
    "few_stop_words": " ".join(f"word{'s' * (n % 7)}{chr(97 + n)}" for n in range(25)),
    "digits": " ".join(f"the {n}12345" for n in range(20)),
    "capitals": generate_text(1).upper(),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(1).split()),
    "repeated_lines": "\n".join([generate_text(1, 200), *["back to top"] * 4]),
    "bullet_lines": "\n".join(f"- {generate_text(n, 10)}" for n in range(6)),
    "ellipsis_lines": "\n".join(f"{generate_text(n, 10)}..." for n in range(6)),
    "short_lines": generate_text(1).replace(" ", "\n"),
}


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    rows = with_quality(
        make_documents(
            spark,
            enumerate(
                [*LOW_QUALITY_TEXTS.values(), generate_text(2), generate_text(3, 20)]
            ),
        )
    ).collect()
    assert [row.failed_rules for row in rows] == [
        [name] for name in LOW_QUALITY_TEXTS
    ] + [[], []]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True, True]


def test_stop_word_rule_skips_unsupported_languages(spark):
    rows = [
        (n, LOW_QUALITY_TEXTS["few_stop_words"], lang)
        for n, lang in enumerate(["fi", "fr", None])
    ]
    assert [
        row.kept for row in with_quality(make_documents(spark, rows)).collect()
    ] == [True, False, False]


def test_ratio_equal_to_threshold_passes(spark):
    rows = [(1, "# # # " + "a " * 7), (2, "# # # " + "a " * 6), (3, None)]
    rules = [Rule("symbols", "n_symbols", per="n_words", maximum=0.3)]
    assert [
        row.doc_id
        for row in drop_low_quality(make_documents(spark, rows), rules).collect()
    ] == [1, 3]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1), None, None),
        (1, generate_text(2)),
        (1, generate_text(2)),
        (2, None),
        (3, ""),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("KEPT", "_verdict", "a.b")}
    )
    assert drop_low_quality(docs_df).collect() == docs_df.collect()[:3]
    actual = with_quality(docs_df).select("kept", "_verdict").collect()
    assert actual == [(True, "mine")] * 3 + [(False, "mine")] * 2
    assert with_quality(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("operator", [with_quality, drop_low_quality])
def test_rules_run_natively_without_shuffle(spark, sample_dir, operator):
    result_df = operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_native_plan(result_df)
    assert "Exchange" not in executed_plan(result_df)


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = document_quality(spark, sample_dir).collect()
    assert {row.doc_id: extract_counts(row) for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
