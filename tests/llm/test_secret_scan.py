"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.secret_scan import (
    classify,
    build_corpus_dictionary,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_forest,
    with_features,
)
from tests.llm.helpers import assert_native_plan, make_documents, generate_text

WORDS = "account handler request window factory manager storage default".split()
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
TOKEN = "q8Zr2LmX0vT7bN4kYw9sD1fG6hJ3"


def make_labelled_findings(spark, seed, n_findings):
    """Generate labelled findings where each false positive differs from a secret only in value, context or path."""
    rng = random.Random(seed)

    def make_finding():
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        name = rng.choice(["api_key", "password", "token"])
        path = rng.choice(["src/app.py", "web", "prod.env"])
        kind = rng.choice(["secret", "secret", "identifier", "checksum", "fixture"])
        value = (
            "".join(map(str.title, rng.sample(WORDS, 4)))
            if kind == "identifier"
            else token
        )
        before = f'{generate_text(rng.random(), 3)} {"checksum" if kind == "checksum" else name} = "'
        return (
            value,
            before,
            '" and so on',
            "tests/data.py" if kind == "fixture" else path,
            kind == "secret",
        )

    return spark.createDataFrame(
        [make_finding() for _ in range(n_findings)], FINDINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(
        [(word,) for word in [*WORDS, WORDS[0], None]], "word string"
    )


@pytest.fixture(scope="module")
def forest(spark, dictionary):
    edge_cases_df = spark.createDataFrame(
        [(None, None, None, None, False), ("x", "", "", "", None)], FINDINGS_SCHEMA
    )
    return train_forest(
        make_labelled_findings(spark, 1, 900).union(edge_cases_df),
        dictionary,
        max_examples=600,
    )


def test_forest_is_accurate_on_holdout_set(spark, forest, dictionary):
    holdout_df = make_labelled_findings(spark, 2, 500).withColumnRenamed(
        "is_secret", "truth"
    )
    result = classify(holdout_df, forest, dictionary)
    assert result.where("is_secret = truth").count() >= 0.98 * 500
    assert_native_plan(result)


def test_training_does_not_depend_on_partitioning(spark, dictionary):
    findings_df = make_labelled_findings(spark, 3, 100)
    assert (
        len(
            {
                train_forest(findings_df.repartition(n), dictionary, n_trees=3)
                for n in (1, 5)
            }
        )
        == 1
    )


def test_untrained_forest_classifies_candidates_as_secrets(spark, dictionary):
    untrained_forest = train_forest(make_labelled_findings(spark, 1, 0), dictionary)
    (finding,) = scan_secrets(
        make_documents(spark, [(1, "x" * 30)]), untrained_forest, dictionary
    ).collect()
    assert finding.is_secret


def test_feature_extraction(spark, dictionary):
    findings_df = spark.createDataFrame(
        [("accountXyzw42handler", "a secret, b c d key: ", " md5", None, True)],
        FINDINGS_SCHEMA,
    )
    (row,) = with_features(findings_df, dictionary).collect()
    assert (
        row.value_length,
        row.dictionary_coverage,
        row.letter_digit_transitions,
    ) == (20, 0.7, 0.1)
    assert (
        row.secret_word_before,
        row.harmless_word_after,
        row.is_assigned,
        row.in_sample_path,
    ) == (1, 1, 1, 0)


def test_finds_candidates_with_byte_offsets(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nabc+/=\n-----END RSA PRIVATE KEY-----"
    text = f"é😀 {TOKEN} pwd='hunter2!x' db://me:s3cr3t!@db.example.org eyJab.cd.ef {key} a=short"
    candidates = find_candidates(make_documents(spark, [(1, text)])).collect()
    assert [row.value for row in candidates] == [
        TOKEN,
        "hunter2!x",
        "s3cr3t!",
        "eyJab.cd.ef",
        key,
    ]
    assert all(
        text.encode()[row.start :].startswith(row.value.encode()) for row in candidates
    )


def test_redacts_only_secrets_in_edge_case_rows(spark, forest, dictionary):
    secret = f'é token = "{TOKEN}" and so on'
    harmless = f' checksum = "{TOKEN[::-1]}" and so on'
    texts = [
        None,
        "",
        secret + harmless,
        secret + harmless,
        f"{generate_text(1, 50_000)} {f'{secret} ' * 3000}",
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("path", "value", "score", "edits")
    }
    documents_df = make_documents(
        spark, [(None, text, None, None) for text in texts]
    ).withColumns(conflicting_columns)
    findings_df = scan_secrets(documents_df, forest, dictionary)
    assert findings_df.count() == 3002
    redacted = [row.text for row in redact_secrets(documents_df, findings_df).collect()]
    assert sorted(redacted, key=str) == sorted(
        (text and text.replace(TOKEN, "[SECRET]") for text in texts), key=str
    )
    assert scan_secrets(documents_df.limit(0), forest, dictionary).isEmpty()


def test_dictionary_filters_words_by_document_frequency(spark):
    documents_df = make_documents(
        spark, enumerate(["Bike bike dock 12abc", "bike, 12abc", "rare rare", None])
    )
    assert build_corpus_dictionary(documents_df, min_documents=2).collect() == [
        ("bike",)
    ]
