import math
import os

import pytest
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spokehouse.llm.queries import token_lengths
from spokehouse.llm.token_counts import (
    default_vocabulary_path,
    length_histogram,
    length_quantiles,
    truncation_report,
)
from tests.llm.helpers import make_documents, generate_text

TEXTS = [
    None,
    "",
    "<|endoftext|>",
    "naïve 😀\n\n  x",
    *(generate_text(n % 30, n % 30 * 7) for n in range(45)),
    generate_text(1, 40_000),
]


def get_vocabulary_path(filename):
    return os.path.join(os.path.dirname(default_vocabulary_path()), filename)


def reference_lengths(vocabulary_name, texts):
    if vocabulary_name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(
            model_file=get_vocabulary_path(vocabulary_name)
        ).encode
        return sorted(len(encode(text or "")) for text in texts)
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def reference_histogram(lengths):
    def build_row(limit):
        longer = [length for length in lengths if length > limit]
        cdf = (len(lengths) - len(longer)) / len(lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            lengths.count(limit),
            len(longer),
            sum(longer),
            cdf,
            retained_tokens,
            len(lengths),
            sum(lengths),
        )

    return [build_row(limit) for limit in sorted(set(lengths))]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_histogram_matches_reference_implementation(spark, name):
    documents_df = make_documents(
        spark, [(None, text, None, None) for text in TEXTS]
    ).withColumn("n_tokens", lit("mine"))
    assert sorted(
        length_histogram(documents_df, get_vocabulary_path(name)).collect()
    ) == reference_histogram(reference_lengths(name, TEXTS))


def test_computes_truncation_report_and_quantiles_from_histogram(spark):
    lengths = reference_lengths(".json", TEXTS)
    histogram_df = length_histogram(
        make_documents(spark, enumerate(TEXTS)), default_vocabulary_path()
    )
    limits = [0, 1, lengths[20], 256, 10**9]
    probabilities = [0.0, 0.14, 0.5, 0.99, 1.0]
    assert sorted(truncation_report(histogram_df, limits).collect()) == sorted(
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    )
    expected = [
        (p, lengths[max(math.ceil(round(p * len(lengths), 6)) - 1, 0)])
        for p in probabilities
    ]
    assert sorted(length_quantiles(histogram_df, probabilities).collect()) == expected


def test_counts_tokens_in_long_whitespace_run(spark):
    (row,) = length_histogram(
        make_documents(spark, [(1, " " * 1_200_000 + "x")]), default_vocabulary_path()
    ).collect()
    assert row.n_tokens == 1_200_000


def test_handles_empty_input_and_rejects_unknown_vocabulary_format(spark):
    histogram_df = length_histogram(
        make_documents(spark, []), default_vocabulary_path()
    )
    assert histogram_df.isEmpty() and truncation_report(histogram_df, [8]).isEmpty()
    with pytest.raises(ValueError, match="tiktoken"):
        length_histogram(make_documents(spark, []), "words.txt")


def test_query_counts_every_document(spark, sample_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    assert sorted(token_lengths(spark, sample_dir).collect()) == reference_histogram(
        reference_lengths(".json", texts)
    )
