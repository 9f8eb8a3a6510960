"""Exact token statistics computed in a single pass, as a histogram of document lengths with suffix sums.

A corpus of ``t`` tokens has fewer than ``sqrt(2 t) + 1`` distinct lengths, so the histogram is small at any scale.
Persist it to derive totals, quantiles and truncation at any context limit without re-tokenizing the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    when,
)

from spokehouse.llm.prefix_sums import with_exclusive_prefix_sums
from spokehouse.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCABULARY_BYTES = 256 << 20
_MAX_CHUNK_CHARS = 200_000
_LENGTHS_PER_SLICE = 4096


def default_vocabulary_path() -> str:
    """Return the path of ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Count the tokens in ``text``, returning 0 for null. Special tokens are neither added nor recognised.

    ``vocabulary_path`` points to a ``.tiktoken`` rank file, a tokenizers ``.json`` or a SentencePiece ``.model``. The
    file is read on the driver and broadcast to the executors.
    """
    path = Path(vocabulary_path)
    build_counter = {
        ".tiktoken": _build_tiktoken_counter,
        ".json": _build_tokenizers_counter,
        ".model": _build_sentencepiece_counter,
    }.get(path.suffix)
    if build_counter is None or path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is no .tiktoken, .json or .model file of at most {_MAX_VOCABULARY_BYTES} bytes"
        )
    broadcast_vocabulary = spark.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = build_counter(broadcast_vocabulary.value)
        for texts in batches:
            yield pa.array([count(value.as_py() or "") for value in texts], pa.int64())

    return count_tokens(make_valid_utf8(text))


def length_histogram(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Build a histogram of ``text`` lengths, with one row per distinct ``n_tokens`` and the following columns.

    * ``n_documents``: the number of documents of this length, and ``quantile``: the fraction at or below it.
    * ``longer_documents`` and ``longer_tokens``: the suffix sums over all greater lengths.
    * ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    * ``total_documents`` and ``total_tokens``: corpus totals, identical in every row.

    Null and empty texts have length 0, duplicate rows are all counted, and other columns are ignored. Empty input
    yields an empty histogram.
    """
    length = col("n_tokens")
    n_documents = col("n_documents")
    lengths = documents.select(
        token_count(documents.sparkSession, col("text"), vocabulary_path).alias(
            "n_tokens"
        )
    )
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    sums = {"longer_documents": n_documents, "longer_tokens": length * n_documents}
    totals = counts.agg(*map(F.sum, sums.values())).first()
    total_documents, total_tokens = (lit(total).cast("long") for total in totals)

    summed = with_exclusive_prefix_sums(
        counts, lit(0), floor(-length / _LENGTHS_PER_SLICE), [length.desc()], sums
    )
    return summed.withColumns(
        {
            "quantile": (total_documents - col("longer_documents")) / total_documents,
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + length * col("longer_documents"),
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Report the documents truncated (``cut_documents``), tokens retained (``truncated_tokens``) and tokens dropped
    (``lost_tokens``) at each ``context_limit``. An empty histogram yields no rows.
    """
    limit = col("context_limit")
    length = col("n_tokens")
    n_documents = col("n_documents")

    def sum_above_limit(suffix_sum: Column) -> Column:
        return F.max(when(length > limit, suffix_sum).otherwise(0))

    cut_documents = sum_above_limit(col("longer_documents") + n_documents)
    lost_tokens = (
        sum_above_limit(col("longer_tokens") + length * n_documents)
        - limit * cut_documents
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            cut_documents.alias("cut_documents"),
            (F.max("total_tokens") - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact ``n_tokens`` quantile for each probability (``share``). An empty histogram yields no rows."""
    decimal_probabilities = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    total = col("total_documents")
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .where(total - col("longer_documents") >= col("share") * total)
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _build_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_CHUNK_CHARS:
            return len(encode(text))
        # Pre-tokenize in Python because tiktoken's splitter overflows its stack on very long runs of whitespace.
        piece_encoder = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return sum(
            len(piece_encoder.encode_ordinary(piece[0]))
            for piece in regex.finditer(SPLIT_PATTERN, text)
        )

    return count_tokens


def _build_tokenizers_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
