"""Bucketing of similar lines by shared content, regardless of their SimHash distance.

*Deletion variants* cover short lines with no false negatives: two lines within ``k`` edits of each other can be made
equal by deleting at most ``k`` characters from each.

*Passages* (word shingles) cover longer lines. A line's words are treated as a circular sequence, and the line is
bucketed by the sixteen smallest hashes of its four-word shingles. Two lines with a common shingle are guaranteed to
share a bucket if neither has sixteen shingles that the other lacks, which holds after three edited words. With a fifth
of the words edited at random, they still almost always do. Lines with few words are also bucketed by all their shorter
shingles.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.keyed import repartition_across_cores

SHORT_LINE_CHARS = 19
"""Maximum length of a short line. The number of deletion variants grows exponentially with line length."""

_WORD_BIT_COLUMNS = [f"word_bits_{k}" for k in range(4)]
SKETCH_COLUMNS = ["length", *_WORD_BIT_COLUMNS]
"""Columns used to compare lines before their text is fetched."""

_PASSAGES_PER_LINE = 16
_SKETCHED_WORDS = 64
_WORDS_PER_ROW = 16
_FEW_WORDS_THRESHOLD = 3


def build_line_sketches(lines: DataFrame) -> DataFrame:
    """Return one row per ``line_hash`` with its ``SKETCH_COLUMNS``, ``passages`` and, for short lines, ``text``.

    ``lines`` must have the normalised ``length``, hashed ``words`` and, where :func:`needs_text` holds, ``text``.
    The smallest word hashes each set one bit in a 256-bit bitmap. The bitmap is built in the aggregation that
    deduplicates lines, because aggregates get code generation and lambdas over arrays do not.
    """
    words, offset = col("words"), col("at")
    last_index = size("sketched") - 1
    # Pad the last chunk with the last word, which sets no additional bits.
    chunk_words = {
        f"word_{k}": zeroifnull(get("sketched", least(offset + k, last_index)))
        for k in range(_WORDS_PER_ROW)
    }

    def aggregate_word_bits(k: int) -> Column:
        def to_bit_mask(word: Column) -> Column:
            in_segment = shiftright(word, 6).bitwiseAND(len(_WORD_BIT_COLUMNS) - 1) == k
            return call_function(
                "shiftleft", in_segment.cast("long"), word.bitwiseAND(63).cast("int")
            )

        return bit_or(
            reduce(
                lambda acc, bit: acc.bitwiseOR(bit),
                (to_bit_mask(col(name)) for name in chunk_words),
            )
        )

    # A zero sentinel marks where the line wraps around.
    circular_words = concat(words, array(lit(0).cast("long")), F.slice(words, 1, 3))
    features = lines.withColumn("ring", circular_words).select(
        "line_hash",
        "length",
        _bottom_k_hashes(words, _SKETCHED_WORDS).alias("sketched"),
        _passage_hashes(col("ring"), size(words), col("text")).alias("passages"),
        when(col("length") <= SHORT_LINE_CHARS, col("text")).alias("text"),
    )
    return (
        features.withColumn(
            "at", explode(sequence(lit(0), last_index, lit(_WORDS_PER_ROW)))
        )
        .withColumns(chunk_words)
        .groupBy("line_hash", "length", "passages", "text")
        .agg(
            *(
                aggregate_word_bits(k).alias(name)
                for k, name in enumerate(_WORD_BIT_COLUMNS)
            )
        )
    )


def needs_text(length: Column, n_words: Column) -> Column:
    """Check whether a line's sketch needs its text in addition to its word hashes."""
    return (length <= SHORT_LINE_CHARS) | (n_words <= _FEW_WORDS_THRESHOLD)


def bucket_by_passage(sketches: DataFrame) -> DataFrame:
    """Return one row per line and passage, with the passage hash as ``bucket``."""
    return sketches.select(
        "line_hash", *SKETCH_COLUMNS, explode("passages").alias("bucket")
    )


def bucket_by_deletion_variant(
    sketches: DataFrame, max_edit_ratio: Fraction
) -> DataFrame:
    """Assign each short line a ``bucket`` for every variant with up to ``max_edit_ratio`` of its characters deleted."""
    text, position = col("text"), col("at")
    variants = repartition_across_cores(
        sketches.where(text.isNotNull()).select("line_hash", "length", "text")
    ).withColumn("at", lit(1))
    # Delete characters from left to right. A null position skips this deletion and all later ones.
    for n_deletions in range(1, math.floor(SHORT_LINE_CHARS * max_edit_ratio) + 1):
        can_delete = (col("length") >= math.ceil(n_deletions / max_edit_ratio)) & (
            position <= F.length(text)
        )
        positions = when(
            can_delete,
            array_append(sequence(position, F.length(text)), lit(None).cast("int")),
        )
        shortened_text = concat(F.left(text, position - 1), substr(text, position + 1))
        variants = variants.withColumn("at", explode_outer(positions)).withColumn(
            "text", coalesce(shortened_text, text)
        )
    return variants.select("line_hash", "length", xxhash64(text).alias("bucket"))


def share_most_words(left: Column, right: Column) -> Column:
    """Check whether two sketches share at least three fifths, or all but one, of the denser bitmap's set bits."""
    shared_bits = sum(
        bit_count(left[name].bitwiseAND(right[name])) for name in _WORD_BIT_COLUMNS
    )
    max_bits = greatest(
        *(
            sum(bit_count(sketch[name]) for name in _WORD_BIT_COLUMNS)
            for sketch in (left, right)
        )
    )
    return (5 * shared_bits >= 3 * max_bits) | (shared_bits + 1 >= max_bits)


def _passage_hashes(circular_words: Column, n_words: Column, text: Column) -> Column:
    def hash_shingles(width: int) -> Column:
        shifted = (F.slice(circular_words, k + 1, n_words + 1) for k in range(width))
        return transform(arrays_zip(*shifted), lambda shingle: xxhash64(shingle))

    # In a line with very few words, one edit can change every word, but not both the prefix and the suffix.
    prefix_suffix_hashes = array(
        *(xxhash64(lit(start), substring(text, start, 9)) for start in (1, -9))
    )
    extra_hashes = when(
        n_words <= _FEW_WORDS_THRESHOLD,
        concat(hash_shingles(3), hash_shingles(2), prefix_suffix_hashes),
    ).when(n_words <= 12, hash_shingles(3))
    return array_union(
        _bottom_k_hashes(hash_shingles(4), _PASSAGES_PER_LINE),
        coalesce(extra_hashes, array()),
    )


def _bottom_k_hashes(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)
