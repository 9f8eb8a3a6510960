"""An exact edit-distance threshold check that avoids quadratic dynamic programming (DP) for most similar texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    call_function,
    concat,
    get,
    greatest,
    java_method,
    length,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from spokehouse.functions.arrays import evaluate_once
from spokehouse.llm.text import array_sum, windows

DP_TABLE_CHARS = 200
"""Up to this length, filling the DP table is cheaper than computing an upper bound."""

_START, _END = range(2)
_LOOKAHEAD_WORDS = 4
_ANCHOR_WORDS = 3
# Text that Java does not store as one UTF-16 code unit per character: invalid UTF-8 and non-BMP code points.
_UTF16_UNSAFE_PATTERN = r"[\x{FFFD}-\x{10FFFF}]"


def is_within_edit_distance(
    left: Column, right: Column, max_edits: Column, dp_table_chars: int = DP_TABLE_CHARS
) -> Column:
    """Check whether two texts of space-separated words are within ``max_edits`` character edits (Levenshtein distance).

    The common prefix and suffix are stripped first, which preserves the distance. If more than ``dp_table_chars``
    characters remain, two linear-time upper bounds are tried before the exact DP: one for scattered edits, and one for
    inserted or deleted passages. The bounds can only confirm a match, so increase ``dp_table_chars`` when few pairs are
    similar. It only affects performance.
    """

    def check_bounds(a: Column, b: Column) -> Column:
        subsequence_bound = (
            _length_with_spaces(a)
            + _length_with_spaces(b)
            - 2 * _common_subsequence_length(a, b)
        )
        return (_greedy_alignment_cost(a, b) <= max_edits) | (
            subsequence_bound <= max_edits
        )

    def check_stripped(a: Column, b: Column) -> Column:
        max_len = greatest(length(a), length(b))
        bound_match = (max_len > dp_table_chars) & _evaluate_pair_once(
            split(a, " "), split(b, " "), check_bounds
        )
        return when((max_len <= max_edits) | bound_match, True).otherwise(
            _is_within_distance_exact(a, b, max_edits)
        )

    is_match = _strip_common_affix(
        left,
        right,
        _END,
        lambda a, b: _strip_common_affix(a, b, _START, check_stripped),
    )
    length_diff = F.abs(length(left) - length(right))
    return when(length_diff > max_edits, False).when(length_diff <= max_edits, is_match)


def _is_within_distance_exact(left: Column, right: Column, max_edits: Column) -> Column:
    """Check the exact Levenshtein distance against ``max_edits``.

    Commons Lang, which ships with Spark, is over twice as fast as the built-in ``levenshtein``. It counts UTF-16 code
    units, so it is only used when each character is a single code unit. Its full DP is faster than the banded variant
    when the band covers most of the table.
    """
    method = lit("org.apache.commons.lang3.StringUtils"), lit("getLevenshteinDistance")
    builtin_distance = call_function("levenshtein", left, right, max_edits)
    return (
        when(concat(left, right).rlike(_UTF16_UNSAFE_PATTERN), builtin_distance >= 0)
        .when(
            length(left) / 3 <= max_edits,
            java_method(*method, left, right).cast("int") <= max_edits,
        )
        .otherwise(java_method(*method, left, right, max_edits).cast("int") >= 0)
    )


def _evaluate_pair_once(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(left, right)``, evaluating each argument only once."""
    return zip_with(array(left), array(right), func)[0]


def _strip_common_affix(
    left: Column, right: Column, side: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Strip the common prefix or suffix, depending on ``side``, and apply ``func`` to the remaining texts.

    Up to three common characters may remain. The affix length is found by binary search over bytes, because Spark
    indexes bytes in constant time but needs a linear scan to reach a character.
    """

    def affix_bytes(text: Column, count: Column) -> Column:
        return substr(text.cast("binary"), lit(1) if side == _START else -count, count)

    def strip(text: Column, count: Column) -> Column:
        return (
            substr(text, count + 1)
            if side == _START
            else F.left(text, length(text) - count)
        )

    def strip_and_apply(a: Column, b: Column) -> Column:
        def extend_match(n_bytes: Column, exponent: Column) -> Column:
            candidate = n_bytes + call_function("shiftleft", lit(1), exponent)
            return when(
                affix_bytes(a, candidate) == affix_bytes(b, candidate), candidate
            ).otherwise(n_bytes)

        def to_char_count(n_bytes: Column) -> Column:
            # A partially matched multi-byte character can count as up to three characters.
            return greatest(length(affix_bytes(a, n_bytes).cast("string")) - 3, lit(0))

        exponents = sequence(length(F.bin(octet_length(a))) - 1, lit(0))
        affix_length = aggregate(exponents, lit(0), extend_match, to_char_count)
        return evaluate_once(
            affix_length,
            lambda count: _evaluate_pair_once(strip(a, count), strip(b, count), func),
        )

    return _evaluate_pair_once(left, right, strip_and_apply)


def _length_with_spaces(words: Column) -> Column:
    """Sum the word lengths plus one trailing space each. Appending a space to both texts preserves their distance."""
    return array_sum(transform(words, lambda word: length(word) + 1))


def _greedy_alignment_cost(left: Column, right: Column) -> Column:
    """Compute the cost of a greedy word alignment that looks a few words ahead on a mismatch.

    Each gap between matched words costs the length of the longer of the two unmatched spans.
    """

    def make_state(right_pos: Column, unmatched: Column, cost: Column) -> Column:
        return struct(
            right_pos.alias("place"), unmatched.alias("unmatched"), cost.alias("cost")
        )

    def step(acc: Column, left_pos: Column) -> Column:
        right_pos = acc["place"]
        unmatched = acc["unmatched"]
        cost = acc["cost"]
        cases = when(
            left[left_pos] == get(right, right_pos),
            make_state(right_pos + 1, lit(0), cost + unmatched),
        )
        skipped = lit(0)
        for offset in range(1, _LOOKAHEAD_WORDS + 1):
            skipped += length(right[right_pos + (offset - 1)]) + 1
            next_words_match = get(left, left_pos + 1).eqNullSafe(
                get(right, right_pos + (offset + 1))
            )
            realigned_state = make_state(
                right_pos + (offset + 1), lit(0), cost + greatest(unmatched, skipped)
            )
            cases = cases.when(
                (left[left_pos] == get(right, right_pos + offset)) & next_words_match,
                realigned_state,
            )
        return cases.otherwise(
            make_state(right_pos, unmatched + length(left[left_pos]) + 1, cost)
        )

    def finish(acc: Column) -> Column:
        remaining_words = F.slice(right, acc["place"] + 1, size(right))
        return acc["cost"] + greatest(
            acc["unmatched"], _length_with_spaces(remaining_words)
        )

    return aggregate(
        sequence(lit(0), size(left) - 1), make_state(*[lit(0)] * 3), step, finish
    )


def _common_subsequence_length(left: Column, right: Column) -> Column:
    """Return the character length of a common subsequence, not necessarily the longest.

    It consists of the first word of each shared word trigram, and is empty if their order differs between the texts.
    """

    def sum_anchor_lengths(left_anchors: Column, right_anchors: Column) -> Column:
        words = transform(left_anchors, lambda anchor: substring_index(anchor, " ", 1))
        return when(
            left_anchors == right_anchors, _length_with_spaces(words)
        ).otherwise(0)

    return _evaluate_pair_once(
        windows(left, _ANCHOR_WORDS),
        windows(right, _ANCHOR_WORDS),
        lambda a, b: _evaluate_pair_once(
            array_intersect(a, b), array_intersect(b, a), sum_anchor_lengths
        ),
    )
