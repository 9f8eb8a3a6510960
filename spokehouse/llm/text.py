"""Column expressions for words, n-grams and regex spans. All run in near-linear time in the text length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from spokehouse.functions.arrays import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines containing at least one word. Null text yields an empty array."""
    return F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def windows(tokens: Column, width: int) -> Column:
    """Return the space-joined n-gram of ``width`` tokens starting at each token. Trailing n-grams are shorter.

    ``tokens`` is referenced once per element, so it must be bound with ``evaluate_once``.
    """

    def build_ngram(token: Column, i: Column) -> Column:
        return concat_ws(" ", token, *(get(tokens, i + k) for k in range(1, width)))

    return transform(tokens, build_ngram)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using a scan that doubles its offset at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - offset), lit(0))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(steps, array, scan_step)

    return evaluate_once(values.cast("array<int>"), scan)


def find_spans(text: Column, pattern: Column, context_chars: int = 0) -> Column:
    """Find all matches of ``pattern``, which must not match the empty string. Null text yields no matches.

    Each match is a struct of its ``value``, its 0-based UTF-8 byte offset ``start``, and up to ``context_chars`` of
    context ``before`` and ``after`` it, stopping at adjacent matches. Offsets are in bytes because Spark can seek
    directly to a byte, whereas a character offset requires a scan.
    """
    text = make_valid_utf8(coalesce(text, lit("")))

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = running_sums(
            transform(
                matches, lambda value, i: octet_length(gaps[i]) + octet_length(value)
            )
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - octet_length(matches[i])).alias("start"),
                matches[i].alias("value"),
                substring(gaps[i], -context_chars, context_chars).alias("before"),
                substring(gaps[i + 1], 1, context_chars).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return evaluate_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return evaluate_once(regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(text: Column, edits: Column) -> Column:
    """Apply ``edits``: sorted, non-overlapping structs of ``start`` and ``length`` in bytes, and ``replacement``.

    The text is returned unchanged if ``edits`` is null.
    """

    def apply_edits(text_bytes: Column) -> Column:
        def slice_gap(end: Column, previous_edit: Column) -> Column:
            start = coalesce(previous_edit["start"] + previous_edit["length"], lit(0))
            return substr(text_bytes, start + 1, end - start).cast("string")

        segments = transform(
            edits,
            lambda edit, i: concat(
                slice_gap(edit["start"], get(edits, i - 1)), edit["replacement"]
            ),
        )
        return concat(
            array_join(segments, ""),
            slice_gap(length(text_bytes), get(edits, size(edits) - 1)),
        )

    return when(edits.isNull(), text).otherwise(
        evaluate_once(make_valid_utf8(text).cast("binary"), apply_edits)
    )
