"""Threshold-based text quality rules, compiled into a single projection of built-in functions with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.functions.arrays import evaluate_once
from spokehouse.llm.corpus import unique_column_name
from spokehouse.llm.text import array_sum, non_blank_lines, split_words

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have not or".split(),
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au il ne".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als auch es".split(),
    "es": "de la que el en y los se del las un por con no su una para es al lo como más".split(),
}

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a quality signal or, if ``per`` is set, on the ratio ``signal / per``.

    Ratios are compared exactly. A rule is skipped when its signal is null or the ratio is 0/0.
    """

    name: str
    signal: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None

    def is_broken(self, signals: Column) -> Column:
        def compare_to(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            return (
                signals[self.signal] * ratio.denominator
                - (signals[self.per] if self.per else 1) * ratio.numerator
            )

        below_min = lit(False) if self.minimum is None else compare_to(self.minimum) < 0
        above_max = lit(False) if self.maximum is None else compare_to(self.maximum) > 0
        return below_min | above_max


BASE_RULES = (
    Rule("too_short", "n_words", minimum=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", maximum=0.3),
)
"""Baseline rules that any usable text passes, regardless of language or layout."""

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", minimum=3, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", minimum=0.02),
    Rule("digits", "n_digits", per="word_chars", maximum=0.4),
    Rule("capitals", "n_capitals", per="word_chars", maximum=0.5),
    Rule("stutter", "n_stutter_words", per="n_words", maximum=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.5),
    Rule("short_lines", "n_words", per="n_lines", minimum=3),
)


def with_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add quality signals for ``text``, the names of any ``failed_rules``, and ``kept`` (true if no rule failed).

    The signals are counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_digits``, ``n_capitals``, ``n_stop_words``, ``n_stutter_words`` (equal to the previous word), ``n_repeat_words``
    (covered by an 8-gram that occurs more than once in the text), ``n_lines`` (non-blank), and among those lines
    ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Stop words from all configured languages are counted. ``n_stop_words`` is null if a ``lang`` column holds any other
    language. Null text is treated as empty, so its signals are 0. Each row is evaluated independently on its full text,
    so duplicate rows get identical results and empty input returns an empty DataFrame. Existing columns with the same
    name as an output column are overwritten.
    """
    name = unique_column_name(documents, "verdict")
    scored = documents.withColumn(name, _verdict(documents, rules, stop_words))
    return scored.withColumns(
        {field: col(name)[field] for field in scored.schema[name].dataType.names}
    ).drop(name)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that :func:`with_quality` marks as ``kept``, preserving the input schema."""
    return documents.where(_verdict(documents, rules, stop_words)["kept"])


def _verdict(
    documents: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, Sequence[str]]
) -> Column:
    """Build a struct of signals and rule results. Text is tokenised once, even if Spark inlines this into a filter."""
    text = col("text")
    is_unsupported_lang = (
        ~col("lang").isin(list(stop_words))
        if "lang" in documents.columns
        else lit(False)
    )
    case_fns = (str.lower, str.title, str.upper)
    stop_list = sorted(
        {
            case_fn(word)
            for words in stop_words.values()
            for word in words
            for case_fn in case_fns
        }
    )

    def get_signals(tokens: Column, lines: Column) -> Column:
        stop_tokens = F.filter(tokens, lambda word: word.isin(stop_list))
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_digits": _count_characters(text, r"\p{Nd}"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_stop_words": when(is_unsupported_lang, None).otherwise(
                size(stop_tokens)
            ),
            "n_stutter_words": size(
                F.filter(tokens, lambda word, idx: word == get(tokens, idx - 1))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣▪]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def apply_rules(signals: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(signals), rule.name) for rule in rules)
        ).cast("array<string>")
        return evaluate_once(
            F.filter(rule_names, lambda name: name.isNotNull()),
            lambda failed: signals.withField("failed_rules", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    signals_expr = evaluate_once(
        split_words(text),
        lambda w: evaluate_once(
            non_blank_lines(text), lambda lines: get_signals(w, lines)
        ),
    )
    return evaluate_once(signals_expr, apply_rules)


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(character_class))


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash makes duplicates adjacent. Each repeated n-gram only counts words up to the start of the next one,
    so overlaps are not double-counted.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, idx - 1)["hash"], get(sorted_ngrams, idx + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, idx: least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW)),
        )
        return array_sum(lengths)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes, lambda h, idx: struct(h.alias("hash"), idx.alias("start"))
            )
        )
        n_repeated = evaluate_once(
            evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_repeated
        )

    n_full_windows = greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0))
    return evaluate_once(
        F.slice(_window_hashes(tokens, REPEAT_WINDOW), 1, n_full_windows),
        count_from_hashes,
    )


def _window_hashes(tokens: Column, width: int) -> Column:
    """Compute a 64-bit hash of the n-gram at each token by combining its halves. ``width`` must be a power of two."""
    if width == 1:
        return tokens

    def combine_halves(halves: Column) -> Column:
        return zip_with(
            halves,
            F.slice(halves, width // 2 + 1, size(halves)),
            lambda a, b: xxhash64(a, b),
        )

    return evaluate_once(_window_hashes(tokens, width // 2), combine_halves)
