"""Fuzzy matching of names by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from spokehouse.operators.keyed import (
    lookup_join,
    disable_broadcast,
    repartition_across_cores,
    union_all,
)
from spokehouse.scratch import materialize

DIRECT_COMPARISON_LIMIT = 32
_SEGMENTS = {1: 16, 2: 8}
# Parts up to this length have few enough two-character deletion variants to enumerate them all.
_SHORT_PART_LENGTH = 16


def similar_names(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    within: Sequence[str] = (),
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Return the distinct pairs of left and right ``name`` values within edit distance ``max_edits`` (1 or 2).

    Pairs must match exactly on ``within``. The result has those columns, ``left_name``, ``right_name`` and ``edits``.
    """
    candidates = candidate_pairs(left, right, max_edits, within, direct_limit)
    scored_pairs = candidates.withColumn(
        "edits", levenshtein("left_name", "right_name", max_edits)
    )
    return scored_pairs.where(col("edits") >= 0).distinct()


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    within: Sequence[str] = (),
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Generate candidate pairs for :func:`similar_names` by blocking. Includes every match, possibly with duplicates.

    Names start in one bucket per ``within`` group. A bucket with more than ``direct_limit`` right names is split on
    ``part``, the text in which its names can still differ (initially the full name). If a right part is divided into
    segments, k edits affect at most k of them and the rest appear unchanged on the left. Each way of masking k
    segments therefore defines a sub-bucket, with the masked text as its new part. Short parts are split one last time
    on their variants with up to k characters deleted. Names that still share a bucket are at most 2k edits apart.
    """
    if max_edits not in _SEGMENTS:
        raise ValueError("max_edits must be 1 or 2")
    bucket_key = [*within, "bucket"]
    part = col("part")
    initial_cols = {"bucket": lit(0).cast("bigint"), "part": col("name")}
    sides = [
        materialize(df.select(*within, "name").distinct().withColumns(initial_cols))
        for df in (left, right)
    ]
    pairs = []
    while True:
        sizes = (
            sides[1]
            .groupBy(*bucket_key)
            .agg(count("*").alias("n_names"), F.max(F.length(part)).alias("longest"))
        )
        oversized = materialize(
            sizes.where((col("n_names") > direct_limit) & (col("longest") > 0)).drop(
                "n_names"
            )
        )
        left_names, right_names = (
            lookup_join(df, oversized, bucket_key, "left_anti").select(
                *bucket_key, col("name").alias(col_name)
            )
            for df, col_name in zip(sides, ("left_name", "right_name"))
        )
        pairs.append(
            disable_broadcast(left_names).join(right_names, bucket_key).drop("bucket")
        )
        if oversized.isEmpty():
            return union_all(pairs)
        sides = [
            _split_buckets(
                materialize(lookup_join(df, oversized, bucket_key, "inner")),
                within,
                max_edits,
                max_offset,
            )
            for df, max_offset in zip(sides, (max_edits, 0))
        ]


def _split_buckets(
    df: DataFrame, within: Sequence[str], max_edits: int, max_offset: int
) -> DataFrame:
    """Explode each name into the sub-buckets of its current bucket."""

    def build_entry(key: Sequence[Column], next_part: Column) -> Column:
        return struct(xxhash64("bucket", *key).alias("bucket"), next_part.alias("part"))

    part = col("part")
    deletion_entries = transform(
        _deletion_variants(part, max_edits),
        lambda variant: build_entry([variant], lit("")),
    )
    entries = when(col("longest") <= _SHORT_PART_LENGTH, deletion_entries).otherwise(
        _masked_variants(part, max_edits, max_offset, build_entry)
    )
    length_filtered = df.where(F.length(part) <= col("longest") + max_edits)
    return repartition_across_cores(length_filtered).select(
        *within, "name", inline(entries)
    )


def _deletion_variants(part: Column, max_edits: int) -> Column:
    """Return the distinct strings obtained by deleting up to ``max_edits`` characters."""

    def delete_one_char(text: Column) -> Column:
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda pos: concat(F.left(text, pos), substr(text, pos + 2))
        )

    variants = array(part)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _masked_variants(
    part: Column,
    max_edits: int,
    max_offset: int,
    build_entry: Callable[[Sequence[Column], Column], Column],
) -> Column:
    """Split a part into unmasked and masked text, for every alignment with a right part within ``max_offset`` edits."""
    n_segments = _SEGMENTS[max_edits]
    offsets = range(-max_offset, max_offset + 1)
    # Each mask holds the first and last masked segment, the length difference from the right part (growth), and how
    # much of it falls in the first masked segment (shift). The shift is irrelevant if no segment lies between the two.
    masks = [
        f"struct({indices[0]} AS first, {indices[-1]} AS last, {length_diff} AS growth, {shift} AS shift)"
        for indices in combinations(range(n_segments), max_edits)
        for length_diff, shift in product(
            offsets, offsets if indices[-1] - indices[0] > 1 else [0]
        )
        if abs(shift) + abs(length_diff - shift) <= max_offset
    ]

    def apply_mask(mask: Column) -> Column:
        first, last, shift, length_diff = (
            mask[field] for field in ("first", "last", "shift", "growth")
        )
        length = F.length(part) - length_diff

        def get_boundary(segment: Column, offset: Column | int) -> Column:
            return floor(length * segment / n_segments).cast("int") + offset

        def slice_part(start: Column, end: Column) -> Column:
            start = greatest(start, lit(0))
            return substring(part, start + 1, end - start)

        inner_bounds = (
            [get_boundary(first + 1, shift), get_boundary(last, shift)]
            if max_edits > 1
            else []
        )
        bounds = [
            lit(0),
            get_boundary(first, 0),
            *inner_bounds,
            get_boundary(last + 1, length_diff),
            F.length(part),
        ]
        substrings = list(map(slice_part, bounds, bounds[1:]))
        masked_text = when(last - first > 1, concat(*substrings[1::2])).otherwise(
            slice_part(bounds[1], bounds[-2])
        )
        return build_entry([length, first, last, *substrings[::2]], masked_text)

    return transform(expr(f"array({', '.join(masks)})"), apply_mask)
