"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. To sample the remainder, each document gets an
exponentially distributed key whose rate is its quality. A prefix sum of sizes in key order finds the *cutoff*: the last
key within the budget. Only keys and sizes are sorted. The documents are just compared with their source's cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from spokehouse.functions.arrays import evaluate_once, literal_map
from spokehouse.llm.corpus import doc_hash, unique_column_name
from spokehouse.llm.hashing import exponential_draw
from spokehouse.llm.prefix_sums import with_exclusive_prefix_sums
from spokehouse.llm.text import word_count, non_blank_lines
from spokehouse.operators.keyed import lookup_join
from spokehouse.scratch import materialize

_MIN_QUALITY, _MAX_QUALITY = 1e-9, 1e9


def size_in_words() -> Column:
    return word_count(col("text"))


def prose_quality() -> Column:
    """Return a cheap quality score of at most 1 that penalises a text's share of duplicate lines and markup symbols."""
    text = col("text")
    distinct_line_ratio = evaluate_once(
        non_blank_lines(text),
        lambda lines: try_divide(F.size(array_distinct(lines)), F.size(lines)),
    )
    return distinct_line_ratio / (
        1 + 50 * try_divide(regexp_count(text, lit("[#*$%&|<>]")), octet_length(text))
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for splitting a budget of ``budget_factor`` times the corpus size across sources by ``weights``.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence that is cycled
    over the sources in code-point order, null last. Each target is capped at ``max_epochs`` times its source's size;
    the excess is redistributed by weight to any sources still below their cap.

    ``size`` and ``quality`` return per-document column expressions, such as a stored token count or a classifier score.
    A null or negative size counts as 0. Documents with null, NaN or non-positive quality are sampled last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_factor: float = 1.0
    max_epochs: float = 4.0
    size: Callable[[], Column] = size_in_words
    quality: Callable[[], Column] = prose_quality
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget_factor, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and takes no negative weight, budget or epoch limit"
            )


def with_copies(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A source's sampled size differs from its target by at most half the size of the document at the cutoff. A null
    ``source`` is treated as its own source. Null and empty texts have size 0, and a source of size 0 contributes
    nothing. Duplicate rows get the same sampling key, so they are selected or skipped together. The result depends on
    the seed and the rows, not on row order. Empty input gives empty output, and existing columns with the same names
    as the added ones are overwritten.
    """
    docs_with_plan, plan_column = _with_plan(documents, mixture)
    plan = col(plan_column)
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": _copy_count(plan, mixture),
    }
    return docs_with_plan.withColumns(
        {"size": _document_size(mixture), **new_columns}
    ).drop(plan_column)


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row by the copy count that :func:`with_copies` assigns it, preserving the input schema."""
    docs_with_plan, plan_column = _with_plan(documents, mixture)
    return docs_with_plan.withColumn(
        plan_column,
        explode(array_repeat(lit(0), _copy_count(col(plan_column), mixture))),
    ).drop(plan_column)


def build_mixing_plan(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per ``source`` with ``source_size``, ``target``, full ``epochs`` and a nullable ``cutoff`` key."""
    key = col("key")
    sampling_keys = materialize(
        documents.select(
            _source_join_key(), _sampling_key(mixture), _document_size(mixture)
        ).toDF("pool", "key", "size")
    )
    sources = sampling_keys.groupBy("pool").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    targets = materialize(_with_targets(sources, mixture))

    # The density of log(key) is bounded by 1 / e for any quality distribution, so both the size and the number of
    # slices grow only with the square root of a source's document count.
    slice_number = floor(log(key) * sqrt("n_documents") / 4)
    sizes_by_key = lookup_join(
        sampling_keys.groupBy("pool", "key").agg(F.sum("size").alias("size")),
        targets,
        ["pool"],
    )
    prefix_sums = with_exclusive_prefix_sums(
        sizes_by_key, col("pool"), slice_number, [key], {"before": col("size")}
    )
    remainder = col("target") - col("epochs") * col("source_size")
    within_budget = prefix_sums.where(col("before") + col("size") / 2 < remainder)
    cutoffs = within_budget.groupBy("pool").agg(F.max(key).alias("cutoff"))
    return targets.join(cutoffs, "pool", "left").select(
        "pool.source", "source_size", "target", "epochs", "cutoff"
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate per-source targets by water-filling: each is its weight times a common level, up to the source's cap."""
    weight = col("weight")
    size = col("source_size")
    cap = when(weight > 0, size * float(mixture.max_epochs)).otherwise(0.0)
    # Sources reach their caps in this order. Each row computes the level assuming only the preceding sources are
    # capped, and the true level is the maximum over all rows.
    cap_window = Window.orderBy(try_divide(cap, weight), "pool")
    unbounded_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum(size).over(unbounded_window) * float(mixture.budget_factor)
    capped_total = zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    reverse_cap_window = Window.orderBy(try_divide(cap, weight).desc(), desc("pool"))
    uncapped_weight = F.sum(weight).over(
        reverse_cap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sources.withColumn(
            "weight", _source_weight(col("pool.source"), mixture.weights)
        )
        .withColumn("level", try_divide(budget - capped_total, uncapped_weight))
        .withColumn(
            "target", least(cap, weight * F.max("level").over(unbounded_window))
        )
        .withColumn("epochs", zeroifnull(floor(try_divide("target", size))))
    )


def _source_weight(
    source: Column, weights: Mapping[str | None, float] | Sequence[float]
) -> Column:
    if not isinstance(weights, Mapping):
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[source_index % len(weights)]
    weight_map = literal_map(
        {name: float(weight) for name, weight in weights.items() if name is not None}
    )
    mapped_weight = try_element_at(weight_map.cast("map<string, double>"), source)
    return when(source.isNull(), float(weights.get(None, 0))).otherwise(
        zeroifnull(mapped_weight)
    )


def _with_plan(documents: DataFrame, mixture: Mixture) -> tuple[DataFrame, str]:
    """Join each document to its source's plan as a struct column, and return the DataFrame and the column name.

    The plan is materialized first so that Spark knows its size and can broadcast it. Text is shuffled only if there
    are too many sources to broadcast.
    """
    plan_column = unique_column_name(documents, "plan")
    plans = materialize(build_mixing_plan(documents, mixture)).select(
        struct("*").alias(plan_column)
    )
    return (
        documents.join(
            plans, col("source").eqNullSafe(col(plan_column)["source"]), "left"
        ),
        plan_column,
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source")


def _document_size(mixture: Mixture) -> Column:
    return greatest(mixture.size().cast("long"), lit(0))


def _sampling_key(mixture: Mixture) -> Column:
    quality = greatest(
        nanvl(mixture.quality().cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    return exponential_draw(
        least(quality, lit(_MAX_QUALITY)), lit(mixture.seed), doc_hash()
    )


def _copy_count(plan: Column, mixture: Mixture) -> Column:
    return (
        plan["epochs"] + when(_sampling_key(mixture) <= plan["cutoff"], 1).otherwise(0)
    ).cast("int")
