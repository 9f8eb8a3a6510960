"""Formatting chosen and rejected conversations for preference training, in built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.llm.text import running_sums
from spokehouse.operators.keyed import lookup_join, union_all

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, role, ``separator``, text and ``closing``. The default is ChatML.

    The loss covers the text and closing of the turns of ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return concat_ws("", transform(turns, self._rendered))

    def loss_spans(self, turns: Column) -> Column:
        """The trained stretches of ``render(turns)``, in code points: ``start`` from 0 and exclusive ``end``."""

        def span(turn: Column, end: Column) -> Column:
            start = end - length(turn["text"]) - len(self.closing)
            return when(
                turn["role"].isin(list(self.trained_roles)),
                struct(start.alias("start"), end.alias("end")),
            )

        ends = running_sums(transform(turns, lambda turn: length(self._rendered(turn))))
        return F.filter(zip_with(turns, ends, span), lambda found: found.isNotNull())

    def _rendered(self, turn: Column) -> Column:
        return concat(
            lit(self.opening),
            turn["role"],
            lit(self.separator),
            turn["text"],
            lit(self.closing),
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation.

    The longest run of first turns that agree in role and text is rendered once, as ``prompt``, and counted in
    ``prompt_turns``. The rest of each side is its completion, ``chosen`` or ``rejected``. ``chosen_loss_spans`` and
    ``rejected_loss_spans`` list what the loss covers there; all else is masked, and so is the whole prompt. A row
    ``is_trainable`` if both sides have such a span, which equal conversations and those on one side only have not.

    A conversation is one row, with ``part`` 0. So that no row grows without bound, turns numbered from
    ``turns_per_part`` on continue in further parts. Their texts join up in order, and their spans count from their own
    start. Both sides must number such late turns alike.

    A null text is empty, and a null role is the template's ``missing_role``. Null turn numbers come first, tied ones
    are ordered by role and text, and repeated rows count once. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty tables give an empty one.
    """
    turns = union_all(
        _prepare_turns(rows, side, template, turns_per_part)
        for side, rows in zip(_SIDES, (chosen, rejected))
    )
    is_opening = col("part") == 0
    openings = _compare_turns(turns.where(is_opening))

    # Only the few conversations with further parts need to learn in which of them the sides first differ.
    long_conversations = turns.where(~is_opening).select("conversation").distinct()
    digests = turns.withColumn(
        "turn", col("turn").withField("text", xxhash64("turn.text"))
    )
    compared = _compare_turns(
        lookup_join(digests, long_conversations, ["conversation"], "left_semi")
    )
    forks = (
        compared.where("differs")
        .groupBy("conversation")
        .agg(F.min("part").alias("fork"))
    )
    continuations = lookup_join(
        _compare_turns(turns.where(~is_opening)), forks, ["conversation"]
    ).withColumn(
        "prompt_turns",
        when(col("fork") < col("part"), 0).otherwise(col("prompt_turns")),
    )

    shared = col("prompt_turns")
    completions = {side: F.slice(side, shared + 1, size(side)) for side in _SIDES}
    rendered = union_all([openings, continuations.drop("fork")]).select(
        "conversation.conv_id",
        "part",
        shared,
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in completions.items()),
        *(
            template.loss_spans(rest).alias(f"{side}_loss_spans")
            for side, rest in completions.items()
        ),
    )
    return rendered.withColumn(
        "is_trainable", least(*(size(f"{side}_loss_spans") for side in _SIDES)) > 0
    )


def _prepare_turns(
    rows: DataFrame, side: str, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    turn = struct(
        col("turn").alias("number"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    part = floor(greatest("turn", lit(0)) / turns_per_part)
    return rows.select(struct("conv_id"), part, lit(side), turn).toDF(
        "conversation", "part", "side", "turn"
    )


def _compare_turns(turns: DataFrame) -> DataFrame:
    """Each part's ordered turns on both sides, how many of them are ``prompt_turns``, and whether any ``differs``."""
    sides = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in _SIDES
    )
    agreement = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first_difference = array_position(agreement, False).cast("int")
    differs = first_difference > 0
    prompt_turns = when(differs, first_difference - 1).otherwise(size("chosen"))
    parts = turns.groupBy("conversation", "part").agg(*sides)
    return parts.withColumns({"differs": differs, "prompt_turns": prompt_turns})
