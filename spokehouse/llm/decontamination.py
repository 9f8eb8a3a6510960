"""Benchmark decontamination that also catches questions whose names, numbers and units were changed.

Texts are normalised to templates: "Tom walks 3 miles" and "Ines walks twelve km" both become
"<name> walks <number> <unit>". Token windows (n-grams) of the document and benchmark templates are joined by hash.
Matches at the same relative offset form an *alignment*, which counts only if its slot substitutions are consistent:
every occurrence of a name must map to the same replacement.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    join_document_results,
    exclude_documents,
)
from spokehouse.llm.hashing import apply_bloom_filter
from spokehouse.llm.quality import STOP_WORDS
from spokehouse.operators.keyed import disable_broadcast
from spokehouse.scratch import materialize

# Numbers written as English words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
    quarter twice""".split()
)
# Units of length, mass, volume, time, money and rate, in the singular.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint cup sec second min minute h
    hr hour day week month year cent dollar euro yen rupee peso percent degree mph kph watt volt joule""".split()
)
# Pronouns that may change when a name is substituted.
PRONOUNS = frozenset("he she him her his hers himself herself".split())
# Words that often start a sentence in a question and must not be treated as names when capitalised.
SENTENCE_STARTERS = frozenset(
    """how what which who when where why if then there they we you an each every all some after before but so since
    given find compute calculate solve suppose let write explain does do did can will question answer""".split()
).union(*STOP_WORDS.values())

# A token's code is a hash of its case-folded text, with its kind in the lowest byte.
_KIND_MASK = 0xFF
_LITERAL, _PRONOUN, _NUMBER, _UNIT, _NAME = range(5)
_KNOWN_WORDS = {
    **{word: (_LITERAL, word) for word in SENTENCE_STARTERS},
    **{word: (_PRONOUN, word) for word in PRONOUNS},
    **{word: (_NUMBER, word) for word in NUMBER_WORDS},
    **{word: (_UNIT, unit) for unit in UNITS for word in (unit, f"{unit}s")},
}
# Matches a number, a run of letters, or a single character of a script written without spaces.
_TOKEN_PATTERN = re.compile(
    r"([^\W\d_\u3040-\u9fff]+|\d+(?:[.,]\d+)*|[\u3040-\u9fff])(?:['’][sS]\b)?"
)

_WORD_CACHE_SIZE = 1 << 20
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LeakMatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    The document's alignments must cover ``min_coverage`` of the item's tokens, or contain ``min_tokens`` unchanged
    tokens. Each alignment must have at least half of its tokens unchanged or, regardless of how many slots changed,
    contain ``min_literal_tokens`` non-slot tokens. Its slot consistency score must also reach ``min_consistency``,
    which defaults to less than 1 because two parameters of a question can have the same value by chance.

    Items shorter than ``window`` must match in full. Items shorter than ``min_item_tokens`` are too short to indicate
    a leak. The benchmark index is broadcast if it has at most ``max_broadcast_windows`` windows. Otherwise a
    bounded-size Bloom filter removes most document windows before a shuffle join.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_coverage: float = 0.6
    min_tokens: int = 13
    min_consistency: float = 0.8
    max_broadcast_windows: int = 500_000
    min_literal_tokens: int = 3


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` found anywhere in its text.

    ``coverage`` is the fraction of the item's tokens that matched, and ``changed_slots`` is the number of those with a
    different value. Case, punctuation and whitespace are ignored. Null and empty texts never match. Duplicate documents
    and items count once, null ids are treated like any other id, and other columns are ignored.
    """
    index = materialize(_build_benchmark_index(benchmark, config))
    n_windows_by_width = dict(index.groupBy("width").count().collect())

    windows = _explode_windows(
        _build_templates(
            documents.select(*doc_key_exprs(), "text"), sorted(n_windows_by_width)
        )
    )
    if sum(n_windows_by_width.values()) <= config.max_broadcast_windows:
        hits = windows.join(broadcast(index), ["window", "width"])
    else:
        hits = apply_bloom_filter(windows, index, "window").join(
            disable_broadcast(index), ["window", "width"]
        )

    group_keys = [*DOC_KEY_COLUMNS, "item_id", "item_hash", "item_tokens"]
    tokens = transform(
        "item_codes",
        lambda code, k: struct(
            (col("item_at") + k).alias("at"),
            code.alias("old"),
            col("codes")[k].alias("new"),
        ),
    )
    unchanged = F.filter("tokens", lambda token: token["old"] == token["new"])
    literals = F.filter(
        "tokens", lambda token: token["old"].bitwiseAND(_KIND_MASK) == _LITERAL
    )
    alignments = (
        hits.select(
            *group_keys,
            (col("at") - col("item_at")).alias("shift"),
            explode(tokens).alias("token"),
        )
        .groupBy(*group_keys, "shift")
        .agg(collect_set("token").alias("tokens"))
        .where(
            (2 * size(unchanged) >= size("tokens"))
            | (size(literals) >= config.min_literal_tokens)
        )
        .where(_slot_consistency_score(col("tokens")) >= config.min_consistency)
    )
    token = col("token")
    n_found = size(collect_set(token["at"]))
    n_unchanged = size(collect_set(when(token["old"] == token["new"], token["at"])))
    best = col("best")
    return (
        alignments.select(*group_keys, explode("tokens").alias("token"))
        .groupBy(*group_keys)
        .agg(n_found.alias("n_found"), n_unchanged.alias("n_unchanged"))
        .withColumn("coverage", col("n_found") / col("item_tokens"))
        .where(
            (col("coverage") >= config.min_coverage)
            | (col("n_unchanged") >= config.min_tokens)
        )
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(F.max(struct("coverage", "n_unchanged", "n_found")).alias("best"))
        .select(
            *DOC_KEY_COLUMNS,
            "item_id",
            "best.coverage",
            (best["n_found"] - best["n_unchanged"]).alias("changed_slots"),
        )
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Annotate documents with the results of :func:`find_leaks`: a ``contaminated`` flag, sorted ``item_ids``, maximum
    ``coverage``, and whether any item was ``reparameterised``. Input columns with these names are overwritten.
    """
    leaks = find_leaks(documents, benchmark, config)
    leaks_by_document = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return join_document_results(
        documents,
        leaks_by_document,
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "coverage": zeroifnull(result["coverage"]),
            "reparameterised": zeroifnull(result["changed_slots"]) > 0,
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, preserving the input columns."""
    # Materializing gives Spark size statistics, so it can broadcast a small leak set without shuffling the documents.
    return exclude_documents(
        documents,
        materialize(find_leaks(documents, benchmark, config).select(*DOC_KEY_COLUMNS)),
    )


def _build_benchmark_index(benchmark: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Index each item's windows both as written and lowercased, since names are not detected in single-case copies."""
    variant = explode(array("text", lower("text")))
    case_variants = benchmark.select(
        "item_id", xxhash64("text").alias("item_hash"), variant.alias("text")
    )
    widths = range(min(config.min_item_tokens, config.window), config.window + 1)
    templates = (
        _build_templates(case_variants, widths)
        .withColumn("item_tokens", size("codes"))
        .where(col("width") == least("item_tokens", lit(config.window)))
    )
    return (
        _explode_windows(templates)
        .withColumnsRenamed({"at": "item_at", "codes": "item_codes"})
        .distinct()
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Explode to one row per ``window`` hash, with the window's token offset ``at`` and its token ``codes``."""
    exploded = templates.select("*", posexplode("windows").alias("at", "window")).drop(
        "windows"
    )
    return exploded.withColumn("codes", F.slice("codes", col("at") + 1, col("width")))


def _slot_consistency_score(tokens: Column) -> Column:
    """Return 1 - conflicts / slots, where conflicts are one-to-many value mappings and many-to-one name mappings."""

    def count_mappings(slots: Column) -> Column:
        return size(
            array_distinct(
                transform(slots, lambda slot: xxhash64(slot["old"], slot["new"]))
            )
        )

    slots = F.filter(
        tokens,
        lambda token: token["old"].bitwiseAND(_KIND_MASK).isin(_NUMBER, _UNIT, _NAME),
    )
    names = F.filter(tokens, lambda token: token["old"].bitwiseAND(_KIND_MASK) == _NAME)
    n_one_to_many = count_mappings(slots) - size(array_distinct(slots["old"]))
    n_many_to_one = count_mappings(names) - size(array_distinct(names["new"]))
    return 1 - (n_one_to_many + n_many_to_one) / greatest(size(slots), lit(1))


def _build_templates(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per input row and ``width``, replacing ``text`` with token ``codes`` and hashed ``windows``."""
    schema = f"{df.drop('text').schema.toDDL()}, width int, codes array<bigint>, windows array<bigint>"
    return df.mapInArrow(partial(_canonicalise, widths=tuple(widths)), schema)


def _canonicalise(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    encode_word = _WordCodeCache().__getitem__
    list_type = pa.list_(pa.int64())
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(start, _TEXT_BATCH_SIZE)
            texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            codes = [
                np.frombuffer(b"".join(map(encode_word, text.split())), "<i8")
                for text in texts
            ]
            for width in widths:
                yield (
                    chunk.drop_columns("text")
                    .append_column("width", pa.array([width] * len(chunk), pa.int32()))
                    .append_column("codes", pa.array(codes, list_type))
                    .append_column(
                        "windows",
                        pa.array(
                            [_window_hashes(row, width) for row in codes], list_type
                        ),
                    )
                )


class _WordCodeCache(dict[bytes, bytes]):
    """Bounded cache of packed token codes per whitespace-delimited word. Most words recur, so this saves work."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        tokens = _TOKEN_PATTERN.findall(
            unicodedata.normalize("NFKC", word.decode("utf-8", "replace"))
        )
        self[word] = codes = b"".join(map(_encode_token, tokens))
        return codes


def _encode_token(token: str) -> bytes:
    normalised = token.casefold()
    if normalised in _KNOWN_WORDS:
        kind, normalised = _KNOWN_WORDS[normalised]
    elif token.islower() or token.isupper():
        kind = _LITERAL
    else:
        kind = (
            _NUMBER
            if token[0].isdecimal()
            else _NAME if token[0].isupper() else _LITERAL
        )
    return kind.to_bytes() + xxhash.xxh64_digest(normalised.encode())[1:]


def _window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` tokens. Slots are hashed by kind, not value."""
    kinds = codes & _KIND_MASK
    template = np.where(kinds == _LITERAL, codes, kinds)
    hashes = np.zeros(max(len(codes) - width + 1, 0), np.int64)
    for k in range(width):
        hashes = hashes * 0x5851F42D4C957F2D + template[k : k + len(hashes)]
    return hashes
