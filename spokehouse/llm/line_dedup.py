"""Fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-cased runs of letters and digits, and fingerprinted with a SimHash of its distinct
words. Candidate pairs are lines whose fingerprints agree on enough pigeonhole blocks, or that share a bucket from
:mod:`spokehouse.llm.line_overlap`. Candidates are linked if their edit similarity reaches the threshold, and only the
first occurrence in each connected component is kept.

Exact duplicates are collapsed up front, and text is fetched only for the few lines that have a close neighbour.
Large clusters of similar lines avoid an all-pairs comparison: lines are first compared with their bucket leaders (the
most frequent line of each bucket), and only the outliers left outside a bucket's largest group are compared with its
other members. This loses no links. The last step is quadratic for clusters that overlap but fall below the similarity
threshold, such as lines that quote the same passage. Those pairs are verified during the join, in tiles distributed
across tasks, and only the resulting links are materialized.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.functions.arrays import evaluate_once
from spokehouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs, join_document_results
from spokehouse.llm.edit_distance import DP_TABLE_CHARS, is_within_edit_distance
from spokehouse.llm.hashing import (
    apply_bloom_filter,
    buckets,
    long_literal,
    pigeonhole_masks,
)
from spokehouse.llm.line_overlap import (
    SHORT_LINE_CHARS,
    SKETCH_COLUMNS,
    bucket_by_passage,
    bucket_by_deletion_variant,
    build_line_sketches,
    needs_text,
    share_most_words,
)
from spokehouse.operators.graphs import connected_components
from spokehouse.operators.keyed import (
    lookup_join,
    disable_broadcast,
    repartition_across_cores,
    union_all,
)
from spokehouse.scratch import drop_materialized, materialize, prompt_shuffle_cleanup

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Letters, digits and spaces. The most common characters are listed first to skip the Unicode category lookup.
_PHRASE_PATTERN = f"(?:[{ascii_lowercase} ]+|{_WORD_CHAR_PATTERN})++"
_LINE_KEY_COLUMNS = ["line_hash", "fingerprint"]
# Maximum value of a four-bit counter.
_WORDS_PER_PACKED_SUM = 15
# Lines that matched no leader are rarely similar, so bounds that can only confirm a link pay off only on the longest.
_OUTLIER_DP_TABLE_CHARS = 4000
_TILE_KEY_COLUMNS = ["bucket", "tile_row", "tile_column"]
# Maximum lines per join side before a bucket is split into tiles, for sketch and text comparisons respectively.
_SKETCH_TILE_LINES = 1024
_TEXT_TILE_LINES = 64
# A short line can have a thousand buckets. A pair is verified again if its shared buckets are further apart than this.
_MAX_TRACKED_BUCKETS = 32
# Bucket kinds: lines share fingerprint blocks, a passage or a deletion variant.
_BLOCKS, _PASSAGE, _REMAINDER = range(3)


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for linking two distinct normalised lines.

    Their similarity, one minus the Levenshtein distance divided by the longer length, must reach ``min_similarity``.
    It is checked for the candidate pairs found by any of three searches:

    * The fingerprints differ in at most ``max_distance`` bits and in at most ``sure_distance`` of ``n_blocks`` blocks.
      The block condition always holds for fingerprints within ``sure_distance`` bits of each other.
    * The lines share a passage and most of their words.
    * Both lines are short. This search is exhaustive, while the others can miss lines where many words differ slightly.

    Five blocks keep random bucket collisions rare up to a few hundred million distinct lines. Use six for ten billion
    and eight for a trillion.
    """

    min_similarity: float = 0.8
    sure_distance: int = 3
    max_distance: int = 10
    n_blocks: int = 5

    def in_buckets(self, lines: DataFrame) -> DataFrame:
        masks = pigeonhole_masks(self.n_blocks, self.sure_distance)
        return lines.withColumn("bucket", explode(buckets(col("fingerprint"), masks)))

    def are_close(self, left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= self.max_distance

    @property
    def slack(self) -> Fraction:
        return 1 - Fraction(self.min_similarity).limit_denominator(10**6)

    def max_edits(self, length: Column) -> Column:
        return floor(
            length.cast("long") * self.slack.numerator / self.slack.denominator
        ).cast("int")

    def fit_in_length(self, left: Column, right: Column) -> Column:
        max_length = greatest(left["length"], right["length"])
        return F.abs(left["length"] - right["length"]) <= self.max_edits(max_length)

    def overlap(self, left: Column, right: Column) -> Column:
        """Check whether two sketches that share a passage are a candidate pair. Short pairs use deletion variants."""
        is_long = greatest(left["length"], right["length"]) > SHORT_LINE_CHARS
        return is_long & self.fit_in_length(left, right) & share_most_words(left, right)

    def are_similar(
        self, left: Column, right: Column, table_chars: int = DP_TABLE_CHARS
    ) -> Column:
        return is_within_edit_distance(
            left,
            right,
            self.max_edits(greatest(F.length(left), F.length(right))),
            table_chars,
        )


def drop_repeated_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove the lines found by :func:`repeated_lines` from each ``text``, and add ``n_removed_lines``.

    All rows are kept, even if their text becomes empty, and null text stays null. Duplicate rows count as one document
    and get the same text. Empty input gives empty output, and an existing ``n_removed_lines`` column is overwritten.
    """
    removed_lines = (
        repeated_lines(documents, matching)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list("line_no").alias("numbers"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def concat_remaining_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), result["numbers"]
            )
            return concat_ws(
                "\n", transform(kept_indices, lambda line_no: lines[line_no])
            )

        return {
            "text": when(result.isNull(), col("text")).otherwise(
                evaluate_once(split("text", "\n"), concat_remaining_lines)
            ),
            "n_removed_lines": when(result.isNull(), 0).otherwise(
                size(result["numbers"])
            ),
        }

    return join_document_results(documents, removed_lines, build_output_columns)


def repeated_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each line occurrence (``doc_id``, ``doc_hash``, zero-based ``line_no``) except the first of its group.

    ``kept_doc_id`` and ``kept_line_no`` identify that first occurrence. Occurrences are ordered by the three key
    columns, with null ids first. Lines without a letter or digit are never returned.
    """
    position = struct(*DOC_KEY_COLUMNS, "line_no")
    with prompt_shuffle_cleanup(documents.sparkSession):
        occurrences = materialize(line_fingerprints(documents))
        lines = materialize(
            occurrences.groupBy(*_LINE_KEY_COLUMNS).agg(
                count("*").alias("copies"), F.min(position).alias("first")
            )
        )
        sketches = materialize(build_line_sketches(_normalise_lines(documents)))
        all_assignments = materialize(_assign_buckets(lines, sketches, matching))
        assignments = materialize(_deduplicate_buckets(all_assignments))
        drop_materialized(all_assignments)
        candidate_sketches = sketches.select("line_hash", *SKETCH_COLUMNS).join(
            assignments.select("line_hash").distinct(), "line_hash"
        )
        candidates = materialize(
            disable_broadcast(lines).join(candidate_sketches, "line_hash")
        )
        drop_materialized(sketches)
        texts = materialize(
            _with_text(candidates.select("line_hash", "first"), documents)
        )
        grouped = _group(candidates, assignments, texts, matching)
        drop_materialized(texts)
        drop_materialized(assignments)

    first_occurrences = grouped.groupBy("group").agg(F.min("first").alias("first"))
    fuzzy_matches = lookup_join(
        grouped.drop("first"), first_occurrences, ["group"]
    ).select(*_LINE_KEY_COLUMNS, "first")
    exact_matches = (
        lines.where(col("copies") > 1)
        .join(grouped, _LINE_KEY_COLUMNS, "left_anti")
        .select(*_LINE_KEY_COLUMNS, "first")
    )
    return (
        lookup_join(
            disable_broadcast(occurrences),
            union_all([fuzzy_matches, exact_matches]),
            _LINE_KEY_COLUMNS,
            "inner",
        )
        .where(position != col("first"))
        .select(*DOC_KEY_COLUMNS, "line_no", "first.doc_id", "first.line_no")
        .toDF(*DOC_KEY_COLUMNS, "line_no", "kept_doc_id", "kept_line_no")
    )


def line_fingerprints(documents: DataFrame) -> DataFrame:
    """Compute the normalised ``line_hash`` and ``fingerprint`` per document and ``line_no``, skipping wordless lines.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the line's distinct words. Votes are
    packed into longs: four-bit counters for each chunk of fifteen words, and 32-bit counters for the totals.
    """
    group_columns = [*DOC_KEY_COLUMNS, "line_no", "line_hash"]
    # Compute the keys before the explode. In the same select, the whole text would be rehashed for every line.
    keyed_docs = documents.select(*doc_key_exprs(), "text")
    lines = keyed_docs.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokenised = lines.withColumn(
        "words", _word_hashes(_split_words_with_blanks(col("line")))
    ).select(
        *DOC_KEY_COLUMNS,
        "line_no",
        xxhash64("words").alias("line_hash"),
        array_distinct("words").alias("words"),
    )
    n_words, offset = size("words"), col("at")
    chunk_offsets = sequence(lit(0), n_words, lit(_WORDS_PER_PACKED_SUM))
    hashes = {
        f"hash_{k}": zeroifnull(get("words", offset + k))
        for k in range(_WORDS_PER_PACKED_SUM)
    }
    counters = {
        f"counters_{k}": _unsigned_sum(
            *(
                shiftrightunsigned(h, k).bitwiseAND(0x1111_1111_1111_1111)
                for h in hashes
            )
        )
        for k in range(4)
    }
    votes = (
        shiftrightunsigned(f"counters_{bit % 4}", bit - bit % 4).bitwiseAND(
            0xF_0000_000F
        )
        for bit in range(32)
    )
    vote_counts = (
        tokenised.withColumn("at", explode(chunk_offsets))
        .where(offset < n_words)
        .withColumns(hashes)
        .withColumns(counters)
        .groupBy(*group_columns)
        .agg(
            F.sum(least(n_words - offset, lit(_WORDS_PER_PACKED_SUM))).alias("n_votes"),
            *(F.sum(vote).alias(f"votes_{bit}") for bit, vote in enumerate(votes)),
        )
        # Bias each counter so that its top bit is set exactly when it holds a majority.
        .withColumn(
            "head_start", (0x7FFF_FFFF - shiftright("n_votes", 1)) * 0x1_0000_0001
        )
    )

    def extract_majority_bits(bit: int) -> Column:
        biased_counts = _unsigned_sum(col("head_start"), col(f"votes_{bit}"))
        return shiftrightunsigned(
            biased_counts.bitwiseAND(long_literal(0x8000_0000_8000_0000)), 31 - bit
        )

    return vote_counts.select(
        *group_columns,
        reduce(operator.add, map(extract_majority_bits, range(32))).alias(
            "fingerprint"
        ),
    )


def _unsigned_sum(first: Column, *others: Column) -> Column:
    """Sum non-negative longs into a result that may use all 64 bits. Offsetting by the minimum long avoids overflow."""
    min_long = long_literal(1 << 63)
    return sum(others, first.bitwiseOR(min_long)).bitwiseXOR(min_long)


def _extract_phrases(line: Column) -> Column:
    """Extract the lower-cased runs of letters and digits, separated by one or more spaces."""
    return concat_ws(" ", regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0))


def _split_words_with_blanks(line: Column) -> Column:
    """Split a line into words, keeping empty strings. Splitting matched phrases is cheaper than matching each word."""
    return split(_extract_phrases(line), " ")


def _normalised_words(line: Column) -> Column:
    return array_remove(_split_words_with_blanks(line), "")


def _word_hashes(words_and_blanks: Column) -> Column:
    """Hash each non-empty word. Spark's array functions are several times faster on longs than on strings."""
    return array_remove(
        transform(words_and_blanks, lambda word: xxhash64(word)), xxhash64(lit(""))
    )


def _normalise_lines(documents: DataFrame) -> DataFrame:
    """Return ``line_hash``, hashed ``words``, and normalised ``length`` and ``text`` for each line that has a word.

    ``text`` is null when the sketch does not need it.
    """
    lines = documents.select(explode(split("text", "\n")).alias("line"))
    phrases = lines.where(col("line").rlike(_WORD_CHAR_PATTERN)).select(
        _extract_phrases(col("line")).alias("phrases")
    )
    tokenised = phrases.withColumn("parts", split("phrases", " ")).withColumn(
        "words", _word_hashes(col("parts"))
    )
    length = F.length("phrases") - (size("parts") - size("words"))
    text = when(
        needs_text(length, size("words")), concat_ws(" ", array_remove("parts", ""))
    )
    return tokenised.select(
        xxhash64("words").alias("line_hash"),
        "words",
        length.alias("length"),
        text.alias("text"),
    )


def _assign_buckets(
    lines: DataFrame, sketches: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Assign each ``line_hash`` to every ``bucket`` that may contain a similar line, tagged with its ``kind``."""
    by_kind = {
        _BLOCKS: matching.in_buckets(
            _filter_lines_with_close_neighbour(lines, matching)
        ),
        _PASSAGE: _filter_lines_with_match(
            bucket_by_passage(sketches), matching.overlap
        ),
        _REMAINDER: _filter_lines_with_match(
            bucket_by_deletion_variant(sketches, matching.slack), matching.fit_in_length
        ),
    }
    return union_all(
        df.select("line_hash", "bucket", lit(kind).alias("kind"))
        for kind, df in by_kind.items()
    )


def _deduplicate_buckets(places: DataFrame) -> DataFrame:
    """Keep one bucket per kind and distinct set of two or more lines. Near-duplicates share most of their buckets.

    A set is identified by the sum of its line hashes, with the high and low halves summed separately to avoid overflow.
    """
    hash_halves = {
        "high": shiftright("line_hash", 32),
        "low": shiftright(shiftleft("line_hash", 32), 32),
    }
    checksums = (F.sum(half).alias(name) for name, half in hash_halves.items())
    signatures = (
        places.groupBy("kind", "bucket")
        .agg(count("*").alias("n_lines"), *checksums)
        .where(col("n_lines") > 1)
    )
    unique_buckets = signatures.groupBy("kind", *hash_halves).agg(
        F.min("bucket").alias("bucket")
    )
    return lookup_join(
        places, unique_buckets.select("kind", "bucket"), ["kind", "bucket"], "left_semi"
    )


def _filter_lines_with_match(
    bucketed: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each ``line_hash`` and ``bucket`` where another line matches. Singleton buckets shuffle only their key."""
    shared_buckets = bucketed.groupBy("bucket").count().where(col("count") > 1)
    line = struct(*bucketed.drop("bucket").columns).alias("line")
    members = disable_broadcast(
        materialize(
            apply_bloom_filter(bucketed, shared_buckets, "bucket").select(
                "bucket", line
            )
        )
    )
    left = col("own.line")
    right = col("other.line")
    join_condition = (
        (col("own.bucket") == col("other.bucket"))
        & (left["line_hash"] != right["line_hash"])
        & predicate(left, right)
    )
    matched = members.alias("own").join(
        members.alias("other"), join_condition, "left_semi"
    )
    return matched.select("line.line_hash", "bucket")


def _filter_lines_with_close_neighbour(
    lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Keep lines that share a bucket with a line within ``max_distance``. The semi-join stops at the first match."""
    left = col("own.fingerprint")
    right = col("other.fingerprint")
    fingerprints = lines.groupBy("fingerprint").count()
    bucketed = disable_broadcast(
        matching.in_buckets(fingerprints.select("fingerprint"))
    )
    join_condition = (
        (col("own.bucket") == col("other.bucket"))
        & (left != right)
        & matching.are_close(left, right)
    )
    # Join sides that differ only by alias reuse one shuffle. Renaming columns would shuffle each side separately.
    close_fingerprints = bucketed.alias("own").join(
        bucketed.alias("other"), join_condition, "left_semi"
    )
    shared_fingerprints = fingerprints.where(col("count") > 1)
    candidates = union_all(
        [
            close_fingerprints.select("fingerprint"),
            shared_fingerprints.select("fingerprint"),
        ]
    )
    return lookup_join(lines, candidates, ["fingerprint"], "left_semi")


def _with_text(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each line's normalised ``text``, read from its first occurrence. Few unrelated documents are shuffled."""
    by_document = lines.groupBy("first.doc_id", "first.doc_hash")
    lines_to_fetch = by_document.agg(
        collect_list(struct(*lines.columns)).alias("lines")
    )

    def extract_line_texts(result: Column) -> dict[str, Column]:
        def with_text(line: Column, texts: Column) -> Column:
            return line.withField(
                "text",
                concat_ws(" ", _normalised_words(texts[line["first"]["line_no"]])),
            )

        def with_texts(texts: Column) -> Column:
            return transform(result["lines"], lambda line: with_text(line, texts))

        return {"lines": evaluate_once(split("text", "\n"), with_texts)}

    candidate_docs = apply_bloom_filter(
        documents.select("doc_id", "text"), lines.select("first.doc_id"), "doc_id"
    )
    joined = join_document_results(
        disable_broadcast(candidate_docs), lines_to_fetch, extract_line_texts, "inner"
    )
    return joined.select(inline_outer("lines")).distinct()


def _group(
    lines: DataFrame, places: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Add each line's ``group``. Each pass verifies only pairs that are still in different groups."""
    grouped = lines.withColumn("group", col("line_hash"))
    checked_pairs = None
    for generate_pairs in (_pair_with_best_leader, _pair_with_all_leaders):
        pairs = (
            generate_pairs(_join_bucket_members(places, grouped), matching)
            .select(
                least("line", "other").alias("a"), greatest("line", "other").alias("b")
            )
            .select("a.line_hash", "b.line_hash", "a.group", "b.group")
            .toDF("line_a", "line_b", "a", "b")
            .distinct()
        )
        if checked_pairs is not None:
            pairs = pairs.join(
                checked_pairs.where(~col("is_link")), ["line_a", "line_b"], "left_anti"
            )
        pairs = materialize(pairs)
        if pairs.isEmpty():
            continue
        checked_pairs = materialize(_verify_pairs(pairs, texts, matching))
        grouped = _merge_groups(grouped, checked_pairs.where("is_link"))
    return _merge_groups(
        grouped,
        materialize(
            _find_outlier_links(_join_bucket_members(places, grouped), texts, matching)
        ),
    )


def _join_bucket_members(places: DataFrame, grouped: DataFrame) -> DataFrame:
    line_structs = grouped.select(
        "line_hash",
        struct("copies", *_LINE_KEY_COLUMNS, "group", *SKETCH_COLUMNS).alias("line"),
    )
    return lookup_join(places, line_structs, ["line_hash"], "inner").drop("line_hash")


def _merge_groups(grouped: DataFrame, links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return grouped
    merged = lookup_join(
        grouped, connected_components(links).toDF("group", "merged"), ["group"]
    )
    return materialize(
        merged.withColumn("group", coalesce("merged", "group")).drop("merged")
    )


def _is_candidate_pair(matching: LineMatchConfig) -> Column:
    line, other = col("line"), col("other")
    return (line["group"] != other["group"]) & (
        when(
            col("kind") == _BLOCKS,
            matching.are_close(line["fingerprint"], other["fingerprint"]),
        )
        .when(col("kind") == _PASSAGE, matching.overlap(line, other))
        .otherwise(matching.fit_in_length(line, other))
    )


def _pair_with_all_leaders(members: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Pair each ``line`` with the most frequent line (``other``) in each of its buckets, the most likely original."""
    leaders = members.groupBy("bucket").agg(F.max("line").alias("other"))
    return lookup_join(disable_broadcast(members), leaders, ["bucket"], "inner").where(
        _is_candidate_pair(matching)
    )


def _pair_with_best_leader(members: DataFrame, matching: LineMatchConfig) -> DataFrame:
    return (
        _pair_with_all_leaders(members, matching)
        .groupBy("line")
        .agg(F.max("other").alias("other"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    with_texts = repartition_across_cores(pairs)
    for side in "ab":
        side_texts = texts.select(
            col("line_hash").alias(f"line_{side}"), col("text").alias(f"text_{side}")
        )
        with_texts = lookup_join(with_texts, side_texts, [f"line_{side}"])
    return with_texts.select(
        *pairs.columns,
        matching.are_similar(col("text_a"), col("text_b")).alias("is_link"),
    )


def _find_outlier_links(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the groups ``a`` and ``b`` of all similar pairs that the leader passes did not merge.

    Each such pair includes at least one outlier. A pair is verified in the first bucket of each kind that it shares,
    and a line's text is joined only to the buckets where it has a pair to verify.
    """
    line, other = col("line"), col("other")
    should_compare = (
        reduce(
            operator.and_,
            (col(f"lines.{key}") == col(f"others.{key}") for key in _TILE_KEY_COLUMNS),
        )
        & (~line["is_stray"] | (line["line_hash"] < other["line_hash"]))
        & ~_has_common_bucket(line["earlier"], other["earlier"])
        & _is_candidate_pair(matching)
    )

    def with_texts(df: DataFrame, other_df: DataFrame, side: str) -> DataFrame:
        candidates = (
            df.join(other_df, should_compare, "left_semi")
            .drop(*_TILE_KEY_COLUMNS[1:])
            .distinct()
        )
        keyed = candidates.withColumn("line_hash", col(side)["line_hash"])
        joined = lookup_join(
            keyed, texts.select("line_hash", "text"), ["line_hash"], "inner"
        )
        return materialize(
            joined.withColumn(side, col(side).withField("text", col("text"))).select(
                *candidates.columns
            )
        )

    multi_group_members = materialize(_filter_multi_group_buckets(members))
    outliers = multi_group_members.where(line["is_stray"]).select(
        "bucket", line.alias("other")
    )
    lines, others = _replicate_into_tiles(
        multi_group_members, outliers, _SKETCH_TILE_LINES
    )
    lines, others = _replicate_into_tiles(
        with_texts(lines, others, "line"),
        with_texts(others, lines, "other"),
        _TEXT_TILE_LINES,
    )
    drop_materialized(multi_group_members)
    links = lines.join(others, should_compare).where(
        matching.are_similar(line["text"], other["text"], _OUTLIER_DP_TABLE_CHARS)
    )
    return links.select(line["group"].alias("a"), other["group"].alias("b")).distinct()


def _has_common_bucket(left: Column, right: Column) -> Column:
    """Check for a shared bucket. In a cluster the first usually matches, avoiding the ``arrays_overlap`` hash set."""
    return (get(left, 0) == get(right, 0)).eqNullSafe(True) | arrays_overlap(
        left, right
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with multiple groups, excluding the leaders, which were already compared with all.

    Adds two fields to ``line``: ``is_stray`` flags outliers, the lines outside the bucket's largest group, and
    ``earlier`` lists the line's preceding multi-group buckets.
    """
    groups = members.groupBy("bucket", "line.group").agg(
        count("*").alias("size"), F.max("line").alias("leader")
    )
    bucket_stats = groups.groupBy("bucket").agg(
        count("*").alias("n_groups"),
        F.max(struct("size", "group"))["group"].alias("largest"),
        F.max("leader")["line_hash"].alias("leader"),
    )
    line = col("line")
    preceding_window = (
        Window.partitionBy("line.line_hash", "kind")
        .orderBy("bucket")
        .rowsBetween(-_MAX_TRACKED_BUCKETS, -1)
    )
    annotated_line = line.withField(
        "is_stray", line["group"] != col("largest")
    ).withField("earlier", col("earlier"))
    return (
        lookup_join(
            disable_broadcast(members),
            bucket_stats.where(col("n_groups") > 1),
            ["bucket"],
            "inner",
        )
        .withColumn("earlier", collect_list("bucket").over(preceding_window))
        .where(line["line_hash"] != col("leader"))
        .select("bucket", "kind", annotated_line.alias("line"))
    )


def _replicate_into_tiles(
    lines: DataFrame, others: DataFrame, tile_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate both join sides into tiles, so that each ``line`` and ``other`` of a bucket share exactly one tile.

    A side with more than ``tile_lines`` rows is split into blocks, whose number and size grow with the square root of
    its row count.
    """

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            ceil(sqrt(count("*") / tile_lines)).alias(f"n_{axis}s")
        )

    def replicate_side(
        df: DataFrame, side: str, axis: str, other_axis: str
    ) -> DataFrame:
        block = pmod(col(side)["line_hash"], col(f"n_{axis}s")).alias(axis)
        other_blocks = explode(sequence(lit(0), col(f"n_{other_axis}s") - 1)).alias(
            other_axis
        )
        replicated = lookup_join(df, grid_sizes, ["bucket"], "inner").select(
            *df.columns, block, other_blocks
        )
        return disable_broadcast(
            repartition_across_cores(replicated, _TILE_KEY_COLUMNS)
        ).alias(f"{side}s")

    grid_sizes = count_blocks(lines, "tile_row").join(
        count_blocks(others, "tile_column"), "bucket"
    )
    return replicate_side(lines, "line", "tile_row", "tile_column"), replicate_side(
        others, "other", "tile_column", "tile_row"
    )
