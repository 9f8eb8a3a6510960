import random
import threading
from unittest.mock import patch

import pytest
import regex
import xxhash
from pyspark.sql.functions import broadcast, col, levenshtein, lit, struct

from spokehouse.llm import line_dedup
from spokehouse.llm.edit_distance import is_within_edit_distance
from spokehouse.llm.line_dedup import (
    LineMatchConfig,
    _filter_lines_with_close_neighbour,
    drop_repeated_lines,
    line_fingerprints,
)
from spokehouse.llm.line_overlap import build_line_sketches
from spokehouse.scratch import materialize
from tests.helpers import edit_distance
from tests.llm.helpers import (
    assert_native_plan,
    brute_force_components,
    make_documents,
    apply_random_edits,
    executed_plan,
    generate_text,
)


def normal_words(line):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())


def reference_simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(words)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_dedup(spark, texts, config):
    """Deduplicate lines by comparing every pair using only edit similarity."""
    lines = {
        " ".join(words)
        for text in texts
        for line in text.split("\n")
        if (words := normal_words(line))
    }
    lines_df = spark.createDataFrame([(line,) for line in lines], "a string")
    pairs_df = (
        lines_df.crossJoin(broadcast(lines_df.toDF("b")))
        .where("a < b")
        .select("a", "b", levenshtein("a", "b"))
    )
    max_edit_ratio = 1 - config.min_similarity
    links = {
        (a, b)
        for a, b, edits in pairs_df.collect()
        if edits <= round(max_edit_ratio * max(len(a), len(b)), 6)
    }
    components = brute_force_components(
        lines, lambda a, b: (a, b) in links or (b, a) in links
    )
    seen = set()

    def is_first_occurrence(line):
        component = components.get(" ".join(normal_words(line)))
        is_new = component is None or component not in seen
        seen.add(component)
        return is_new

    return ["\n".join(filter(is_first_occurrence, text.split("\n"))) for text in texts]


def test_fingerprints_match_reference_simhash(spark):
    lines = [
        " ".join(f"w{k}" for k in range(n))
        for n in (1, 2, 14, 15, 16, 30, 31, 500, 70_000)
    ] + ["É, é! b_c"]
    result_df = line_fingerprints(
        make_documents(spark, [(1, "\n".join([*lines, "", "--"]))] * 2)
    )
    actual = {row.line_no: row.fingerprint % (1 << 64) for row in result_df.collect()}
    assert actual == {
        n: reference_simhash(normal_words(line)) for n, line in enumerate(lines)
    }
    assert_native_plan(result_df)


def test_tokenisation_handles_unicode_scripts_and_separators(spark):
    rng = random.Random(1)
    lines = [
        "x" + "".join(rng.choices("abZ7 \t\r.-_éЖ字\u0301\u00a0𐐀😀", k=40))
        for _ in range(200)
    ]
    lines += ["  padded  line  ", "é ж " * 100_000]
    result_df = line_fingerprints(make_documents(spark, enumerate(lines)))
    actual = {row.doc_id: row.fingerprint % (1 << 64) for row in result_df.collect()}
    assert actual == {
        n: reference_simhash(normal_words(line)) for n, line in enumerate(lines)
    }


def test_document_is_hashed_before_exploding_into_lines(spark):
    plan = executed_plan(
        line_fingerprints(materialize(make_documents(spark, [(1, "a\nb")])))
    )
    per_line_plan, _, per_document_plan = plan.partition("Generate posexplode")
    assert "text#" not in per_line_plan
    assert "AS doc_hash" in per_document_plan


def test_neighbour_search_reuses_bucket_shuffle(spark):
    lines_df = materialize(
        spark.createDataFrame([(0b0,), (0b111,), (-1,)], "fingerprint bigint")
    )
    candidates_df = _filter_lines_with_close_neighbour(lines_df, LineMatchConfig())
    assert sorted(candidates_df.collect()) == [(0b0,), (0b111,)]
    assert regex.search(
        r"ReusedExchange .* hashpartitioning\(bucket", executed_plan(candidates_df)
    )


def test_sketches_match_reference_bitmaps_without_array_aggregate(spark):
    lines = [
        ", ".join(f"w{k}" for k in range(n)) for n in (1, 3, 15, 16, 17, 64, 65, 300)
    ] + ["  É,  é! b_c "]
    docs_df = materialize(make_documents(spark, enumerate(lines * 2)))
    sketches_df = build_line_sketches(line_dedup._normalise_lines(docs_df))

    def reference_bitmap(words):
        hashes = {xxhash.xxh64_intdigest(word.encode(), 42) for word in words}
        return sum(
            {
                1 << value % 256
                for value in sorted(hashes, key=lambda value: value ^ 1 << 63)[:64]
            }
        )

    def extract_bitmap(row):
        return sum(row[f"word_bits_{k}"] % (1 << 64) << 64 * k for k in range(4))

    expected = [
        (len(" ".join(words)), reference_bitmap(words))
        for words in map(normal_words, lines)
    ]
    assert sorted(
        (row.length, extract_bitmap(row)) for row in sketches_df.collect()
    ) == sorted(expected)
    assert "aggregate(" not in executed_plan(sketches_df)


def test_near_duplicate_pair_is_grouped_using_one_bucket_per_kind(spark):
    # The line and its corrupted copy are synthetic test data.
    lines = [generate_text(1), apply_random_edits(generate_text(1), 1)]
    bucket_kinds = []
    original_group = line_dedup._group

    def group_spy(candidates_df, buckets_df, *args):
        bucket_kinds.extend(
            row.kind for row in buckets_df.select("kind", "bucket").distinct().collect()
        )
        return original_group(candidates_df, buckets_df, *args)

    with patch.object(line_dedup, "_group", group_spy):
        result_df = drop_repeated_lines(make_documents(spark, enumerate(lines)))
    assert [row.text for row in sorted(result_df.collect())] == [lines[0], ""]
    assert len(bucket_kinds) == len(set(bucket_kinds)) > 0


def test_bounded_edit_distance_check_is_exact(spark):
    rng = random.Random(2)
    pairs = [
        (text, apply_random_edits(text, n, n % 5))
        for n in range(60)
        for text in [generate_text(n, 10 + n)]
    ]
    pairs += [
        tuple(
            " ".join(rng.choices(["a", "ab", "é"], k=rng.randint(1, 12))) for _ in "ab"
        )
        for _ in range(300)
    ]
    distances = [(a, b, edit_distance(a, b)) for a, b in pairs]
    rows = [
        (a, b, limit, limit >= n)
        for a, b, n in distances
        for limit in (max(n - 1, 0), n, n + 60)
    ]
    cases_df = spark.createDataFrame(
        rows, "a string, b string, edits int, expected boolean"
    )
    assert (
        cases_df.where(
            is_within_edit_distance(col("a"), col("b"), col("edits")) != col("expected")
        ).collect()
        == []
    )


@pytest.mark.parametrize("table_chars", [0, 10_000])
def test_edit_distance_counts_code_points_with_and_without_bounds(spark, table_chars):
    # The texts and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    pairs = [("", ""), ("", "a"), ("aa", "aaa"), ("ab ab", "ab ab"), ("a𐐀b", "axb")]
    for alphabet in ["ab ", "aé字 ", "a𐐀𐐁𠀀 "] * 100:
        prefix, first, second, suffix = (
            "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(4)
        )
        pairs.append((prefix + first + suffix, prefix + second + suffix))
    distances = [(a, b, edit_distance(a, b)) for a, b in pairs]
    rows = [
        (a, b, limit, limit >= n)
        for a, b, n in distances
        for limit in (n - 1, n, n + 1)
    ]
    rows += [(None, "a", 1, None), ("a", "b", None, None)]
    cases_df = spark.createDataFrame(
        rows, "a string, b string, edits int, expected boolean"
    )
    actual = is_within_edit_distance(col("a"), col("b"), col("edits"), table_chars)
    assert cases_df.where(~actual.eqNullSafe(col("expected"))).collect() == []


def test_edit_distance_skips_common_prefix_and_suffix_of_long_unspaced_lines(spark):
    # The line and its corrupted copy are synthetic. Computing their full edit distance matrix would take many minutes.
    affix = "".join(random.Random(6).choices("甲乙丙丁戊己庚辛壬癸", k=200_000))
    pair_df = spark.createDataFrame(
        [(f"{affix}子{affix}", f"{affix}丑{affix}")], "a string, b string"
    )
    timeout_timer = threading.Timer(30, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        assert pair_df.select(
            LineMatchConfig().are_similar(col("a"), col("b"))
        ).collect() == [(True,)]
    finally:
        timeout_timer.cancel()


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(min_similarity=0.95, n_blocks=4, max_distance=7),
    ],
)
def test_dedup_matches_brute_force(spark, matching):
    rng = random.Random(3)
    lines = [
        apply_random_edits(generate_text(group, 24), n, n % 3)
        for group in range(4)
        for n in range(25)
    ]
    # Lines with the same words in a different order share a fingerprint but are not near-duplicates.
    lines += [
        apply_random_edits(" ".join(sorted(generate_text(0, 24).split())), n, n % 2)
        for n in range(8)
    ]
    lines += [
        *(generate_text(n, 8) for n in range(10, 30)),
        "",
        "",
        "***",
        "***",
        "Home!",
        " home ",
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result_df = drop_repeated_lines(make_documents(spark, enumerate(texts)), matching)
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == reference_dedup(spark, texts, matching)
    assert sum(row.n_removed_lines for row in rows) > len(lines) - len(set(lines)) + 10
    assert_native_plan(result_df)


def assert_equals_brute_force(spark, lines, min_removed):
    expected = reference_dedup(spark, lines, LineMatchConfig())
    assert expected.count("") >= min_removed
    assert [
        row.text
        for row in sorted(
            drop_repeated_lines(make_documents(spark, enumerate(lines))).collect()
        )
    ] == expected


def test_finds_isolated_near_duplicates_regardless_of_hamming_distance(spark):
    # The lines and their corrupted copies are synthetic test data.
    originals = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([5, 7, 10, 15, 25, 55] * 12 + [150] * 3)
    ]
    copies = [
        apply_random_edits(line, seed, 1 + line.count(" ") // 8)
        for seed, line in enumerate(originals)
    ]
    distances = [
        (reference_simhash(a.split()) ^ reference_simhash(b.split())).bit_count()
        for a, b in zip(originals, copies)
    ]
    assert sum(distance > LineMatchConfig().max_distance for distance in distances) > 10
    assert_equals_brute_force(spark, originals + copies, 60)


def test_short_and_unspaced_lines_match_without_shared_words(spark):
    # The lines and their misspellings are synthetic test data.
    rng = random.Random(4)
    lines = [
        "甲乙丙丁戊己庚辛壬癸" * 3,
        "甲乙丙丁戊己庚辛壬癸" * 2 + "甲乙丙丁子己庚辛壬癸",
    ]
    for length in [*range(1, 20)] * 6:
        letters = rng.choices("abcdefgé字", k=length)
        lines.append("".join(letters))
        for _ in range(length // 5):
            index = rng.randrange(len(letters))
            letters[index : index + 1] = rng.choice([[], ["x"], [" "]])
        lines.append("".join(letters))
    assert_equals_brute_force(spark, list(dict.fromkeys(lines)), 80)


def test_line_pairs_sharing_a_passage_are_compared_but_not_materialized(spark):
    # The lines and shared passage are synthetic. The exact duplicate ranks first, and ten others have near-duplicates.
    passage = generate_text(0, 22)
    materialized_counts = []
    lines = [f"{generate_text(seed, 12)} {passage}" for seed in range(1, 201)]
    lines += [
        lines[0],
        *(
            f"{apply_random_edits(generate_text(seed, 12), seed)} {passage}"
            for seed in range(191, 201)
        ),
    ]

    def materialize_spy(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    with patch.object(line_dedup, "materialize", materialize_spy):
        assert_equals_brute_force(spark, lines, 11)
    assert max(materialized_counts) <= 26 * len(lines)


def test_tiling_skewed_bucket_produces_each_pair_once(spark):
    def make_join_side(name, n_skewed_rows):
        bucket = (col("id") >= n_skewed_rows).cast("long").alias("bucket")
        return spark.range(n_skewed_rows + 3).select(
            bucket, struct(col("id").alias("line_hash")).alias(name)
        )

    left_df, right_df = line_dedup._replicate_into_tiles(
        make_join_side("line", 100), make_join_side("other", 36), 4
    )
    pairs_df = left_df.join(right_df, line_dedup._TILE_KEY_COLUMNS)
    assert (
        pairs_df.count()
        == pairs_df.select("line", "other").distinct().count()
        == 100 * 36 + 3 * 3
    )
    assert (
        sorted(
            row["count"]
            for row in pairs_df.groupBy(*line_dedup._TILE_KEY_COLUMNS).count().collect()
        )
        == [9] + [20 * 12] * 15
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_line = generate_text(1, 40_000)
    rows = [
        (None, "a b\nc", None, None),
        (1, None),
        (2, ""),
        (3, "A, b"),
        (4, "d\nc\nd"),
        (4, "d\nc\nd"),
    ]
    rows += [(5, long_line), (6, f"{apply_random_edits(long_line, 1, 5)}\nend")]
    extra_columns = {
        name: lit("mine")
        for name in ("line_no", "numbers", "n_removed_lines", "_result")
    }
    result = (
        drop_repeated_lines(make_documents(spark, rows).withColumns(extra_columns))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "a b\nc",
        None,
        "",
        "",
        "d",
        "d",
        long_line,
        "end",
    ]
    assert [row.n_removed_lines for row in result] == [0, 0, 0, 1, 2, 2, 0, 1]
    assert {(row.line_no, row.numbers) for row in result} == {("mine", "mine")}


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()
