import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from spokehouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_links,
)
from spokehouse.llm.queries import near_duplicates
from tests.llm.helpers import (
    brute_force_components,
    make_documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_query_matches_brute_force(spark, tmp_path):
    texts = [
        apply_random_edits(generate_text(group, 400), n, n % 4)
        for group in range(6)
        for n in range(15)
    ]
    texts += [
        None,
        "",
        " \t",
        "One",
        "one",
        "É b",
        "é b",
        "a b c d",
        "a b\x1cc\x85d e",
        generate_text(9, 70_000),
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    components = brute_force_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert len({fingerprints[n] for n in max(components.values(), key=len)}) > 2
    expected = [
        (n, f"{value:016x}", min(components[n])) for n, value in enumerate(fingerprints)
    ]
    assert sorted(near_duplicates(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_points"),
    [(3, 2, 512), (3, 4, 7), (3, 8, 50), (5, 2, 20)],
)
def test_spanning_links_preserve_connected_components(
    spark, distance, segment_bits, tile_points
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(1 << 63)}
    for _ in range(25):
        cluster = [rng.getrandbits(64)]
        for _ in range(30):
            cluster.append(
                rng.choice(cluster)
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, distance + 2))
                )
            )
        fingerprints.update(value - (1 << 63) for value in cluster)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    links = {
        frozenset(row)
        for row in find_spanning_links(
            fingerprints_df, distance, segment_bits, tile_points
        ).collect()
    }
    expected = brute_force_components(
        fingerprints, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance
    )
    assert (
        brute_force_components(fingerprints, lambda a, b: {a, b} in links) == expected
    )


def test_dense_cluster_yields_far_fewer_links_than_matching_pairs(spark):
    n_points = 4096
    neighbours_per_point = 12 + 66 + 220
    n_links = find_spanning_links(spark.range(n_points).toDF("fingerprint"), 3).count()
    assert n_points - 1 <= n_links < n_points * neighbours_per_point / 20


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1).upper()),
        (None, generate_text(1)),
        (None, generate_text(2), None, None),
        (7, None),
        (6, ""),
    ]
    rows += [
        (8, generate_text(3), "en", "b"),
        (8, generate_text(3), "en", "a"),
        (8, generate_text(4)),
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("fingerprint", "doc_hash", "count", "_hash", "_result", "_place")
    }
    docs_df = make_documents(spark, rows).withColumns(extra_columns)
    input_rows = docs_df.collect()
    assert sorted(drop_near_duplicates(docs_df).collect(), key=input_rows.index) == [
        input_rows[n] for n in (1, 3, 5, 7, 8)
    ]
    labels = sorted(
        near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .fillna(-1)
        .collect()
    )
    assert labels == [
        (-1, -1),
        (-1, 2),
        (2, 2),
        (5, 2),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
        (8, 8),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
