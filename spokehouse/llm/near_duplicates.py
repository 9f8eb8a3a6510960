"""Near-duplicate document detection using SimHash and a segment-popcount embedding.

1. Each distinct fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit
   changes one coordinate by one, so the Manhattan distance of two points is a lower bound on their Hamming distance.
2. A grid range join finds the points within distance ``d`` of each other. They differ on at most ``d`` axes, so they
   share a cell in any unit grid that ignores those axes. A small family of grids covers every choice of axes.
3. Within a cell, pairs that pass the Manhattan bound are verified on their fingerprints. Each task emits only a
   spanning forest of the verified links, so a cluster of near-duplicates yields no more links than it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokehouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    unique_column_name,
    join_document_results,
)
from spokehouse.llm.hashing import buckets, pigeonhole_masks
from spokehouse.operators.graphs import connected_components
from spokehouse.operators.keyed import lookup_join, disable_broadcast
from spokehouse.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_MEAN_CELL_POINTS = 16


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
    tile_points: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``doc_hash``, ``fingerprint``, ``component_id`` and ``is_representative`` for each input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest ``doc_id``
    in the connected component, and that document is its representative. Ties go to the smaller ``doc_hash``, and null
    ids sort last. Null and wordless texts have fingerprint zero, which is linked like any other. Duplicate rows get
    identical results, other columns are ignored, and empty input gives empty output.

    ``segment_bits`` and ``tile_points`` affect only performance; the search is always exhaustive. Shorter segments
    preserve more of the fingerprint, and so give fewer points per cell.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(*doc_key_exprs(), fingerprint))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *DOC_KEY_COLUMNS)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    links = find_spanning_links(
        distinct_fingerprints.select("fingerprint"),
        max_distance,
        segment_bits,
        tile_points,
    )
    linked = materialize(
        distinct_fingerprints.join(
            connected_components(links).toDF("fingerprint", "component"), "fingerprint"
        )
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    merged = lookup_join(linked.drop("first"), representatives, ["component"])
    groups = distinct_fingerprints.join(merged, "fingerprint", "left").select(
        "fingerprint", coalesce("first_linked", "first").alias("first")
    )
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving the input schema.

    If the representative has duplicate rows, the one that sorts first when cast to a string is kept.
    """
    representatives = near_duplicate_groups(
        documents, shingle_words, max_distance
    ).where("is_representative")
    row_counts = materialize(representatives.groupBy(*DOC_KEY_COLUMNS).count())
    is_duplicated = col("count") > 1
    unique_docs = join_document_results(
        documents, row_counts.where(~is_duplicated), lambda _: {}, "left_semi"
    )
    if row_counts.where(is_duplicated).isEmpty():
        return unique_docs

    group_column = unique_column_name(documents, "group")
    rank_column = unique_column_name(documents, "place")
    duplicates = join_document_results(
        documents,
        row_counts.where(is_duplicated),
        lambda result: {group_column: result},
        "inner",
    )
    duplicates = duplicates.withColumn(rank_column, struct("*").cast("string"))
    ranked = duplicates.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(group_column).orderBy(rank_column)),
    )
    return unique_docs.union(
        ranked.where(col(rank_column) == 1).drop(group_column, rank_column)
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Repeated shingles count each time, and ASCII letters are lower-cased first. A text shorter than a shingle is treated
    as one shingle, and a text without words hashes to zero.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (
            _compute_simhash(raw.as_py() or b"", shingle_words)
            for raw in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return fingerprint(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(tokens, k, None) for k in range(min(shingle_words, len(tokens))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return np.packbits(bit_votes > 0).view(np.int64)[0]


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_points: int = 512,
) -> DataFrame:
    """Return links ``(a, b)`` between distinct ``fingerprint`` values.

    The links form the same connected components as the full set of pairs within ``max_distance``.

    A cell with more than ``tile_points`` points is split into blocks of about that size, and each pair of blocks is
    compared in its own tile. This spreads skewed cells across tasks while still searching them exhaustively.
    """
    if segment_bits not in (2, 4, 8):
        raise ValueError("segment_bits must be 2, 4 or 8")
    grid_masks = _build_grid_masks(fingerprints.count(), max_distance, segment_bits)
    points = fingerprints.select(
        "fingerprint", _unary_embedding(col("fingerprint"), segment_bits).alias("point")
    )
    cell_assignments = points.withColumn(
        "cell", explode(buckets(col("point"), grid_masks))
    )

    shared_cells = cell_assignments.groupBy("cell").count().where(col("count") > 1)
    n_blocks = ceil(col("count") / tile_points)
    block = pmod(xxhash64("fingerprint"), n_blocks)
    tiles = (
        lookup_join(
            disable_broadcast(cell_assignments), shared_cells, ["cell"], "inner"
        )
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .where((block != col("other")) | (n_blocks == 1))
        .groupBy("cell", least(block, "other"), greatest(block, "other"))
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
    )
    return tiles.select("members").mapInArrow(
        partial(_find_links_in_tiles, max_distance=max_distance), "a long, b long"
    )


def _unary_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with the unary encoding of its popcount.

    The Manhattan distance between two embedded points is the popcount of their XOR.
    """

    def encode_segment(shift: int) -> Column:
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, segment_bits))
    )


def _build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return a mask of the axes each grid partitions on. Larger inputs get more and finer grids to keep cells small."""
    n_axes = 64 // segment_bits
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for n_blocks in range(min(max_distance + 2, n_axes), n_axes + 1):
        n_partitioned_axes = n_axes * (1 - max_distance / n_blocks)
        if n_points * collision_probability**n_partitioned_axes <= _MEAN_CELL_POINTS:
            break
    return pigeonhole_masks(n_blocks, max_distance, segment_bits)


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning links by comparing members ``offset`` positions apart, vectorised over all tiles in a batch."""
    for batch in batches:
        tiles = batch["members"]
        fingerprints, points = (
            field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
        )
        sizes = tiles.value_lengths().to_numpy()
        tile_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))

        left, offset = np.arange(len(points)), 1
        while len(left := left[left + offset < tile_end[left]]):
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_roots(
                roots, node_indices[matches], node_indices[matches + offset]
            )
            offset += 1

        is_linked = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``(left, right)`` node pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
    return roots
