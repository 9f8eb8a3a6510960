"""Deterministic hash-based sampling, bit masks for bucketing 64-bit fingerprints, and a Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

_BLOOM_ADDRESS_BITS = 21


def long_literal(bits: int) -> Column:
    """Reinterpret an unsigned 64-bit integer as a signed long literal."""
    return lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def uniform(*key: Column) -> Column:
    """Hash the key to a uniform value in the open interval (0, 1), so task retries produce the same result."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / float(1 << 52)


def exponential_draw(rate: Column, *key: Column) -> Column:
    """Draw a deterministic exponential sample per key. Its chance of being the minimum is proportional to ``rate``."""
    return -log(uniform(*key)) / rate


def pigeonhole_masks(
    n_blocks: int, max_distance: int, field_bits: int = 1
) -> list[int]:
    """Build masks such that fingerprints differing in at most ``max_distance`` fields match under at least one mask.

    Fields of ``field_bits`` bits are assigned round-robin to ``n_blocks`` blocks. Each mask excludes a different
    combination of ``max_distance`` blocks.
    """
    if not 0 <= max_distance < n_blocks <= 64 // field_bits:
        raise ValueError(
            f"{n_blocks} blocks of {field_bits}-bit fields cannot cover {max_distance} changes"
        )
    field_masks = [
        ((1 << field_bits) - 1) << shift for shift in range(0, 64, field_bits)
    ]
    block_masks = [sum(field_masks[block::n_blocks]) for block in range(n_blocks)]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def buckets(fingerprint: Column, masks: Sequence[int]) -> Column:
    """Return one bucket key per mask. Fingerprints that are equal under a mask share its bucket key."""
    return array(
        *(
            xxhash64(long_literal(mask), fingerprint.bitwiseAND(long_literal(mask)))
            for mask in masks
        )
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` (including null) is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Each key sets three bits in one of at most 2 ** 21 longs, which bounds the broadcast size. The false positive rate
    climbs beyond roughly 20 million keys.
    """
    address = shiftrightunsigned(xxhash64(key), 64 - _BLOOM_ADDRESS_BITS)
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, F.hash(key, lit(k))) for k in range(3)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(address.alias("_address")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (address == col("_address")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
