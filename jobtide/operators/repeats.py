"""Detect duplicate candidates so that unique rows can skip the deduplication shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import pushdown_barrier
from jobtide.operators.joins import join_lookup
from jobtide.session import materialize

# Bloom filter size in 64-bit words. Only non-zero words are stored.
BLOOM_FILTER_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], filter_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys are guaranteed unique and duplicate candidates.

    Only key hashes are shuffled. Duplicate hashes go into a bounded Bloom filter, which has no
    false negatives but yields more false positives as it fills. The input is read three times and
    must be deterministic, as file sources are.
    """
    hashed = df.withColumn("key_hash", pushdown_barrier(F.xxhash64(*keys)))
    word_index = F.pmod(F.shiftright("key_hash", 18), F.lit(filter_words))
    mask = _bloom_bit_mask("key_hash")
    duplicate_hashes = hashed.groupBy("key_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    indexed = hashed.withColumn("filter_word", word_index)
    joined = join_lookup(indexed, materialize(bloom_filter), ["filter_word"], "left")
    is_candidate = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique = joined.filter(~is_candidate)
    candidates = joined.filter(is_candidate)
    return unique.select(df.columns), candidates.select(df.columns)


def _bloom_bit_mask(hash_col: str) -> Column:
    """Build a 64-bit mask, reading the hash's lowest 18 bits as three 6-bit positions to set."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    return F.expr(" | ".join(bits))
