"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Words are split on ASCII whitespace, and A-Z are lowercased. A fingerprint bit is set if more than
half of the text's shingles, including repeats, have it set in their XXH64 hash. Documents whose
fingerprints are within a small Hamming distance share an edge, and a *group* is a connected
component of that graph.

Edge cases: a text with fewer words than the shingle size is a single shingle. Null, empty and blank
texts have fingerprint zero, so they form one group. Long texts are not truncated. Rows with a
duplicate or null id are treated like any other. An empty table gives an empty result.

Fingerprints are deduplicated before the search, so any number of copies adds only one index entry.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm.arrays import make_text_udf, to_utf8_bytes
from jobtide.llm.gray_index import BLOCK_SIZE, find_near_duplicate_edges
from jobtide.operators.components import with_component
from jobtide.operators.joins import prevent_broadcast
from jobtide.operators.skew import join_salted, with_group_totals
from jobtide.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long."""
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the lowest id in its group).

    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _materialize_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    groups = _group_fingerprints(fingerprints, max_distance, block_size)
    components = with_group_totals(
        groups, ["group"], "fingerprint", component_id=F.min("first.id")
    )
    df = fingerprints.select("key.id", "fingerprint")
    df = join_salted(
        df, components.select("fingerprint", "component_id"), ["fingerprint"], "id"
    )
    return df.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per group, choosing the lowest id (nulls last)."""
    fingerprints = _materialize_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    groups = _group_fingerprints(fingerprints, max_distance, block_size)
    canonical_keys = groups.groupBy("group").agg(F.min("first").alias("key"))
    # Cast to the stored key's exact type so the join and the deduplication share one shuffle.
    key = _row_key(id_column, text_column).cast(canonical_keys.schema["key"].dataType)
    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    canonical_rows = keyed_rows.join(
        prevent_broadcast(canonical_keys), "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a sort key that orders rows by id (nulls last), with the text hash as a tiebreaker."""
    return F.struct(
        F.isnull(id_column).alias("nameless"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text"),
    ).alias("key")


def _materialize_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return materialize(documents.select(_row_key(id_column, text_column), fingerprint))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its lowest row key (``first``) and ``group`` label."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = find_near_duplicate_edges(distinct, max_distance, block_size)
    return with_component(distinct, "fingerprint", edges, "group")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.array(
        [_majority_bits(text, shingle_words) for text in to_utf8_bytes(texts)]
    )
    return pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
