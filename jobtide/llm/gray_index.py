"""Hamming-distance search over 64-bit fingerprints, using a hierarchical index in Gray-code order.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range
of fingerprints, and stores a ``mask`` of the bits they share and the ``pattern`` of those bits. A
search accumulates the Hamming distance to each pattern as it descends, and prunes a subtree once
the total exceeds the threshold. Based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The sorted fingerprints are split into equal-sized blocks. Levels above the blocks are DataFrames
joined level by level, and levels within a block are arrays in a single task. The search is exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.ordering import with_exclusive_prefix_sum
from jobtide.operators.joins import prevent_broadcast
from jobtide.session import materialize

BLOCK_SIZE = 16_384

_TABLE_FAN_OUT = 8
_ARRAY_FAN_OUT = 4
_PROBE_BATCH_SIZE = 256
_ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(fingerprint: Column) -> Column:
    """Return a sort key that puts fingerprints in reflected Gray-code order."""
    rank = F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        fingerprint,
        lambda bits, shift: bits.bitwiseXOR(
            F.call_function("shiftrightunsigned", bits, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(2**63)))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges that connect near-duplicate fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    ``fingerprints`` must be materialized and deduplicated. Each task reduces its matching pairs to
    one edge per fingerprint, so a dense cluster emits no more rows than it has members.
    """
    blocks = _blocks(fingerprints, block_size)
    senders = blocks.select(F.col("node").alias("sender"), "members")
    receivers = blocks.select(F.col("node").alias("receiver"), "members")

    def may_match(member: Column) -> Column:
        diff_bits = member.bitwiseXOR(F.col("receiver_pattern"))
        return F.bit_count(diff_bits.bitwiseAND(F.col("receiver_mask"))) <= max_distance

    return (
        _find_candidate_block_pairs(blocks, max_distance)
        .join(prevent_broadcast(senders), "sender")
        .select("receiver", F.filter("members", may_match).alias("probes"))
        .join(prevent_broadcast(receivers), "receiver")
        .mapInArrow(partial(_link_blocks, max_distance), "fingerprint long, other long")
    )


def _blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Build the lowest DataFrame level: one row per ``node``, with ``members`` in Gray order."""
    ranked = fingerprints.select(
        "fingerprint", gray_rank(F.col("fingerprint")).alias("rank")
    )
    indexed = with_exclusive_prefix_sum(ranked, ["rank"], F.lit(1), "place")
    sorted_members = F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))
    blocks = indexed.groupBy(F.expr(f"place DIV {block_size} AS node")).agg(
        F.expr("~(bit_and(fingerprint) ^ bit_or(fingerprint)) AS mask"),
        F.bit_and("fingerprint").alias("pattern"),
        sorted_members["fingerprint"].alias("members"),
    )
    return materialize(blocks)


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the index from the root and return each unpruned pair of blocks once."""
    num_blocks, spans = blocks.count(), [1]
    while spans[-1] * _TABLE_FAN_OUT < num_blocks:
        spans.append(spans[-1] * _TABLE_FAN_OUT)
    pairs = blocks.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS sender", "id AS receiver"
    )
    distance_sql = (
        "bit_count((sender_pattern ^ receiver_pattern) & sender_mask & receiver_mask)"
    )
    for span in reversed(spans):
        nodes = blocks.groupBy(F.expr(f"node DIV {span} AS node")).agg(
            F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"),
            F.bit_and("pattern").alias("pattern"),
        )
        pairs = pairs.select("sender", "receiver")
        for side in ("sender", "receiver"):
            children = nodes.selectExpr(
                f"node DIV {_TABLE_FAN_OUT} AS {side}",
                "node",
                f"mask AS {side}_mask",
                f"pattern AS {side}_pattern",
            )
            pairs = (
                pairs.join(children, side).drop(side).withColumnRenamed("node", side)
            )
        pairs = pairs.filter(f"sender <= receiver AND {distance_sql} <= {max_distance}")
    return pairs


class _Level(NamedTuple):
    """An index level with a row per parent and a column per child. Masks omit the parent's bits."""

    masks: np.ndarray
    patterns: np.ndarray
    size: int


def _link_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["members"], batch["probes"], strict=True):
            members, probes = (cell.values.to_numpy().view(np.uint64) for cell in row)
            levels = _build_index_levels(members)
            values = np.concatenate([members, probes]).view(np.int64)
            roots = np.arange(len(values))
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
                probe_idx, member_idx = _search(levels, probe_batch, max_distance)
                _union_pairs(roots, len(members) + start + probe_idx, member_idx)
            linked = values != values[roots]
            yield pa.record_batch(
                {"fingerprint": values[linked], "other": values[roots[linked]]}
            )


def _build_index_levels(members: np.ndarray) -> list[_Level]:
    """Build the index levels of one block, ordered from the root to the leaf fingerprints."""
    masks, patterns, levels = np.full(len(members), _ALL_BITS), members, []
    while (size := len(patterns)) > 1:
        masks, patterns = (
            np.pad(values, (0, -size % _ARRAY_FAN_OUT), "edge").reshape(
                -1, _ARRAY_FAN_OUT
            )
            for values in (masks, patterns)
        )
        parent_masks = np.bitwise_and.reduce(
            masks & ~(patterns ^ patterns[:, :1]), axis=1
        )
        levels.append(_Level(masks & ~parent_masks[:, None], patterns, size))
        masks, patterns = parent_masks, patterns[:, 0]
    return [_Level(masks[:, None], patterns[:, None], 1), *reversed(levels)]


def _search(
    levels: list[_Level], probes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return the probe and member indices of all pairs within ``max_distance``."""
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros(len(probes), np.int64)
    dist = np.zeros(len(probes), np.uint8)
    for masks, patterns, size in levels:
        diff_bits = (probes[probe_idx, None] ^ patterns.take(node_idx, 0)) & masks.take(
            node_idx, 0
        )
        total = dist[:, None] + np.bitwise_count(diff_bits)
        row, child = np.nonzero(total <= max_distance)
        node_idx = node_idx[row] * _ARRAY_FAN_OUT + child
        valid = node_idx < size
        probe_idx = probe_idx[row[valid]]
        node_idx = node_idx[valid]
        dist = total[row, child][valid]
    return probe_idx, node_idx


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair, updating the union-find array ``roots`` in place."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
