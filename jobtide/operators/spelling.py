"""Fuzzy matching by edit distance, using equi-joins instead of a cross join.

An edit inserts, deletes or substitutes one code point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import fingerprint
from jobtide.operators.joins import prevent_broadcast
from jobtide.operators.skew import spread


def match_within_edit_distance(
    words_df: DataFrame,
    word_col: str,
    lookup_df: DataFrame,
    entry_col: str,
    max_edits: int,
) -> DataFrame:
    """Match words to lookup entries within ``max_edits``, returning the distance as ``edits``.

    If an entry is split into ``max_edits + 1`` segments, at least one must appear unchanged in a
    matching word, near its original position (Li et al., "Pass-Join", 2011). The two sides are
    therefore joined on segments, and only those candidate pairs are compared. The result is not
    deduplicated: a pair appears once per shared segment.
    """
    segment_indices = F.explode(F.lit(list(range(max_edits + 1))))
    entry_length = F.col("entry_length")
    segment_idx = F.col("piece_no")
    start, end = (
        F.floor(entry_length * i / (max_edits + 1)).cast("int")
        for i in (segment_idx, segment_idx + 1)
    )

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        return F.substring(text_col, start + shift + 1, end - start)

    segments_df = (
        lookup_df.withColumn("entry_length", F.char_length(entry_col))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", extract_segment(entry_col, 0))
    )
    word_length = F.char_length(word_col)
    shift = F.col("shift")
    # Edits before a segment shift it; edits after it must cover the remaining length difference.
    is_valid_shift = (
        F.abs(shift) + F.abs(word_length - entry_length - shift) <= max_edits
    ) & ((start + shift >= 0) & (end + shift <= word_length))
    candidate_lengths = F.sequence(word_length - max_edits, word_length + max_edits)
    probes_df = (
        spread(words_df, word_col)
        .withColumn("entry_length", F.explode(candidate_lengths))
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", F.explode(F.lit(list(range(-max_edits, max_edits + 1)))))
        .filter(is_valid_shift)
        .withColumn("piece", extract_segment(word_col, shift))
    )
    return (
        probes_df.join(segments_df, ["entry_length", "piece_no", "piece"])
        .select(
            *words_df.columns,
            *lookup_df.columns,
            F.levenshtein(word_col, entry_col, max_edits).alias("edits")
        )
        .filter(F.col("edits") >= 0)
    )


def build_one_edit_edges(
    words_df: DataFrame, word_col: str, node_col: str, within: str
) -> DataFrame:
    """Build edges between the nodes of distinct words that are one edit apart within a group.

    A *pattern* is a word with one wildcard, either replacing a code point or inserted between two.
    Words are one edit apart exactly when they share a pattern, so each node is linked to the
    smallest node with that pattern. Such words differ only at the wildcard, so their number is
    bounded by the alphabet size, regardless of the group size.
    """
    # Even wildcard positions fall between code points; odd positions replace one.
    wildcard_pos = F.col("gap_no")
    prefix = F.left(word_col, F.shiftright(wildcard_pos, 1))
    suffix = F.substr(word_col, F.shiftright(wildcard_pos + 1, 1) + 1)
    wildcard_positions = F.explode(F.sequence(F.lit(0), 2 * F.char_length(word_col)))
    shared_patterns_df = (
        spread(words_df.select(word_col, node_col).distinct(), word_col)
        .withColumn("gap_no", wildcard_positions)
        .select(node_col, fingerprint(prefix, suffix).alias("pattern"))
        .withColumn("words", F.count("*").over(Window.partitionBy("pattern")))
        .filter(F.col("words") > 1)
    )
    members_df = shared_patterns_df.join(
        prevent_broadcast(words_df.select(node_col, within)), node_col
    )
    min_node = F.min(node_col).over(Window.partitionBy("pattern", within))
    return members_df.select(node_col, min_node.alias("lowest"))
