"""Byte-level BPE encoding and decoding, with merges vectorised across words in numpy.

The symbols of all words are stored in one flat array. The rank of each adjacent pair is found by a
binary search over the sorted keys of the merge table. Each pass merges the lowest-ranked pairs of
every word, looks up only the pairs that changed, and removes finished words from the working set.

Output matches the tokenizers library when special tokens are neither added nor skipped.

Edge cases: null and empty texts encode to no ids, and null or empty id arrays decode to an empty
string. Long texts and words are not truncated. Out-of-vocabulary ids are skipped, and invalid UTF-8
is replaced with U+FFFD. Rows are processed independently, so duplicate rows get identical results
and an empty DataFrame gives an empty result. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from jobtide.llm import pieces
from jobtide.llm.arrays import (
    to_list_array,
    offsets,
    cache_per_worker,
    to_strings,
    make_text_udf,
)

_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """Column functions for the tokenizer file at ``path``, which is read only on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        definition = pieces.read_definition(path)
        encoder = pieces.TextEncoder(
            MergeTable(definition).encode, pieces.added_tokens(definition)
        )
        self._encoder = cache_per_worker(spark, encoder)
        self._decoder = cache_per_worker(spark, Decoder(definition))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        get_encoder = self._encoder

        def encode_batch(texts: pa.Array) -> pa.Array:
            return get_encoder().encode(texts)

        return make_text_udf(encode_batch, "array<int>", pieces.SLICE_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text."""
        get_decoder = self._decoder
        return make_text_udf(lambda rows: get_decoder().decode(rows), "string")(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, computed in one pass."""
        get_encoder = self._encoder
        get_decoder = self._decoder

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = get_encoder().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_decoder().decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            round_trip, "ids array<int>, decoded string", pieces.SLICE_BYTES
        )(text)


class MergeTable:
    """The BPE merge rules of a tokenizer definition, stored as sorted arrays."""

    def __init__(self, definition: dict):
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged_ids] = ranks
        if (np.maximum(rank_by_id[left_ids], rank_by_id[right_ids]) >= ranks).any():
            raise ValueError("a merge comes before one that makes its parts")
        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        # A sentinel larger than every key keeps binary search results in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged_ids.astype(np.int32)
        self._byte_ids = np.array(
            [vocab[byte] for byte in pieces.byte_characters()], np.int32
        )
        self._reach = max(map(len, vocab))

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word."""
        symbols = self._byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        word_idx = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.binary_length(words)
        )
        ranks = self._pair_ranks(symbols, word_idx, np.arange(len(symbols)))
        finished = [(symbols[:0], word_idx[:0])]
        while len(symbols):
            merges = self._next_merges(ranks, word_idx)
            symbols[merges] = self._merged[ranks[merges]]
            is_active = np.zeros(len(words), bool)
            is_active[word_idx[merges]] = True
            keep = is_active[word_idx]
            finished.append((symbols[~keep], word_idx[~keep]))
            keep[1:] &= ~merges[:-1]
            symbols, word_idx, ranks, stale = (
                a[keep] for a in (symbols, word_idx, ranks, merges)
            )
            stale[:-1] |= stale[1:]
            ranks[stale] = self._pair_ranks(symbols, word_idx, np.flatnonzero(stale))
        symbols, word_idx = map(np.concatenate, zip(*finished, strict=True))
        word_offsets = offsets(np.bincount(word_idx, minlength=len(words)))
        return to_list_array(word_offsets, symbols[np.argsort(word_idx, kind="stable")])

    def _pair_ranks(
        self, symbols: np.ndarray, word_idx: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at ``left`` and the next symbol in its word."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        pos = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[pos] == keys)
            & (word_idx[left] == word_idx[right])
            & (left < right)
        )
        return np.where(is_pair, self._ranks[pos], _NO_MERGE)

    def _next_merges(self, ranks: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that merge with their right neighbour in this pass.

        A merge can only be pre-empted by a lower-ranked pair less than the maximum token length
        away. Long words are therefore split into windows of that length, and a pair only needs the
        lowest rank in its own and both adjacent windows. This keeps the number of passes from
        growing with word length.
        """
        is_word_start = np.diff(word_idx, prepend=-1) != 0
        is_window_start = is_word_start.copy()
        is_window_start[:: self._reach] = True
        starts = np.flatnonzero(is_window_start)
        window_min = np.minimum.reduceat(ranks, starts)
        local_min = window_min.copy()
        mid_word = np.flatnonzero(~is_word_start[starts])
        local_min[mid_word] = np.minimum(window_min[mid_word], window_min[mid_word - 1])
        local_min[mid_word - 1] = np.minimum(
            local_min[mid_word - 1], window_min[mid_word]
        )
        min_ranks = np.repeat(local_min, np.diff(starts, append=len(ranks)))
        can_merge = (ranks == min_ranks) & (ranks != _NO_MERGE)
        # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
        overlapping = (
            np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] != _NO_MERGE)) + 1
        )
        is_run_start = np.diff(overlapping, prepend=-1) != 1
        run_starts = np.maximum.accumulate(np.where(is_run_start, overlapping - 1, 0))
        can_merge[overlapping] &= can_merge[run_starts] & (
            (overlapping - run_starts) % 2 == 0
        )
        return can_merge


class Decoder:
    """A lookup table from token id to bytes, built from a tokenizer definition."""

    def __init__(self, definition: dict):
        to_bytes = str.maketrans(
            pieces.byte_characters(), bytes(range(256)).decode("latin-1")
        )
        vocab_items = definition["model"]["vocab"].items()
        added = {
            token_id: token.encode()
            for token, token_id in pieces.added_tokens(definition).items()
        }
        tokens = added | {
            token_id: token.translate(to_bytes).encode("latin-1")
            for token, token_id in vocab_items
            if token_id not in added
        }
        # The last entry is an empty placeholder for unknown ids.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        row_offsets = offsets(rows.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            to_strings(pc.binary_join(to_list_array(row_offsets, tokens), b"")),
            pa.string(),
        )
