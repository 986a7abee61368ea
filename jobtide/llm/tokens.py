"""Vectorised tokenisation of text batches into flat arrays for classifier feature hashing.

A token is a run of alphanumeric characters, or a run of other non-whitespace characters.
"""

import numpy as np
import pyarrow as pa

from jobtide.llm.arrays import to_code_points, offsets, mix64, to_strings

_SPACE, _SYMBOL, _WORD = range(3)
_BASE = 0x9E3779B97F4A7C15


class Tokens:
    """Lower-cased tokens of a batch of texts, in order. ``rows`` holds each token's text index."""

    def __init__(self, texts: pa.Array):
        lowercase_texts = [text.lower() for text in to_strings(texts)]
        code_points = to_code_points(" ".join(["", *lowercase_texts, ""]))
        characters = np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
        char_class_lookup = (~np.char.isspace(characters)).astype(
            np.uint8
        ) + np.char.isalnum(characters)
        char_classes = char_class_lookup.take(code_points)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_indices = np.flatnonzero(char_classes[boundaries] != _SPACE)
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        text_starts = offsets([len(text) + 1 for text in lowercase_texts]) + 1
        token_counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.rows = np.repeat(np.arange(len(lowercase_texts)), token_counts)
        self.is_word = char_classes[self._starts] == _WORD
        self.lengths = self._ends - self._starts
        # Polynomial rolling hash: prefix sums give the hash of any substring in one subtraction.
        self._powers = np.cumprod(np.full(len(code_points), _BASE, np.uint64))
        self._sums = np.cumsum(self._powers * code_points)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a position-independent 64-bit hash of each token, or optionally of its prefix."""
        ends = (
            self._ends
            if prefix_length is None
            else np.minimum(self._ends, self._starts + prefix_length)
        )
        span_hashes = self._sums[ends - 1] - self._sums[self._starts - 1]
        normalized_hashes = (
            span_hashes
            * self._powers[-1 - self._starts]
            * pow(_BASE, -len(self._sums), 2**64)
        )
        return mix64(normalized_hashes + (prefix_length or 0))


def template_keys(texts: pa.Array) -> pa.Array:
    """Combine two MinHashes of token trigrams into a key that near-duplicates usually share."""
    tokens = Tokens(texts)
    trigram_hashes = token_hashes = tokens.hashes()
    for lag in (1, 2):
        lagged_hashes = np.zeros_like(token_hashes)
        lagged_hashes[lag:] = token_hashes[:-lag] * (
            tokens.rows[lag:] == tokens.rows[:-lag]
        )
        trigram_hashes = mix64(trigram_hashes) + lagged_hashes
    min_hashes = np.full((2, len(texts)), 2**64 - 1, np.uint64)
    np.minimum.at(min_hashes[0], tokens.rows, trigram_hashes)
    np.minimum.at(min_hashes[1], tokens.rows, ~trigram_hashes)
    return pa.array((mix64(min_hashes[0]) + min_hashes[1]).view(np.int64))
