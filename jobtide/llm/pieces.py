"""Pre-tokenization and cached encoding shared by the byte-level BPE tokenizers.

Texts are split into pieces (pre-tokens). Tokens never cross a piece boundary, and most pieces in a
corpus are repeats, so token ids are cached per piece and only cache misses go to the BPE model.
"""

import json
import re
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.pre_tokenizers import ByteLevel

from jobtide.llm.arrays import (
    to_binary_array,
    to_code_points,
    to_list_array,
    offsets,
    to_strings,
)

SLICE_BYTES = 2 * 2**20
MAX_CACHED_PIECES = 400_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_MAX_CACHE_BYTES = 16 * 2**20

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def byte_characters() -> str:
    """Return the characters that represent each byte in a vocabulary file, indexed by byte."""
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(256)
    )


def read_definition(path: str) -> dict:
    """Load a ``tokenizers`` JSON file and validate that it describes plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[key]
            for token in definition["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return definition


def added_tokens(definition: dict) -> dict[str, int]:
    """Map each added token, such as an end-of-text marker, to its id. These are never split."""
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


class PreTokenizer:
    """Reproduces the byte-level split regex by comparing character classes.

    A piece is an added token, an English contraction, a run of whitespace, or a run of letters,
    numbers or other characters with an optional leading space.
    """

    def __init__(self, added_vocab: Mapping[str, int]):
        self._classes = _character_classes()
        longest_first = sorted(added_vocab, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all pieces as UTF-8 bytes, and the offsets that delimit each text's pieces."""
        joined = "".join(texts)
        text_starts = offsets([len(text) for text in texts])
        added_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts.tolist(), texts, strict=False)
            for match in self._added.finditer(text)
        ]
        hard_boundaries = np.zeros(len(joined) + 1, bool)
        hard_boundaries[text_starts] = hard_boundaries[
            np.array(added_spans, np.int64)
        ] = True
        split_mask = self._cuts(joined, hard_boundaries)
        for start, end in added_spans:
            split_mask[start + 1 : end] = False
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_split_mask = np.append(data & 0xC0 != 0x80, True)
        byte_split_mask[byte_split_mask.copy()] = split_mask
        piece_offsets = np.flatnonzero(byte_split_mask)
        text_offsets = offsets([len(text.encode()) for text in texts])
        return to_binary_array(piece_offsets, data), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _cuts(self, text: str, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of piece start positions. Matching never looks across a hard boundary."""
        code_points = to_code_points(text)
        classes = self._classes[code_points]
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        split_mask[:-2] |= is_last_space
        split_mask[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if split_mask[start] and not (
                hard_boundaries[start + 1] or hard_boundaries[end - 1]
            ):
                split_mask[start + 1], split_mask[end] = False, True
        return split_mask


class TextEncoder:
    """Encodes texts as token ids, calling ``encode_pieces`` only on distinct, uncached pieces."""

    def __init__(
        self,
        encode_pieces: Callable[[pa.BinaryArray], pa.ListArray],
        added_vocab: Mapping[str, int],
        max_cached_pieces: int = MAX_CACHED_PIECES,
    ):
        self._encode_pieces = encode_pieces
        self._splitter = PreTokenizer(added_vocab)
        self._permanent = len(added_vocab)
        self._remembered = max_cached_pieces
        self._pieces = pa.array([token.encode() for token in added_vocab], pa.binary())
        self._ids = pa.array(
            [[token_id] for token_id in added_vocab.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        pieces, text_offsets = self._splitter.split(to_strings(texts))
        # Dictionary indices follow first-occurrence order, so cached pieces keep their indices.
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        num_cached = len(self._pieces)
        new_ids = self._encode_pieces(dict_encoded.dictionary[num_cached:])
        self._pieces, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        self._forget()
        return to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values)

    def _forget(self) -> None:
        """Evict the newest pieces, which tend to be rarer, until the cache is within its limits."""
        while (num_evictable := len(self._pieces) - self._permanent) and (
            num_evictable > self._remembered or self._pieces.nbytes > _MAX_CACHE_BYTES
        ):
            new_size = self._permanent + num_evictable * 3 // 4
            self._pieces, self._ids = self._pieces[:new_size], self._ids[:new_size]


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, per the Unicode version in ``tokenizers``."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    classes[to_code_points("".join(regex.findall(r"\s", all_chars)))] = _SPACE
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        class_chars = "".join(regex.findall(pattern, all_chars))
        # Pieces alternate between class members and characters too new for the library's Unicode.
        for _, (start, end) in pre_tokenizer.pre_tokenize_str(class_chars)[::2]:
            classes[to_code_points(class_chars[start:end])] = char_class
    return classes
