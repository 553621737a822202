"""Batch tokenization with the ``tokenizers`` library.

A byte-level BPE tokenizer splits text with a regex and encodes each pre-token independently. No pre-token spans a
transition from non-whitespace to whitespace, and the regex has no lookbehind, so text can safely be split at these
transitions. Most segments are a space followed by a word. Each distinct segment is tokenized once and then cached.
"""

import json
from itertools import chain, pairwise, repeat

import numpy as np
import tokenizers

from cataloom.llm.packed import concat_ranges
from cataloom.llm.texts import slice_bytes

# Batch up to this many uncached segments to amortize the tokenizer's per-call overhead.
_PIECES_PER_CALL = 256
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAYBE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])


class Encoder:
    """Caching encoder whose output matches tokenizing each full text without special tokens, truncation or padding.

    The cache holds up to roughly ``max_pieces`` segments, at about 150 bytes each. Tokenizers other than plain
    byte-level BPE bypass the cache and receive full texts.
    """

    def __init__(self, definition: bytes, max_pieces: int = 1 << 20):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._max_pieces = max_pieces
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self.cuts_texts = _supports_whitespace_splitting(json.loads(definition))
        # Byte-level tokens have one character per byte, except for added tokens.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. ``texts`` must be valid UTF-8."""
        if not self.cuts_texts:
            return self._by_library(texts)
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_safe_boundaries(content)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = slice_bytes(content, offsets).dictionary_encode()
        cache_indices = self._places(segments.dictionary.to_pylist())
        starts, counts = (
            self._bounds[cache_indices],
            self._bounds[cache_indices + 1] - self._bounds[cache_indices],
        )
        starts, counts = (
            values[segments.indices.to_numpy()] for values in (starts, counts)
        )
        token_offsets = np.append(0, np.cumsum(counts))[
            np.searchsorted(offsets, text_offsets)
        ]
        return self._ids[concat_ranges(starts, counts)], np.diff(token_offsets)

    def _places(self, segments: list[bytes]) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, tokenizing and caching any misses."""
        if len(self._known) > self._max_pieces:
            self._forget()
        cache_indices = np.fromiter(
            map(self._known.get, segments, repeat(-1)), np.int64, len(segments)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = np.arange(len(misses)) + len(self._known)
        uncached = [segments[i] for i in misses.tolist()]
        self._known.update(zip(uncached, cache_indices[misses].tolist()))

        # Concatenate uncached segments that meet at a safe boundary, then split their ids by token byte length.
        content = b"".join(uncached)
        offsets = np.cumsum([0, *map(len, uncached)])
        is_batch_start = ~_find_safe_boundaries(content)[offsets]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids, _ = self._by_library(
            [
                content[start:end]
                for start, end in pairwise(offsets[is_batch_start].tolist())
            ]
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:], "right")
        self._bounds, self._ids = np.append(
            self._bounds, len(self._ids) + ends
        ), np.append(self._ids, ids)
        return cache_indices

    def _by_library(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the tokenizer does not use cores allocated to other tasks.
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _forget(self) -> None:
        self._known, self._bounds, self._ids = (
            {},
            np.zeros(1, np.int64),
            np.zeros(0, np.uint32),
        )


def _find_safe_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of the offsets (end included) where whitespace follows a definitely non-whitespace character."""
    values = np.frombuffer(b"  " + content, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    candidates = np.flatnonzero(values[2:] <= ord(" "))
    last = values[candidates + 1]
    second_last = values[candidates]
    follows_non_space = (last > ord(" ")) & (
        (last < 0x80) | ~_MAYBE_MULTIBYTE_SPACE[second_last]
    )
    is_boundary[candidates] = follows_non_space & _IS_SPACE[values[candidates + 2]]
    return is_boundary


def _supports_whitespace_splitting(definition: dict) -> bool:
    """Check that a tokenizer is plain byte-level BPE, with no option that matches across whitespace or drops bytes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            character in model["vocab"]
            for character in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", ())
        )
    )
