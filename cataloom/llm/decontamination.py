"""Detect benchmark contamination in training documents with a single Aho-Corasick automaton.

The automaton is built once from all word n-grams of the normalized benchmark and then broadcast. Each normalized
document is scanned once, without a shuffle. Matches are mapped back to offsets in the original text.
"""

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.llm import aho_corasick
from cataloom.llm.frames import with_struct_fields
from cataloom.llm.packed import concat_ranges
from cataloom.llm.texts import ASCII_PUNCTUATION_TRANSLATION, Words, map_texts, utf8

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
# Large enough to fill thousands of the automaton's parallel scan lanes.
_CHUNK_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_columns: Sequence[str] = ("text",),
    max_automaton_bytes: int = 1 << 30,
) -> DataFrame:
    """Add or replace ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` on every document.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased; null text has no words. The search
    patterns are the n-grams of ``window`` words in each of the ``item_columns`` of ``benchmark`` (e.g. question and
    answer). A value with fewer words is used as a single pattern. ``n_hit`` counts the words covered by any match, and
    ``spans`` holds the merged match ranges as end-exclusive code point and word offsets. ``items`` lists the distinct
    matched ``item_id`` values as sorted strings. Items with a null ID still match but are not listed. All rows are
    preserved, including duplicates. An empty benchmark matches nothing, and empty ``docs`` returns no rows.

    The automaton uses about 10x the benchmark's text size in each Python worker, and twice that on the driver. Its
    size is estimated before the benchmark is collected, and ``ValueError`` is raised if it would exceed
    ``max_automaton_bytes``. Each task also holds 2 MB of text or one whole document in memory, plus its tokens.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_text = F.explode(F.array(*item_columns)).alias("text")
    texts = benchmark.select(F.col("item_id").cast("string"), item_text).distinct()
    n_words = F.regexp_count("text", F.lit(_WORD)).cast("bigint")
    word_bytes = aho_corasick.bytes_per_word(window) + 8
    n_bytes = (
        texts.select(F.sum(n_words * word_bytes + F.octet_length("text"))).first()[0]
        or 0
    )
    if n_bytes > max_automaton_bytes:
        raise ValueError(
            f"The benchmark needs an automaton of {n_bytes} bytes, more than max_automaton_bytes."
        )
    items = (
        texts.filter(n_words > 0)
        .select("item_id", utf8("text").alias("text"))
        .toArrow()
    )
    benchmark_bc = docs.sparkSession.sparkContext.broadcast(
        _compile_benchmark(items, window)
    )

    schema = f"n_words bigint, items array<string>, spans {_SPANS_SCHEMA}"
    scanned = with_struct_fields(
        docs,
        map_texts(
            text_column,
            schema,
            partial(_ContaminationScanner, benchmark_bc),
            _CHUNK_BYTES,
        ),
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (_sum, _span) -> _sum + _span.end_word - _span.first_word)"
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    wrapped = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _compile_benchmark(items: pa.Table, window: int) -> tuple:
    """Return the automaton, the token ID lookup, the sorted item IDs and the packed (n-gram state, item index) pairs."""
    words = Words(items["text"].to_pylist(), ASCII_PUNCTUATION_TRANSLATION)
    token_ids, vocabulary = words.numbered()
    lengths = np.zeros(len(token_ids), np.int32)
    n_windows = np.maximum(words.counts - window, 0) + 1
    starts = concat_ranges(words.first[:-1], n_windows).astype(np.int32)
    lengths[starts] = np.repeat(np.minimum(words.counts, window), n_windows)
    del words
    automaton, states = aho_corasick.build_automaton(token_ids + 1, lengths)

    item_ids = sorted(set(items["item_id"].drop_null().to_pylist()))
    index_by_id = {item_id: idx for idx, item_id in enumerate([*item_ids, None])}
    item_indices = np.repeat(
        np.fromiter(map(index_by_id.get, items["item_id"].to_pylist()), np.int64),
        n_windows,
    )
    state_item_pairs = np.unique(states[starts].astype(np.int64) << 32 | item_indices)
    return (
        tuple(automaton),
        {word: idx for idx, word in enumerate(vocabulary.to_pylist(), 1)},
        item_ids,
        state_item_pairs,
    )


class _ContaminationScanner:
    def __init__(self, benchmark_bc: Broadcast):
        arrays, self._numbers, self._item_ids, self._owners = benchmark_bc.value
        self._automaton = aho_corasick.Automaton(*arrays)

    def __call__(self, texts: list[bytes]) -> list:
        words = Words(texts, ASCII_PUNCTUATION_TRANSLATION)
        vocab_indices, vocabulary = words.numbered()
        token_ids = np.fromiter(
            map(self._numbers.get, vocabulary.to_pylist(), repeat(0)), np.int32
        )
        last_pos, states = self._automaton.scan(token_ids[vocab_indices])
        first_pos = last_pos + 1 - self._automaton.depth(states)
        doc_indices = np.searchsorted(words.first, last_pos, "right") - 1
        hits = np.flatnonzero(
            (self._owned(states)[1] > 0) & (first_pos >= words.first[doc_indices])
        )
        hits = hits[np.argsort(last_pos[hits])]

        items = [()] * len(texts)
        spans = [()] * len(texts)
        matched_docs, offsets = np.unique(doc_indices[hits], return_index=True)
        for doc_idx, doc_hits in zip(
            matched_docs.tolist(), np.split(hits, offsets[1:])
        ):
            item_indices = np.unique(
                self._owners[concat_ranges(*self._owned(np.unique(states[doc_hits])))]
                & 0xFFFFFFFF
            )
            items[doc_idx] = [
                self._item_ids[idx]
                for idx in item_indices[item_indices < len(self._item_ids)]
            ]
            spans[doc_idx] = _merge_match_spans(
                texts[doc_idx],
                words,
                doc_idx,
                first_pos[doc_hits],
                last_pos[doc_hits] + 1,
            )
        return [words.counts, items, spans]

    def _owned(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each state's items. The count is 0 unless the state completes an n-gram."""
        starts, ends = (
            np.searchsorted(self._owners, bound << 32) for bound in (states, states + 1)
        )
        return starts, ends - starts


def _merge_match_spans(
    text: bytes, words: Words, doc_idx: int, starts: np.ndarray, ends: np.ndarray
) -> list[tuple]:
    """Merge overlapping or adjacent matches into spans with original text offsets. Matches must be sorted by end."""
    min_starts = np.minimum.accumulate(starts[::-1])[::-1]
    has_gap = min_starts[1:] > ends[:-1]
    spans = []
    byte_offset = 0
    char_offset = 0
    word_offset = int(words.first[doc_idx])
    for first_word, end_word in zip(
        min_starts[np.r_[True, has_gap]].tolist(), ends[np.r_[has_gap, True]].tolist()
    ):
        start_byte, end_byte = words.byte_range(doc_idx, first_word, end_word - 1)
        start_char = char_offset + len(
            text[byte_offset:start_byte].decode(errors="replace")
        )
        byte_offset = end_byte
        char_offset = start_char + len(
            text[start_byte:end_byte].decode(errors="replace")
        )
        spans.append(
            (start_char, char_offset, first_word - word_offset, end_word - word_offset)
        )
    return spans
