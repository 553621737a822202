import random

import numpy as np
import pytest

from cataloom.llm import aho_corasick
from cataloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, numbered, find_word_matches
from tests.support.frames import assert_rows, get_executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(text, items, window):
    matches = find_word_matches(text)
    words = [match[0] for match in matches]
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            hit_indices.update(range(start, start + n))
            matched_ids.add(item_id)
    starts = sorted(i for i in hit_indices if i - 1 not in hit_indices)
    ends = sorted(i + 1 for i in hit_indices if i + 1 not in hit_indices)
    spans = [
        (matches[first].start(), matches[end - 1].end(), first, end)
        for first, end in zip(starts, ends)
    ]
    return (
        len(words),
        sorted(map(str, matched_ids - {None})),
        spans,
        len(hit_indices),
        bool(hit_indices),
    )


@pytest.mark.parametrize("window", [4, 1, 7])
def test_hits_and_offsets_match_brute_force(frame, window):
    rng = random.Random(0)

    def generate_random_text(n_words):
        words = rng.choices(["a", "A", "ab", "É", "é", "😀7"], k=n_words)
        return "".join(word + rng.choice([" ", ",\n", "_"]) for word in words)

    items = [(i, generate_random_text(rng.randint(2, 9))) for i in range(5, 20)]
    items += [items[0], (None, "one"), (30, None), (31, "..."), (32, "one two")]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(generate_random_text(rng.randint(1, 40)) for _ in range(120)),
        ]
    )
    result_df = find_contamination(
        frame(rows, TEXTS_SCHEMA), frame(items, ITEMS_SCHEMA), window
    )
    assert_rows(
        result_df,
        [(*row, *reference_contamination(row[1], items, window)) for row in rows],
    )


def test_matches_questions_and_answers_separately_without_shuffle(frame):
    benchmark = frame(
        [(1, "Who wrote it?", "Ann Lee")], "item_id int, question string, answer string"
    )
    clean_rows = [
        ("wrote it ann", "x", "y"),
        ("joann lee", "x", "y"),
        (None, None, None),
    ]
    docs = frame(
        [*clean_rows, ("by ANN-LEE", "", ""), ("who wrote it", "", "")],
        "text string, spans string, row string",
    )
    result_df = drop_contaminated(docs, benchmark, item_columns=["question", "answer"])
    assert_rows(result_df, clean_rows)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_all_pattern_occurrences(seed):
    rng = np.random.default_rng(seed)
    words = rng.integers(1, 2 + seed % 4, 60)
    text = rng.integers(seed % 2, 2 + seed % 4, 64 * (seed % 7))
    lengths = np.minimum(
        rng.integers(0, 12, 60) * (rng.random(60) < 0.6), np.arange(60, 0, -1)
    )
    automaton, end_states = aho_corasick.build_automaton(words, lengths)
    patterns = {
        tuple(words[i : i + n]): end_states[i] for i, n in enumerate(lengths) if n
    }
    ngrams = (
        (end - 1, tuple(text[start:end]))
        for end in range(len(text) + 1)
        for start in range(end)[-12:]
    )
    expected = sorted(
        (last_index, patterns[ngram])
        for last_index, ngram in ngrams
        if ngram in patterns
    )
    assert (
        sorted(match for match in zip(*automaton.scan(text)) if match[1] in end_states)
        == expected
    )


def test_large_benchmark_uses_single_scan_and_raises_over_size_limit(frame):
    rng = random.Random(0)
    items = [
        (i, " ".join(f"w{rng.randrange(50_000)}" for _ in range(60)))
        for i in range(6000)
    ]
    docs = frame(
        [(i, items[i * 1999][1][:200].upper()) for i in range(4)], TEXTS_SCHEMA
    )
    benchmark = frame(items, ITEMS_SCHEMA)
    result_df = find_contamination(docs, benchmark).select("doc_id", "items")
    assert_rows(result_df, [(i, [str(i * 1999)]) for i in range(4)])
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("Scan") == 1
    )
    with pytest.raises(ValueError, match="max_automaton_bytes"):
        find_contamination(docs, benchmark, max_automaton_bytes=20 << 20)


def test_empty_tables(frame):
    assert_rows(
        find_contamination(frame([(1, "a b")], TEXTS_SCHEMA), frame([], ITEMS_SCHEMA)),
        [(1, "a b", 2, [], [], 0, False)],
    )
    assert_rows(
        find_contamination(frame([], TEXTS_SCHEMA), frame([(1, "a")], ITEMS_SCHEMA)), []
    )
