"""Test loading and validation of dataset lines. The corrupted lines are synthetic."""

import json
from collections import defaultdict
from random import Random

import pytest

from cataloom.operators import quality, records
from cataloom.record import CHECKED_COLUMNS, COLUMNS, UNKNOWN
from tests.support import plain_dataset
from tests.support.frames import assert_rows
from tests.support.inputs import ABSENT, make_lines_df, record

EDGE_CASE_VALUES = [
    *'0 -0 0.0 -0.0 0e5 9 9.0 9.00 90e-1 0.9E+1 8.5 8.50 -3 1e18 1e19 true false null "" " " "0" "9" "未知"'.split(),
    *r'[] [""] [null] ["a","b"] ["b","a"] ["a",1] [1,2.0] [1.0,2] [[]] {} {"a":1,"a":2} {"a":2} "8.5" "8.50"'.split(),
    *('" "', r'"a\/b"', '"a/b"', r'"\"1.0"', str(2**63 - 1), str(2**63), str(-(2**63))),
]


@pytest.fixture(scope="module")
def lines():
    """Return lines with every edge-case value in every field, in varied JSON formats, plus randomly corrupted lines."""
    rng = Random(1)
    base = [
        record(**{name: "?"}).replace('"?"', value)
        for name in (*COLUMNS, "extra")
        for value in EDGE_CASE_VALUES
    ]
    base += [record(**{name: ABSENT}) for name in COLUMNS] + [
        "{}",
        '{"title": "a"}',
        '{"名称": "a"}',
    ]
    base += [
        record(writers=["a", "b"], voice_actors=[]),
        record(writers=["a"], voice_actors=["b"]),
    ]
    docs = [doc for doc in map(plain_dataset.parse, base) if isinstance(doc, dict)]
    reformatted = [json.dumps(doc, sort_keys=True) for doc in docs] + [
        f"\t{line} " for line in base
    ]
    corrupted = [
        '{"a": NaN}',
        '{},"seal":1}',
        "{}}",
        "{} {}",
        "1 2",
        "1",
        '"x"',
        "[{}]",
        "null",
        "{'a': 1}",
        "{a: 1}",
    ]
    for line in rng.choices(base, k=3000):
        pos = rng.randrange(len(line) + 1)
        corrupted.append(
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ \t\n0-.e\x00'])
            + line[pos + rng.randrange(3) :]
        )
    return base + reformatted + corrupted


def test_line_parsing_matches_strict_json_parser(spark, lines):
    docs = dict(enumerate(map(plain_dataset.parse, lines)))
    loaded = [
        {"file_pos": pos} | plain_dataset.extract_fields(doc)
        for pos, doc in docs.items()
        if isinstance(doc, dict)
    ]
    assert_rows(
        records.read_jsonl(make_lines_df(spark, lines).select("file_pos", "line")),
        loaded,
    )

    rejected = [
        (pos, "malformed" if isinstance(doc, ValueError) else "not_object")
        for pos, doc in docs.items()
        if not isinstance(doc, dict) and lines[pos].strip()
    ]
    assert_rows(
        records.parse_lines(make_lines_df(spark, lines), [])
        .select("file_pos", "reason")
        .dropna(),
        rejected,
    )


def test_fingerprints_match_iff_objects_are_equal(spark, lines):
    actual = defaultdict(list)
    expected = defaultdict(list)
    fingerprinted_df = records.with_fingerprint(
        records.load_lines(make_lines_df(spark, lines))
    )
    for pos, fingerprint in sorted(
        fingerprinted_df.selectExpr("file_pos", "hex(fingerprint)").collect()
    ):
        actual[fingerprint].append(lines[pos])
        expected[json.dumps(plain_dataset.parse(lines[pos]), sort_keys=True)].append(
            lines[pos]
        )
    assert list(actual.values()) == list(expected.values())


def test_fingerprints_distinguish_lone_surrogates_and_large_integers(spark):
    equivalent_literals = [
        ['"?"', r'"\u003f"'],
        [r'"\ud83d"', r'"\uD83D"'],
        [r'"\ude00"'],
        [r'"\ud83d\ude00"', '"😀"'],
        [r'"\\ud83d"', r'"\u005cud83d"'],
        [r'"\uffff+\u083d"', '"\uffff+\u083d"'],
        *([str(10**40 + offset)] for offset in (1, 2)),
        [f"[1.5, {-(10**40)}, true]", f"[15e-1,{-(10**40)},true]"],
        ["1e40", f"{10**40}.0"],
    ]
    groups = [
        [f'{{"名称":{value}}}' for value in values] for values in equivalent_literals
    ]
    lines_df = make_lines_df(spark, sum(groups, []))
    result_df = (
        records.with_fingerprint(records.parse_lines(lines_df))
        .groupBy("fingerprint")
        .agg({"line": "collect_list"})
    )
    assert sorted(sorted(row[1]) for row in result_df.collect()) == sorted(
        map(sorted, groups)
    )


def test_missing_value_rules_depend_on_field_type(spark):
    cases = [
        *((value, "strings numbers lists") for value in (ABSENT, 0, 0.0, False)),
        *((value, "strings lists") for value in (None, "", [], {})),
        (UNKNOWN, "strings"),
        *(
            (value, "")
            for value in (
                " ",
                "0",
                "[]",
                "null",
                True,
                0.5,
                [UNKNOWN],
                [""],
                [None],
                {"a": 0},
            )
        ),
    ]
    kinds = {
        "strings": quality.CHECKED_STRINGS,
        "numbers": quality.CHECKED_NUMBERS,
        "lists": quality.CHECKED_LISTS,
    }
    lines_df = make_lines_df(
        spark, [record(**dict.fromkeys(CHECKED_COLUMNS, value)) for value, _ in cases]
    )
    expected = [
        {"file_pos": pos}
        | {
            f"missing_{name}": kind in missing
            for kind, names in kinds.items()
            for name in names
        }
        for pos, (_, missing) in enumerate(cases)
    ]
    assert_rows(
        quality.check_lines(lines_df).select("file_pos", *quality.MISSING_FLAGS),
        expected,
    )


def test_duplicates_increase_total_and_duplicate_counts(spark):
    lines = [record(1), record(2, score=9), record(2, score=9.0)] + [record(1)] * 500
    counts_df = quality.quality_counts(quality.check_lines(make_lines_df(spark, lines)))
    assert_rows(counts_df.select("total_count", "duplicates"), [(503, 500)])
