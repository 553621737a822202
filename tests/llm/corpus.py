"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "the and ing er on th ly ed wh sh".split(),
    "de": "der sch ein ung keit ü ß ach ge zu".split(),
    "fr": "le eau é ment oi ç que aux è ier".split(),
    "el": "κα το πη λο σμ ος νε ύ ρα δι".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÉCOLE İ ß\u00a0𠀀 😀\x00 \u2028x",
    "12 34 !!",
]
EDGE_CASE_TEXTS += ["a " * 5000, "b" * 9000]
_ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )
    )


def numbered(texts) -> list[tuple]:
    """Return ``(id, text)`` rows, plus one row with a null ID and one duplicate row."""
    rows = list(enumerate(texts))
    return [*rows, (None, texts[-1]), rows[-2]]


def write_edge_case_tables(folder) -> str:
    """Write tables covering nulls, duplicate rows, near-duplicates, benchmark contamination and PII."""
    texts = [generate_text(seed, 60, lang) for seed in range(12) for lang in SYLLABLES]
    docs = [
        (i, text, list(SYLLABLES)[i % 4], f"s{i % 3}") for i, text in enumerate(texts)
    ]
    docs += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        docs[0],
        (200, texts[1].replace(" ", "  "), "de", "s0"),
        (201, f"{generate_text(90, 40)} {generate_text(99, 12).upper()}!", "en", "s1"),
        (202, f"{generate_text(91, 40)} ann@mail.example.com", "en", "s2"),
        (None, generate_text(92, 40), "en", "s0"),
    ]
    urls = [
        "https://WWW.Example.com/en/1?x",
        "http://a.example.com/en/",
        "ftp://x.net/es/#",
    ]
    urls += ["net/fr/", None, "a://com"]
    pages = [(i, url, [None, "", "<p>é</p>"][i % 3]) for i, url in enumerate(urls)]
    int_type, str_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": int_type,
                "text": str_type,
                "lang": str_type,
                "source": str_type,
                "n_chars": int_type,
            },
            [(*row, None if row[1] is None else len(row[1])) for row in docs],
        ),
        "pages": (
            {"page_id": int_type, "url": str_type, "html": str_type},
            [*pages, pages[0], (None, urls[1], "alone")],
        ),
        "benchmark": (
            {"item_id": int_type, "text": str_type},
            [(7, generate_text(99, 12)), (10, "two words"), (11, None), (12, "?")],
        ),
    }
    for name, (types, rows) in tables.items():
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=pa.schema(types)),
            folder / f"{name}.parquet",
        )
    return str(folder)
