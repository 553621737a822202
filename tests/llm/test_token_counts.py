import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from cataloom.llm.queries import TOKENIZER, document_tokens
from cataloom.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, numbered, generate_text
from tests.support.frames import assert_rows

TEXT_FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\r\n",
    "a",
    "aaaa",
    "ab",
    "'ll",
    "12",
    "=",
    "é",
    "e\u0301",
    "中文",
    "𠀀",
]
TEXT_FRAGMENTS += ["▁", "<s>", "<|endoftext|>"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_token_counts_match_reference(frame, name):
    rng = random.Random(0)
    reference_count = make_reference_token_counter(name)
    random_texts = [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, rng.randint(2, 9)), k=700))
        for _ in range(150)
    ]
    # Long runs of one character misalign token boundaries between chunks, forcing wider overlaps.
    repeated_char_texts = [
        generate_text(1, 30) + char * 701 + generate_text(2, 900) for char in " a="
    ]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS[:-1],
            *random_texts,
            *repeated_char_texts,
            generate_text(3, 4000, "fr"),
        ]
    )
    docs_df = frame([(*row, "x") for row in rows], f"{TEXTS_SCHEMA}, n_tokens string")
    actual = count_tokens(
        docs_df, tokenizer_file(name), chunk_chars=151, overlap_chars=90
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    assert sorted((row[:3] for row in actual), key=str) == sorted(expected, key=str)
    assert max(row.n_chunks for row in actual) > 50


def test_report_flags_long_documents(spark, sample_tables):
    reference_count = make_reference_token_counter(TOKENIZER)
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            n_tokens := reference_count(doc.text),
            n_tokens > 4096,
        )
        for doc in docs
    ]
    assert_rows(document_tokens(spark, sample_tables).drop("n_chunks"), expected)


def test_handles_empty_input(frame):
    assert_rows(count_tokens(frame([], TEXTS_SCHEMA), tokenizer_file(TOKENIZER)), [])


def test_rejects_unigram_model(frame, tmp_path):
    # Appending these four protobuf bytes overrides the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        Path(tokenizer_file(TOKENIZER)).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE"):
        count_tokens(frame([], TEXTS_SCHEMA), str(tmp_path / "unigram.model"))
