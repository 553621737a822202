"""Tests for token files. The corrupted shards are synthetic test data."""

import io
import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from cataloom.llm.queries import token_file_round_trip
from cataloom.llm.token_files.corpus import read_tokens, write_tokens
from cataloom.llm.token_files.encoder import Encoder
from cataloom.llm.token_files.ranges import read_ranges
from cataloom.llm.token_files.shard import ShardLayout, ShardReader, ShardWriter
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, numbered, generate_text
from tests.support.frames import assert_rows


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_stream(
    rows, tokenizer_path: str, end_ids: list[int]
) -> list[tuple]:
    tokenizer, rows = Tokenizer.from_file(tokenizer_path), sorted(
        rows, key=lambda row: (row[0] is not None, row[0])
    )
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + end_ids
        for _, text in rows
    ]
    return [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, accumulate(map(len, ids), initial=0), ids)
    ]


def make_edge_case_texts(count: int) -> list[str]:
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    parts = [
        *spaces,
        *[" "] * 20,
        *"aé'sß.7😀\x00à…\x7f",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
        "\r\n",
    ]
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def serialize_shard(ids: np.ndarray, layout: ShardLayout) -> bytes:
    stream = io.BytesIO()
    writer = ShardWriter(stream, layout)
    for doc_id, tokens in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), np.array([len(tokens)]), tokens)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    ("name", "change", "cuts_texts"),
    [
        ("byte_bpe_50k.json", lambda definition: None, True),
        (
            "byte_bpe_50k.json",
            lambda definition: definition["pre_tokenizer"].update(
                add_prefix_space=True
            ),
            False,
        ),
        (
            "byte_bpe_50k.json",
            lambda definition: definition["added_tokens"][0].update(rstrip=True),
            False,
        ),
        ("word_bpe_49k.json", lambda definition: None, False),
    ],
)
def test_cached_encoding_matches_full_text_tokenization(name, change, cuts_texts):
    definition = json.loads(Path(tokenizer_file(name)).read_bytes())
    change(definition)
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoder = Encoder(json.dumps(definition).encode(), 5000)
    assert encoder.cuts_texts == cuts_texts
    texts = make_edge_case_texts(9000)
    for batch in (
        [],
        [""],
        *(texts[start::5] for start in range(5)),
        texts[:50],
        texts[:50],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        ids, counts = encoder.encode([text.encode() for text in batch])
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [
            token for tokens in expected for token in tokens
        ]


@pytest.mark.parametrize(
    "layout",
    [
        ShardLayout(64, 16, 8),
        ShardLayout(50, 17, 8),
        ShardLayout(13, 17, 1),
        ShardLayout(500, 32, 1),
    ],
)
@pytest.mark.parametrize("n_ids", [0, 1, 500])
def test_shard_round_trips_arbitrary_ranges(layout, n_ids):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << layout.id_bits, n_ids, np.uint32)
    shard = ShardReader(io.BytesIO(serialize_shard(ids, layout)))
    assert (
        shard.layout == layout
        and sum(shard.documents()["n_tokens"].to_pylist()) == n_ids
    )
    for start, end in [
        (0, n_ids),
        (n_ids, n_ids),
        *np.sort(rng.integers(0, n_ids + 1, (40, 2))).tolist(),
    ]:
        assert shard.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        shard.read(0, n_ids + 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_encoding_is_smaller_than_raw_uint16(sample_tables, plane_bits):
    texts = pq.read_table(f"{sample_tables}/documents.parquet")["text"].to_pylist()
    ids, _ = Encoder(Path(tokenizer_file()).read_bytes()).encode(
        [text.encode() for text in texts]
    )
    assert len(
        serialize_shard(ids, ShardLayout(1 << 16, 16, plane_bits))
    ) < 0.85 * 2 * len(ids)


def test_corruption_is_detected_and_other_chunks_stay_readable():
    ids = np.random.default_rng(0).integers(0, 1 << 16, 1000, np.uint32)
    content = bytearray(serialize_shard(ids, ShardLayout(100, 16, 8)))
    content[40] ^= 1
    assert (
        ShardReader(io.BytesIO(content)).read(100, 1000).tolist() == ids[100:].tolist()
    )
    with pytest.raises(zstandard.ZstdError):
        ShardReader(io.BytesIO(content)).read(99, 101)
    for truncated in (content[:-1], content[:5]):
        with pytest.raises(ValueError, match="cut off"):
            ShardReader(io.BytesIO(truncated))


@pytest.mark.parametrize(
    ("name", "end_id", "plane_bits"),
    [("byte_bpe_50k.json", 70_000, 8), ("word_bpe_49k.json", None, 1)],
)
def test_corpus_round_trips_in_doc_id_order(
    spark, frame, tmp_path, name, end_id, plane_bits
):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *make_edge_case_texts(60),
            *(generate_text(seed, 80, "fr") for seed in range(40)),
        ]
    )
    random.Random(0).shuffle(rows)
    docs_df = frame(rows, TEXTS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS start", "0 AS ids"
    )
    folder = f"{tmp_path}/a b"
    options = {"plane_bits": plane_bits, "chunk_ids": 300, "shard_text_bytes": 4000}
    index_df = write_tokens(docs_df, folder, tokenizer_file(name), end_id, **options)
    expected = reference_token_stream(
        rows, tokenizer_file(name), [] if end_id is None else [end_id]
    )
    assert_rows(read_tokens(spark, folder), expected)

    files = sorted(Path(folder).glob("*.tokens"))
    assert len(files) > 8 and [
        row.file for row in index_df.orderBy("shard").collect()
    ] == [file.name for file in files]
    shards = [ShardReader(io.BytesIO(file.read_bytes())) for file in files]
    assert [token for shard in shards for token in shard.read(0, shard.n_ids)] == [
        token for row in expected for token in row[3]
    ]


def test_handles_multi_megabyte_text_and_invalid_utf8(spark, frame, tmp_path):
    rows = [("b", f"{generate_text(1, 3000)}\n" * 150), ("c", "after")]
    docs_df = frame(rows, "name string, body string").union(
        spark.sql("SELECT 'a', string(X'61FF')")
    )
    write_tokens(
        docs_df,
        f"{tmp_path}/out",
        tokenizer_file(),
        2,
        id_column="name",
        text_column="body",
    )
    assert_rows(
        read_tokens(spark, f"{tmp_path}/out"),
        reference_token_stream([*rows, ("a", "a\ufffd")], tokenizer_file(), [2]),
    )


def test_distinguishes_empty_corpus_from_incomplete_write(spark, frame, tmp_path):
    write_tokens(frame([], TEXTS_SCHEMA), f"{tmp_path}/out", tokenizer_file())
    assert_rows(read_tokens(spark, f"{tmp_path}/out"), [])
    with pytest.raises(FileExistsError):
        write_tokens(frame([], TEXTS_SCHEMA), f"{tmp_path}/out", tokenizer_file())
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))


def test_round_trip_query_matches_reference_tokenizer(spark, sample_tables):
    docs = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    stream = reference_token_stream(zip(*docs.values()), tokenizer_file(), [2])
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in stream]
    assert_rows(token_file_round_trip(spark, sample_tables), expected)


RANGES_SCHEMA = "start bigint, n_tokens bigint"


@pytest.fixture
def written(frame, tmp_path):
    """Write shards with skewed sizes and return the folder, the ordered shard files and all token IDs."""
    rows = [
        (n, " ".join(map(str, range(n, n + (2000 if n == 7 else n % 9)))))
        for n in range(200)
    ]
    folder = f"{tmp_path}/ids"
    options = {"chunk_ids": 50, "shard_text_bytes": 1000}
    index_df = write_tokens(
        frame(rows, "doc_id bigint, text string"),
        folder,
        tokenizer_file(),
        2,
        **options,
    )
    files = [Path(folder, entry.file) for entry in index_df.orderBy("shard").collect()]
    return (
        folder,
        files,
        [
            token
            for *_, ids in reference_token_stream(rows, tokenizer_file(), [2])
            for token in ids
        ],
    )


def test_read_ranges_matches_token_stream_slices(frame, written):
    folder, _, ids = written
    rng, n = random.Random(5), len(ids)
    ranges = [(rng.randrange(n), rng.choice([1, 2, 50, 51, 700])) for _ in range(500)]
    ranges += [
        (0, n),
        (-5, 9),
        (-9, 5),
        (n - 3, 9),
        (n, 1),
        (7, 0),
        (7, -2),
        (9, 2**63 - 1),
        *[(3, 4)] * 200,
    ]
    expected = [
        (start, size, ids[max(start, 0) : max(start + size, 0)], "x")
        for start, size in ranges
    ]
    ranges_df = frame([*ranges, (None, 1), (1, None)], RANGES_SCHEMA).selectExpr(
        "*", "0 AS ids", "'x' AS first"
    )
    assert_rows(
        read_ranges(ranges_df, folder),
        [*expected, (None, 1, None, "x"), (1, None, None, "x")],
    )
    assert_rows(read_ranges(frame([], RANGES_SCHEMA), folder), [])


def test_read_ranges_prunes_shards_and_detects_index_mismatch(spark, frame, written):
    folder, files, ids = written
    largest = max(files, key=lambda file: file.stat().st_size)
    files[-1].write_bytes(largest.read_bytes())
    assert_rows(
        read_ranges(frame([(1, 9)], RANGES_SCHEMA), folder), [(1, 9, ids[1:10])]
    )
    for corrupt_df in (
        read_ranges(frame([(len(ids) - 1, 1)], RANGES_SCHEMA), folder),
        read_tokens(spark, folder),
    ):
        with pytest.raises(PySparkException, match="the index says"):
            corrupt_df.collect()


def test_ranges_of_an_empty_stream_are_empty(frame, tmp_path):
    write_tokens(
        frame([], "doc_id bigint, text string"), f"{tmp_path}/ids", tokenizer_file()
    )
    assert_rows(
        read_ranges(frame([(0, 5)], RANGES_SCHEMA), f"{tmp_path}/ids"), [(0, 5, [])]
    )
