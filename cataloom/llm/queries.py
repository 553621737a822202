"""Report queries that run each operator on a full table with its standard settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns
from cataloom.llm import (
    decontamination,
    divergence,
    language_id,
    mixing,
    ngram_lm,
    paragraph_sketch,
    simhash,
    token_counts,
    url_filter,
    warc,
)
from cataloom.llm.hard_negatives import mine_negatives
from cataloom.llm.pii.masking import detect_pii
from cataloom.llm.pii.patterns import KINDS
from cataloom.llm.tables import read_benchmark, read_documents, read_pages
from cataloom.llm.token_files.corpus import read_tokens, write_tokens
from cataloom.workspace import materialize, scratch_path

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
ANCHOR_SPACING = 100


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = url_filter.classify_urls(read_pages(spark, tables), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the strict matches, plus all spans as a string."""

    def serialize_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    matches = detect_pii(read_documents(spark, tables))
    matches = matches.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.is_strict) AS strict"
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(strict, span -> span.kind = '{kind}')))"
        for kind in KINDS
    }
    digest = f"sha2({serialize_spans_sql('strict')}, 256)"
    return matches.select(
        "doc_id",
        *aliased_columns(
            **counts, base_sha256=digest, spans=serialize_spans_sql("spans")
        ),
    )


def backoff_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return ngram_lm.score_documents(read_documents(spark, tables))


def with_version_similarity(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited_text`` and ``next_text``, and add the similarity of ``text`` to the other two."""
    for prefix in ("", "edited_", "next_"):
        versions = paragraph_sketch.fingerprint(
            versions, f"{prefix}text", prefix=prefix
        )
    for other in ("edited", "next"):
        versions = paragraph_sketch.compare_versions(
            versions, "", f"{other}_"
        ).withColumn(f"near_{other}", F.col("likeness"))
    return versions


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_documents(spark, tables))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def warc_round_trip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize the records.

    ``output`` must be a new folder and defaults to a scratch path.
    """
    pages = read_pages(spark, tables)
    folder = output or scratch_path(spark, "archives")
    warc.write_archives(pages, folder)
    captures = warc.resolve_payloads(warc.read_archives(spark, folder))
    id_type = pages.schema["page_id"].dataType
    return captures.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_documents(spark, tables).select(
        "doc_id", "source", "text", mixing.draw().alias("draw")
    )
    sizes = materialize(mixing.with_size(docs).drop("text"), "sizes")
    sampled = mixing.apply_plan(
        sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS), F.col("draw")
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_tokens(
    spark: SparkSession, tables: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = token_counts.count_tokens(read_documents(spark, tables), tokenizer_file)
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and add a digest of the matched items."""
    contamination = decontamination.find_contamination(
        read_documents(spark, tables), read_benchmark(spark, tables)
    )
    item_columns = aliased_columns(
        n_items="bigint(size(items))", items_sha256="sha2(array_join(items, ','), 256)"
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. The 25% split marked ``held_out`` is excluded from training."""
    held_out = "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    docs = read_documents(spark, tables).selectExpr("doc_id", "text", "lang", held_out)
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.predict(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Compare term distributions between sources in the same language, and list each one's overrepresented terms."""
    return divergence.audit_sources(read_documents(spark, tables))


def token_file_round_trip(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document.

    ``output`` must be a new folder and defaults to a scratch path.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER
    )
    folder = output or scratch_path(spark, "tokens")
    write_tokens(read_documents(spark, tables), folder, tokenizer_file, END_OF_DOCUMENT)
    documents = read_tokens(spark, folder, as_bytes=True)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine (anchor, positive, negative) triples, using ids divisible by ``ANCHOR_SPACING`` as anchors.

    The positives are the anchor's five nearest neighbors with the same label, each paired with five hard negatives.
    """
    return mine_negatives(embeddings, is_anchor=F.col("vec_id") % ANCHOR_SPACING == 0)
