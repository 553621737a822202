"""Training corpus pipeline: language filtering, near-deduplication, decontamination, PII masking, source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.llm import decontamination, language_id, mixing, simhash
from cataloom.llm.frames import unused_column_prefix
from cataloom.llm.pii.masking import masked
from cataloom.llm.queries import SOURCE_WEIGHTS
from cataloom.llm.tables import read_benchmark, read_documents
from cataloom.workspace import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and keep documents scoring at least ``MIN_LANGUAGE_SCORE``.

    Null texts and texts without letters are dropped. Null labels are allowed, and labels are never modified. If no
    document is labeled, no classifier can be trained, so every text containing a letter is kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = language_id.predict(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Texts with no words form a single cluster.

    Null texts and duplicate rows are therefore deduplicated too. All words of a document are held in memory at once.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null texts are kept, and duplicate rows are treated alike. All words of a document are held in memory at once.
    """
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars`` where the text changes. No rows are dropped.

    Null texts and duplicate rows are preserved. Each text is processed in full, regardless of length.
    """
    masked_col = unused_column_prefix(docs)
    n_chars = F.when(
        F.col(masked_col) != F.col("text"), F.length(masked_col)
    ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(masked_col, masked("text"))
        .withColumns({"text": F.col(masked_col), "n_chars": n_chars})
        .drop(masked_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights at the same total size, with up to three copies of each document.

    Copies are numbered in ``copy``, which replaces any existing column of that name. Null texts have zero size, a null
    source is treated as a separate source, and duplicate rows get the same number of copies. All words of a document
    are held in memory at once.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
