"""Queries that compute estimates using sketches over all records and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.learning import anomalies, media_type, score
from cataloom.operators import sketches
from cataloom.plans.dataset import dataset_lines
from cataloom.plans.titles import get_current_titles
from cataloom.sources.tables import save_json, save_table
from cataloom.workspace import resolve_output_folder


def approx_dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct record, title and actor counts per month and for the whole dataset."""
    return sketches.approx_dataset_profile(dataset_lines(spark, tables))


def approx_rating_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of scores, votes and episode counts per media type."""
    return sketches.approx_rating_quantiles(dataset_lines(spark, tables))


def approx_frequent_actors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent voice actors with approximate counts."""
    return sketches.approx_frequent_actors(dataset_lines(spark, tables))


def impute_media_type(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute missing media types, and save the ``predictions`` and holdout ``evaluation``."""
    output = resolve_output_folder(spark, output, "media_types")
    titles = get_current_titles(spark, tables, *media_type.INPUT_COLUMNS)
    predictions = save_table(
        media_type.impute_media_type(titles), f"{output}/predictions"
    )
    save_json(media_type.accuracy(predictions), f"{output}/evaluation")
    return predictions.drop("baseline_type")


def predict_score(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict missing scores, and save the ``predictions`` and holdout ``evaluation``."""
    output = resolve_output_folder(spark, output, "scores")
    titles = get_current_titles(spark, tables, *score.INPUT_COLUMNS)
    predictions = save_table(score.predict_score(titles), f"{output}/predictions")
    save_json(score.error(predictions), f"{output}/evaluation")
    return predictions.drop("baseline_score")


def suspicious_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find records with likely parsing errors, such as misaligned info line fields, ranked for review."""
    return anomalies.find_anomalous_records(dataset_lines(spark, tables))
