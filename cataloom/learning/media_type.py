"""Naive Bayes classifier that predicts a title's media type from its other fields.

A few categorical features, such as a single episode or a title ending in "OVA", are strong predictors. Naive
Bayes learns them in a single pass. The model's counts stay in a DataFrame that is joined to the titles, so it
scales to any number of classes and feature values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.functions.text import regex_extract, is_known, regex_replace
from cataloom.learning.holdout import TRAIN_FILTER, with_split
from cataloom.operators.skew import skew_join
from cataloom.workspace import materialize

INPUT_COLUMNS = (
    "title",
    "episodes",
    "air_date",
    "score",
    "votes",
    "media_type",
    "voice_actors",
)

_SMOOTHING = "0.1D"

_FEATURES = {
    "episodes": "episodes",
    "title_end": regex_replace(
        regex_extract("title", r" ([^ (]++)(?:\([^ ]*+)?\z"), "[0-9]+", "9"
    ),
    "decade": regex_extract("air_date", r"\A([0-9]{3})[0-9]"),
    "score": "rint(score * 2)",
    "votes": "floor(log2(votes))",
    "cast": "floor(log2(array_size(voice_actors)))",
}


def impute_media_type(titles: DataFrame, min_titles_per_trait: int = 1) -> DataFrame:
    """Return a ``predicted_type`` and its ``confidence`` for each test or unlabelled title.

    ``baseline_type`` is the majority class of the training set. It is also the fallback for titles with no known
    feature values. Feature values found in fewer than ``min_titles_per_trait`` training titles are ignored.
    """
    feature_exprs = comma_join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in _FEATURES.items()
    )
    examples = titles.selectExpr(
        "detail_url",
        f"if({is_known('media_type')}, media_type, NULL) AS actual_type",
        f"array({feature_exprs}) AS traits",
    )
    examples = materialize(with_split(examples, "actual_type"), "title-traits")
    training = examples.filter(TRAIN_FILTER)
    to_predict = examples.filter(f"NOT {TRAIN_FILTER}")
    class_counts = training.groupBy(*aliased_columns(label="actual_type")).agg(
        *aliased_columns(n_label="count(*)")
    )
    baseline, n_baseline = class_counts.orderBy(F.desc("n_label"), "label").first() or (
        None,
        None,
    )
    predictions = _classify(
        to_predict.select("traits").distinct(),
        training,
        class_counts,
        min_titles_per_trait,
    )
    to_predict = skew_join(to_predict, predictions, "traits").withColumns(
        {
            "predicted_type": F.coalesce("predicted_type", F.lit(baseline)),
            "confidence": F.coalesce(
                "confidence", F.lit(n_baseline and n_baseline / training.count())
            ),
            "baseline_type": F.lit(baseline).cast("string"),
        }
    )
    return to_predict.select(
        "detail_url",
        "split",
        "actual_type",
        "predicted_type",
        "confidence",
        "baseline_type",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline accuracy on the test set."""
    return predictions.filter("split = 'test'").agg(
        *aliased_columns(
            n_test="count(*)",
            accuracy="avg(int(predicted_type = actual_type))",
            baseline_accuracy="avg(int(baseline_type = actual_type))",
        )
    )


def _classify(
    features: DataFrame, training: DataFrame, class_counts: DataFrame, min_titles: int
) -> DataFrame:
    """Predict the most likely class for each ``traits`` array, among classes seen with any of its feature values."""
    exploded = training.selectExpr("actual_type AS label", "explode(traits) AS trait")
    vocabulary = (
        exploded.groupBy("trait").count().filter(f"count >= {min_titles}").drop("count")
    )
    counts = skew_join(
        exploded.groupBy("label", "trait").agg(*aliased_columns(n="count(*)")),
        vocabulary,
        "trait",
        "inner",
    )
    matches = skew_join(
        features.selectExpr("traits", "posexplode(traits) AS (field, trait)"),
        counts,
        "trait",
        "inner",
    )
    # Join only observed (class, feature value) pairs. Each adds its log-likelihood gain over a value unseen in that class.
    gains = matches.groupBy("traits", "label").agg(
        *aliased_columns(
            gain=f"sum(log1p(n / {_SMOOTHING}))", fields="bit_or(shiftleft(1, field))"
        )
    )
    unseen_prob = f"{_SMOOTHING} / (n_label * {len(_FEATURES)} + {_SMOOTHING} * {vocabulary.count()})"
    n_known = "bit_count(bit_or(fields) OVER (PARTITION BY traits))"
    scores = with_columns(
        skew_join(gains, class_counts, "label"),
        odds=f"n_label * exp(gain + {n_known} * ln({unseen_prob}))",
    )
    return scores.groupBy("traits").agg(
        *aliased_columns(
            predicted_type="min_by(label, struct(-float(ln(odds)), label))",
            confidence="max(odds) / sum(odds)",
        )
    )
