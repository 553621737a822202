"""Regression model that predicts a title's score from its staff, cast, media type, age and popularity.

Names have too high a cardinality for one-hot encoding. Instead, each name is target-encoded from the scores
of its other titles using an aggregation and a join, and a small linear model is fitted on those encodings.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.functions.text import regex_extract, fill_unknown
from cataloom.learning.holdout import TRAIN_FILTER, with_split
from cataloom.operators.rankings import NAMES_BY_ROLE
from cataloom.operators.skew import skew_join
from cataloom.workspace import materialize

INPUT_COLUMNS = (
    "episodes",
    "air_date",
    "director",
    "writers",
    "score",
    "votes",
    "media_type",
    "voice_actors",
)

# Features to target-encode, each mapped to a SQL expression for a title's array of values.
_CATEGORICAL_FEATURES = {
    **{
        role: f"transform({names}, name -> replace(name, ' ', ''))"
        for role, names in NAMES_BY_ROLE.items()
    },
    "format": f"array({fill_unknown('media_type')})",
    "length": f"array({fill_unknown('string(episodes)')})",
    "year": "array(" + fill_unknown(regex_extract("air_date", r"\A([0-9]{4})")) + ")",
}

# Smoothing pseudo-count: each target encoding includes this many extra titles with the mean score.
_PRIOR_TITLES = 2

_FEATURES = {
    "votes_known": "int(popularity IS NOT NULL)",
    "log_votes": "coalesce(popularity, 0)",
    **{
        f"{kind}_record": f"coalesce(avg(track_record) FILTER (WHERE kind = '{kind}'), 0)"
        for kind in _CATEGORICAL_FEATURES
    },
}


def predict_score(titles: DataFrame) -> DataFrame:
    """Return a ``predicted_score`` for each test or unrated title.

    ``baseline_score`` is the mean score of the training titles.
    """
    pairs = comma_join(
        f"'{kind}', array_distinct({expr})"
        for kind, expr in _CATEGORICAL_FEATURES.items()
    )
    examples = titles.select(
        "detail_url",
        *aliased_columns(
            actual_score="if(score > 0, score, NULL)",
            popularity="ln(votes)",
            traits=f"map({pairs})",
        ),
    )
    label_expr = f"if({TRAIN_FILTER}, {_clip_score('actual_score')}, NULL)"
    examples = materialize(
        with_columns(with_split(examples, "actual_score"), label=label_expr),
        "title-traits",
    )
    mean_score = examples.selectExpr("avg(label)").first()[0]
    if mean_score is None:
        predictions = with_columns(
            examples, predicted_score="double(NULL)", baseline_score="double(NULL)"
        )
    else:
        raw_predictions = _fit_and_predict(
            materialize(_build_features(examples, mean_score), "score-examples"),
            mean_score,
        )
        predictions = with_columns(
            raw_predictions,
            predicted_score=_clip_score("prediction"),
            baseline_score=f"{mean_score}D",
        )
    return predictions.select(
        "detail_url", "split", "actual_score", "predicted_score", "baseline_score"
    )


def error(predictions: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline root mean squared error (RMSE) on the test set."""
    return predictions.filter("split = 'test'").agg(
        *aliased_columns(
            n_test="count(*)",
            rmse="sqrt(avg(pow(predicted_score - actual_score, 2)))",
            baseline_rmse="sqrt(avg(pow(baseline_score - actual_score, 2)))",
        )
    )


def _build_features(examples: DataFrame, mean_score: float) -> DataFrame:
    """Build each title's features, using leave-one-out target encoding to exclude a training title's own score."""
    title_cols = ["detail_url", "split", "actual_score", "label", "popularity"]
    exploded = examples.selectExpr(
        *title_cols,
        f"label - {mean_score}D AS excess",
        "explode(traits) AS (kind, of_kind)",
    )
    exploded = exploded.selectExpr(
        *title_cols, "excess", "kind", "explode(of_kind) AS value"
    )
    totals = (
        exploded.filter(TRAIN_FILTER)
        .groupBy("kind", "value")
        .agg(*aliased_columns(total="sum(excess)", n_titles="count(*)"))
    )
    n_others = "(n_titles - int(excess IS NOT NULL))"
    encoding_expr = f"if({n_others} > 0, (total - coalesce(excess, 0)) / ({n_others} + {_PRIOR_TITLES}), NULL)"
    encoded = with_columns(
        skew_join(exploded, totals, ["kind", "value"]), track_record=encoding_expr
    )
    return encoded.groupBy(*title_cols).agg(*aliased_columns(**_FEATURES))


def _fit_and_predict(examples: DataFrame, mean_score: float) -> DataFrame:
    """Fit on the training split and return the other rows with a ``prediction``. Constant features are excluded."""
    training = examples.filter(TRAIN_FILTER)
    to_predict = examples.filter(f"NOT {TRAIN_FILTER}")
    stddevs = training.selectExpr(
        *(f"stddev_pop({name})" for name in _FEATURES)
    ).first()
    feature_cols = [name for name, stddev in zip(_FEATURES, stddevs) if stddev > 1e-6]
    if not feature_cols:
        return with_columns(to_predict, prediction=f"{mean_score}D")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    # Standardisation would amplify the target leakage that leave-one-out encoding introduces for large categories.
    regression = LinearRegression(
        solver="normal", regParam=0.001, standardization=False
    )
    return regression.fit(assembler.transform(training)).transform(
        assembler.transform(to_predict)
    )


def _clip_score(score_expr: str) -> str:
    return f"least(greatest({score_expr}, 1D), 10D)"
