"""Test approximate aggregations against exact results and ML models against a holdout set."""

import json
import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, mode

import pytest

from cataloom.learning import anomalies, media_type, score
from cataloom.operators import sketches
from cataloom.operators.titles import build_current_catalog
from cataloom.plans import estimates
from cataloom.record import UNKNOWN
from tests.support.frames import assert_rows, read_output_json
from tests.support.inputs import SITE, make_lines_df, record
from tests.support.plain_dataset import filter_known_names, records, titles


def is_held_out(url: str) -> bool:
    return zlib.crc32(url.encode()) % 5 == 0


def rows_to_predict(labels: dict) -> list[tuple]:
    test_rows = [
        (url, "test", label)
        for url, label in labels.items()
        if label and is_held_out(url)
    ]
    return sorted(
        test_rows + [(url, "fill", None) for url, label in labels.items() if not label]
    )


def test_distinct_counts_are_within_five_percent(spark, tables):
    rows_by_period = defaultdict(list, all=records(tables))
    for row in records(tables):
        rows_by_period[f"{row['appended_at']:%Y-%m}"].append(row)
    actual = estimates.approx_dataset_profile(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (period, len(rows)) for period, rows in rows_by_period.items()
    )
    for period, _, *approx_counts in actual:
        rows = rows_by_period[period]
        exact_counts = [
            len({json.dumps(row["doc"], sort_keys=True) for row in rows}),
            len({row["detail_url"] for row in rows} - {"", None}),
            len(
                {
                    name
                    for row in rows
                    for name in filter_known_names(row["voice_actors"])
                }
            ),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    for row in records(tables):
        for measure in ("score", "votes", "episodes"):
            if (row[measure] or 0) > 0:
                groups[row["media_type"] or UNKNOWN, measure].append(row[measure])
    actual = estimates.approx_rating_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        values, tolerance = sorted(groups[row[:2]]), 1 + 0.005 * row.n_values
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) + 1 - tolerance <= quantile * len(
                values
            )
            assert bisect_right(values, estimate) + tolerance >= quantile * len(values)


def assert_frequent_actors(actual, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.total_mentions for row in actual} == {total}
    assert {row.actor for row in actual} >= {
        actor for actor, n in exact_counts.items() if n >= 0.001 * total
    }
    assert all(
        abs(row.mentions - exact_counts[row.actor])
        <= 0.0005 * total
        <= exact_counts[row.actor]
        for row in actual
    )


def test_frequent_actors(spark, tables):
    exact_counts = Counter(
        name
        for row in records(tables)
        for name in row["voice_actors"] or ()
        if filter_known_names([name])
    )
    assert_frequent_actors(
        estimates.approx_frequent_actors(spark, tables).collect(), exact_counts
    )


def test_finds_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    casts = [
        [f"rare {n} {i}" for i in range(100)]
        + [str(k) for k in range(1, 40) if n % k == 0]
        for n in range(3000)
    ]
    lines_df = make_lines_df(spark, [record(voice_actors=cast) for cast in casts])
    actual = sketches.approx_frequent_actors(lines_df).collect()
    assert_frequent_actors(actual, Counter(name for cast in casts for name in cast))


def test_media_type_model_beats_majority_class_baseline(spark, sample_tables, tmp_path):
    labels = {url: title["media_type"] for url, title in titles(sample_tables).items()}
    labels = {
        url: label if label not in ("", UNKNOWN) else None
        for url, label in labels.items()
    }
    train_labels = [
        label for url, label in labels.items() if label and not is_held_out(url)
    ]
    predictions = estimates.impute_media_type(
        spark, sample_tables, str(tmp_path)
    ).collect()
    assert sorted(row[:3] for row in predictions) == rows_to_predict(labels)
    assert all(
        row.predicted_type in train_labels and 0 <= row.confidence <= 1
        for row in predictions
    )

    test_rows = [row for row in predictions if row.split == "test"]
    accuracy = fmean(row.predicted_type == row.actual_type for row in test_rows)
    baseline_accuracy = fmean(
        mode(train_labels) == row.actual_type for row in test_rows
    )
    assert accuracy >= baseline_accuracy + 0.15
    expected_metrics = {
        "n_test": len(test_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }
    assert read_output_json(tmp_path / "media_types/evaluation") == [
        pytest.approx(expected_metrics)
    ]


def test_score_model_beats_mean_baseline(spark, sample_tables, tmp_path):
    scores = {
        url: row["score"] if (row["score"] or 0) > 0 else None
        for url, row in titles(sample_tables).items()
    }
    train_mean = fmean(
        value for url, value in scores.items() if value and not is_held_out(url)
    )
    predictions = estimates.predict_score(spark, sample_tables, str(tmp_path)).collect()
    assert sorted(row[:3] for row in predictions) == rows_to_predict(scores)
    assert all(1 <= row.predicted_score <= 10 for row in predictions)

    test_rows = [row for row in predictions if row.split == "test"]
    rmse = math.sqrt(
        fmean((row.predicted_score - row.actual_score) ** 2 for row in test_rows)
    )
    baseline_rmse = math.sqrt(
        fmean((train_mean - row.actual_score) ** 2 for row in test_rows)
    )
    assert rmse <= 0.9 * baseline_rmse
    expected_metrics = {
        "n_test": len(test_rows),
        "rmse": rmse,
        "baseline_rmse": baseline_rmse,
    }
    assert read_output_json(tmp_path / "scores/evaluation") == [
        pytest.approx(expected_metrics)
    ]


MODELS = {
    "predicted_type": media_type.impute_media_type,
    "predicted_score": score.predict_score,
}


@pytest.mark.parametrize(
    ("prediction", "label", "values"),
    [("predicted_type", "media_type", "AZ"), ("predicted_score", "score", (1.0, 9.0))],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, prediction, label, values):
    def predict(held_out_value):
        lines = []
        for n in range(80):
            fields = {
                "score": 5.0 + n % 4,
                "media_type": "AB"[n % 2],
                "director": f"D{n % 4}",
                "episodes": n % 2,
            }
            if is_held_out(f"{SITE}/subject/{n}"):
                fields[label] = held_out_value
            lines.append(record(n, **fields))
        return MODELS[prediction](
            build_current_catalog(make_lines_df(spark, lines))
        ).select("detail_url", prediction)

    assert_rows(predict(values[0]), predict(values[1]).collect())


@pytest.mark.parametrize(
    ("prediction", "only_label"), [("predicted_type", "TV"), ("predicted_score", 8.5)]
)
def test_models_handle_empty_or_single_row_training_set(spark, prediction, only_label):
    url_only_line = '{"详情页": "bare"}'
    train_line = next(
        record(n) for n in range(9) if not is_held_out(f"{SITE}/subject/{n}")
    )
    for lines, expected in (
        ([url_only_line], None),
        ([url_only_line, train_line], only_label),
    ):
        assert_rows(
            MODELS[prediction](
                build_current_catalog(make_lines_df(spark, lines))
            ).select(prediction),
            [(expected,)],
        )


def test_anomaly_detection_ranks_only_misparsed_records(spark):
    # The first three records simulate parsing errors.
    misparsed = [
        record(air_date="Ann", episodes=198),
        record(director="4"),
        record(score=85.0),
    ]
    normal = [
        record(
            n,
            air_date=f"{1990 + n % 30}年{1 + n % 12}月",
            director=["Bo", "笹圃碧稜"][n % 2],
        )
        for n in range(900)
    ]
    incomplete = [record(air_date=UNKNOWN, episodes=0, writers=[])]
    anomalies_df = anomalies.find_anomalous_records(
        make_lines_df(spark, misparsed + normal + [record()] * 50 + incomplete)
    )
    expected = [
        (1, 0, ["air_date looks like A", "episodes looks like ###"]),
        (2, 1, ["director looks like 9"]),
        (3, 2, ["score looks like above 10"]),
    ]
    assert_rows(anomalies_df.select("review_rank", "file_pos", "reasons"), expected)


def test_anomaly_detection_flags_names_in_date_field(spark, sample_tables):
    directors = filter_known_names(
        "、".join(row["director"] or "" for row in records(sample_tables))
        .replace(" ", "")
        .split("、")
    )
    misaligned = {
        (row["file_path"], row["file_pos"])
        for row in records(sample_tables)
        if row["air_date"] in directors
    }
    flagged = {
        (row.file_path, row.file_pos)
        for row in estimates.suspicious_records(spark, sample_tables).collect()
    }
    assert misaligned and misaligned <= flagged and len(flagged) < 2 * len(misaligned)


def test_media_type_model_handles_high_cardinality_labels(spark):
    lines = [
        record(
            n, episodes=1 + n % 130, media_type=f"F{n % 130}" if n >= 130 else UNKNOWN
        )
        for n in range(2600)
    ]
    imputed_df = media_type.impute_media_type(
        build_current_catalog(make_lines_df(spark, lines))
    ).filter("split = 'fill'")
    assert_rows(
        imputed_df.select("detail_url", "predicted_type"),
        [(f"{SITE}/subject/{n}", f"F{n}") for n in range(130)],
    )
