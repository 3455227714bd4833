"""Models are evaluated on holdout dates, and holdout data must not leak into their predictions."""

import json
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.builders import april, make_timestamp, read_table_rows, write_table
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES
from viewmart.models import churn
from viewmart.operators.neighbours import viewing_mix
from viewmart.queries import learning
from viewmart.sources.tables import read_table, viewing_log

LABELS = {
    app: category.label
    for category in DEFAULT_RULES.categories
    for app in category.apps
}


def _write(folder, log, subscribers):
    write_table(folder / "viewing_log.parquet", "viewing_log", log)
    write_table(folder / "subscribers.parquet", "subscribers", subscribers)
    return str(folder)


def _quality(model_folder):
    return json.loads((model_folder / "_quality.json").read_text())


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, medium_data):
    cutoff = date(2022, 5, 31)
    scores_df = learning.churn_prediction(spark, medium_data)
    subscribers = read_table_rows(medium_data, "subscribers")
    end_dates = {
        row[0]: row[4] or date.max for row in subscribers if row[3] and row[3] <= cutoff
    }
    churn_probs = dict(scores_df.collect())
    assert churn_probs.keys() == {
        contract for contract, end in end_dates.items() if end > cutoff
    }
    y_score = np.array(list(churn_probs.values()))
    y_true = np.array([end_dates[name] <= date(2022, 6, 30) for name in churn_probs])
    roc_auc = (np.sign(y_score[y_true][:, None] - y_score[~y_true]).mean() + 1) / 2
    assert roc_auc >= 0.72 and 0.5 <= y_score.mean() / y_true.mean() <= 2
    metrics = churn.evaluate(
        scores_df, read_table(spark, medium_data, "subscribers"), cutoff
    )
    assert metrics == pytest.approx(
        {
            "roc_area": roc_auc,
            "predicted_rate": y_score.mean(),
            "true_rate": y_true.mean(),
        }
    )


def test_activeness_forecast_beats_mean_baseline(spark, medium_data, tmp_path):
    active_days = defaultdict(set)
    for _, contract, _, _, day, *_ in read_table_rows(medium_data, "viewing_log"):
        active_days[contract, day.month].add(day)
    april_contracts = [
        contract
        for contract, month in active_days
        if month == 4 and contract is not None
    ]
    forecast_df = learning.activeness_forecast(spark, medium_data, target=str(tmp_path))
    assert_rows_equal(
        forecast_df.drop("predicted_activeness"),
        [(name, len(active_days[name, 5]) / 31 * 100) for name in april_contracts],
    )
    predicted, actual = np.array([row[1:] for row in forecast_df.collect()]).T
    assert 0 <= predicted.min() and predicted.max() <= 100
    rmse = np.sqrt(np.mean((predicted - actual) ** 2))
    assert rmse <= 0.65 * actual.std() and _quality(tmp_path)["rmse"] == pytest.approx(
        rmse
    )

    learning.activeness_forecast(
        spark, medium_data, date(2022, 5, 31), target=str(tmp_path)
    )
    assert _quality(tmp_path)["cutoff"] == "2022-05-31"


def test_recommendations_are_unwatched_and_match_or_beat_popularity_baseline(
    spark, medium_data, tmp_path
):
    watched = defaultdict(set)
    holdout = defaultdict(set)
    for _, contract, app, _, day, *_ in read_table_rows(medium_data, "viewing_log"):
        if contract is not None and app in LABELS:
            (watched if day.month == 3 else holdout)[contract].add(LABELS[app])
    recommendations = dict(
        learning.next_category_recommendation(
            spark, medium_data, target=str(tmp_path)
        ).collect()
    )
    assert recommendations.keys() == {
        contract for contract in watched if len(watched[contract]) < 5
    }
    assert not any(
        recommendations[contract] in watched[contract] for contract in recommendations
    )
    popular_labels = [
        label
        for label, _ in Counter(
            label for labels in watched.values() for label in labels
        ).most_common()
    ]
    baseline = {
        contract: next(
            label for label in popular_labels if label not in watched[contract]
        )
        for contract in recommendations
    }
    eval_contracts = [
        contract
        for contract in recommendations
        if holdout[contract] - watched[contract]
    ]
    hit_rates = [
        np.mean(
            [predicted[contract] in holdout[contract] for contract in eval_contracts]
        )
        for predicted in (recommendations, baseline)
    ]
    assert hit_rates[0] >= hit_rates[1]
    assert [
        _quality(tmp_path)[name] for name in ("hit_rate", "popularity_hit_rate")
    ] == pytest.approx(hit_rates)


def test_demand_forecast_beats_daily_mean_baseline(spark, medium_data):
    daily_counts = Counter(
        (LABELS.get(row[2], "Khác"), row[4])
        for row in read_table_rows(medium_data, "viewing_log")
    )
    train_counts = Counter(
        label for label, day in daily_counts.elements() if day <= date(2022, 5, 17)
    )
    rows = learning.category_demand_forecast(spark, medium_data).collect()
    assert len(rows) == 6 * 14 and all(
        row.actual_records == daily_counts[row[:2]] for row in rows
    )
    total_abs_error = sum(
        abs(row.predicted_records - row.actual_records) for row in rows
    )
    assert total_abs_error <= 0.8 * sum(
        abs(train_counts[row.Category] / 78 - row.actual_records) for row in rows
    )


@pytest.mark.parametrize(
    "report",
    [
        learning.churn_prediction,
        learning.activeness_forecast,
        learning.next_category_recommendation,
        learning.category_demand_forecast,
    ],
    ids=lambda report: report.__name__,
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, awkward_data, tmp_path, report
):
    cutoff = date(2022, 5, 31)
    log = [
        row for row in read_table_rows(awkward_data, "viewing_log") if row[4] <= cutoff
    ]
    subscribers = [
        (*row[:4], row[4] if row[4] and row[4] <= cutoff else None, row[5])
        for row in read_table_rows(awkward_data, "subscribers")
        if not row[3] or row[3] <= cutoff
    ]
    with_future, without_future = (
        sorted(
            report(spark, folder, cutoff)
            .drop("actual_activeness", "actual_records")
            .collect()
        )
        for folder in (awkward_data, _write(tmp_path, log[::-1], subscribers))
    )
    assert with_future and with_future == without_future
    assert not any(None in row for row in without_future)


@pytest.mark.parametrize("data", ["medium", "awkward"], indirect=True)
def test_taste_clusters_match_ten_iterations_of_reference_kmeans(spark, data):
    mix = viewing_mix(viewing_log(spark, data)).collect()
    points = np.array([row[1:] for row in mix])
    assignments = points.argmax(axis=1)
    for _ in range(10):
        nonempty_clusters = np.unique(assignments)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in nonempty_clusters
            ]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assignments = nonempty_clusters[distances.argmin(axis=1)]
    cluster_names = [DEFAULT_RULES.measures[cluster] for cluster in assignments]
    assert_rows_equal(
        learning.taste_clusters(spark, data),
        zip([row[0] for row in mix], cluster_names, distances.min(axis=1)),
    )


def test_habit_segments_explain_at_least_half_of_variance(spark, medium_data):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for _, contract, *_, started_at in read_table_rows(medium_data, "viewing_log"):
        if contract is not None and started_at:
            hourly_counts[contract][started_at.hour] += 1
    segments_df = learning.viewing_habit_segments(spark, medium_data)
    assert_rows_equal(
        segments_df.drop("segment"),
        [
            (name, n.sum(), n.argmax())
            for name, n in hourly_counts.items()
            if n.sum() >= 20
        ],
    )
    rows = segments_df.collect()
    points = np.array([hourly_counts[row[0]] / row.records for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    within_variance = sum(
        points[segments == segment].var(axis=0).sum() * np.mean(segments == segment)
        for segment in range(4)
    )
    assert within_variance <= points.var(axis=0).sum() / 2


def _make_viewing_rows(contract, days, app="VOD", hour=20):
    return [
        (0, contract, app, None, april(day), None, make_timestamp(day, hour * 3_600))
        for day in days
    ]


def test_habit_segments_recover_four_synthetic_patterns(spark, tmp_path):
    log = [
        row
        for n in range(40)
        for row in _make_viewing_rows(f"K{n}", range(20 + n), hour=n % 4 * 6)
        + _make_viewing_rows(f"K{n}", [1])
    ]
    ineligible_rows = [
        *_make_viewing_rows("", range(19)),
        (0, "", "VOD", 1, april(1), None, None),
        *_make_viewing_rows(None, range(30)),
    ]
    rows = learning.viewing_habit_segments(
        spark, _write(tmp_path, log + ineligible_rows, [])
    ).collect()
    assert len(rows) == 40
    assert (
        len({row.segment for row in rows})
        == len({(row.segment, row.peak_hour) for row in rows})
        == 4
    )


def test_demand_forecast_recovers_weekly_seasonality_despite_outliers(spark, tmp_path):
    base_counts = {day: 6 if april(day).weekday() >= 5 else 2 for day in range(1, 62)}
    days = [
        day
        for day, count in (base_counts | {30: 0, 40: 50}).items()
        for _ in range(count)
    ]
    log = (
        _make_viewing_rows(None, days)
        + _make_viewing_rows("A", days * 2, app=None)
        + _make_viewing_rows("A", [55], app="SPORT")
    )
    forecast_df = learning.category_demand_forecast(spark, _write(tmp_path, log, []))
    multipliers = {LABELS["VOD"]: 1, "Khác": 2}
    expected = [
        (label, april(day), base_counts[day] * multipliers[label])
        for label in multipliers
        for day in range(48, 62)
    ]
    assert_rows_equal(
        forecast_df, [(*key, float(count), count) for *key, count in expected]
    )


def test_recommendations_prefer_learned_pattern_over_popularity(spark, tmp_path):
    family_rows = [
        row
        for n in range(60)
        for row in _make_viewing_rows(f"F{n}", [-9], "CHILD")
        + _make_viewing_rows(f"F{n}", [-5], "FIMS")
    ]
    vod_rows = [
        row for n in range(100) for row in _make_viewing_rows(f"O{n}", [-9, -9])
    ]
    new_viewer_rows = (
        _make_viewing_rows("", [0], "CHILD")
        + _make_viewing_rows("fan", [0], "SPORT")
        + _make_viewing_rows("stray", [0], "child")
    )
    folder = _write(tmp_path, family_rows + vod_rows + new_viewer_rows, [])
    recommendations = dict(
        learning.next_category_recommendation(spark, folder).collect()
    )
    assert (
        recommendations[""],
        recommendations["fan"],
        recommendations.get("stray"),
    ) == (LABELS["FIMS"], LABELS["VOD"], None)


def test_inactivity_predicts_churn_and_saved_model_reproduces_scores(spark, tmp_path):
    last_active_days = {
        "left in April": -15,
        "left in May": 15,
        "leaving": 45,
        "loyal": 61,
    }
    contracts = [
        (f"{cohort} {n}", last_day)
        for cohort, last_day in last_active_days.items()
        for n in range(25)
    ]
    log = [
        row
        for name, last_day in contracts
        for row in _make_viewing_rows(name, range(-30, last_day + 1))
    ]
    subscribers = [
        (name, None, None, april(-99), april(day + 25) if day < 30 else None, None)
        for name, day in contracts
    ]
    folder = _write(tmp_path, log + _make_viewing_rows(None, [1]), subscribers)
    model_path = str(tmp_path / "model")
    churn_probs = dict(
        learning.churn_prediction(spark, folder, target=model_path).collect()
    )
    assert (
        len(churn_probs) == 50
        and churn_probs["leaving 0"] > 0.9 > 0.1 > churn_probs["loyal 0"]
    )
    rescored_df = churn.score(
        viewing_log(spark, folder),
        read_table(spark, folder, "subscribers"),
        april(61),
        model_path,
    )
    assert_rows_equal(rescored_df, churn_probs.items())


def test_flags_injected_anomalies_but_not_heavy_viewer(spark, medium_data, tmp_path):
    rng = random.Random(8)
    usage_patterns = {
        "resale": lambda: [
            (rng.randrange(5_000, 9_000), rng.randrange(-40, 0), 20) for _ in range(15)
        ],
        "bot": lambda: [(30, -50, hour) for hour in [*range(24)] * 5],
        "faulty_device": lambda: [
            (rng.choice([-1, 2**32, 600]), -60, 20) for _ in range(3)
        ],
        "keen": lambda: [
            (rng.randrange(3_600), rng.choice([-70, -71]), rng.randrange(16, 24))
            for _ in range(10)
        ],
    }
    injected_rows = [
        (
            0,
            name,
            "VOD",
            duration,
            april(day),
            device,
            make_timestamp(day, hour * 3_600),
        )
        for name, generate_records in usage_patterns.items()
        for day in range(1, 31)
        for duration, device, hour in generate_records()
    ]
    subscribers = read_table_rows(medium_data, "subscribers") + [
        (name, None, None, None, None, None) for name in usage_patterns
    ]
    folder = _write(
        tmp_path,
        read_table_rows(medium_data, "viewing_log") + injected_rows,
        subscribers,
    )
    rows = learning.abnormal_use_detection(spark, folder).collect()
    anomaly_types = {row.Contract: row.suspicion for row in rows}
    assert [anomaly_types[name] for name in usage_patterns] == [
        "resale",
        "bot",
        "faulty_device",
        None,
    ]
    assert sum(row.flagged for row in rows) < len(rows) / 50


@pytest.mark.parametrize(
    "report",
    [
        learning.taste_clusters,
        learning.viewing_habit_segments,
        learning.abnormal_use_detection,
    ],
    ids=lambda report: report.__name__,
)
@pytest.mark.parametrize("contracts", [0, 2])
def test_models_handle_empty_input_and_identical_features(
    spark, tmp_path, report, contracts
):
    log = [
        (1, f"K{i}", "VOD", 60, april(1), 1, make_timestamp(1))
        for i in range(contracts)
    ] * 20
    assert report(spark, _write(tmp_path, log, [])).count() == contracts


def test_detects_and_classifies_single_anomalous_week(spark, tmp_path):
    log = [(f"K{i}", day, i, 60 + day, 0) for i in range(40) for day in range(4, 60, 3)]
    log += [("K1", 12, 100 + device, 70 + device, device) for device in range(8)]
    log += [
        ("K2", day, 2, 30 + hour, hour) for day in (18, 19, 22) for hour in range(20)
    ]
    log += [("K3", day, 3, 500_000 + day, 1) for day in (25, 26, 27)]
    rows = [
        (
            record_id,
            contract,
            "VOD",
            duration,
            april(day),
            device,
            make_timestamp(day, 3_600 * hour),
        )
        for record_id, (contract, day, device, duration, hour) in enumerate(log)
    ]
    write_table(tmp_path / "mobile_log.parquet", "viewing_log", rows)
    scores_df = learning.mobile_abnormal_use(spark, _write(tmp_path, [], []))
    expected = [
        ("K1", april(11), "resale", 1),
        ("K2", april(18), "bot", 1),
        ("K3", april(25), "faulty_device", 1),
    ]
    assert_rows_equal(
        scores_df.filter("flagged")[
            "Contract", "week_start", "suspicion", "flagged_weeks"
        ],
        expected,
    )
    assert scores_df.count() == 40
