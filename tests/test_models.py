"""Tests for holdout accuracy on the shared datasets, data leakage and model robustness."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tellerlake.models.anomalies import transaction_anomaly_scores
from tellerlake.models.forecast import CUTOFF, daily_volume_forecast
from tellerlake.models.inactivity import inactivity_model
from tellerlake.models.risk import risk_segment_model
from tellerlake.models.segments import FEATURES, behaviour_segments
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    customer,
    shared_data_dir,
    run_sql_spec,
    transaction,
    collect_sorted_tuples,
    write_inputs,
)

PROBABILITY_COLUMNS = ["p_low", "p_medium", "p_high"]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def test_risk_model_outperforms_majority_class_baseline(spark):
    scored = risk_segment_model(spark, shared_data_dir("sf0.1")).toArrow().to_pandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline = (test.risk_segment == train.risk_segment.mode()[0]).mean()
    assert (test.predicted_segment == test.risk_segment).mean() >= baseline + 0.05
    assert set(scored[scored.split == "unlabelled"].risk_segment) == {"UNKNOW"}
    assert np.allclose(scored[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert (
        scored[PROBABILITY_COLUMNS].idxmax(axis=1)
        == "p_" + scored.predicted_segment.str.lower()
    ).all()


def test_holdout_labels_do_not_leak_into_risk_predictions(spark, tmp_path):
    def predict_probabilities(test_segment):
        segments = [
            ["Low", "Medium"][key % 2] if key % 5 else test_segment for key in range(30)
        ]
        customers = [
            customer(key, risk_segment=segment) for key, segment in enumerate(segments)
        ]
        transactions = [
            transaction(key, -1.0 - key % 4, customer_id=key) for key in range(30)
        ]
        data_dir = write_inputs(
            tmp_path / test_segment,
            landing_customers=customers,
            landing_transactions=transactions,
        )
        return collect_sorted_tuples(
            risk_segment_model(spark, data_dir), "customer_id", *PROBABILITY_COLUMNS
        )

    assert np.allclose(predict_probabilities("High"), predict_probabilities("Low"))


def test_models_handle_single_customer(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, landing_customers=[customer(1)], landing_transactions=[transaction(1)]
    )
    assert collect_sorted_tuples(risk_segment_model(spark, data_dir)) == [
        (1, "LOW", "train", "LOW", 1.0, 0.0, 0.0)
    ]
    assert collect_sorted_tuples(inactivity_model(spark, data_dir)) == [
        (1, "train", True, 1.0)
    ]
    assert collect_sorted_tuples(behaviour_segments(spark, data_dir), "segment") == [
        (0,)
    ]
    assert collect_sorted_tuples(
        transaction_anomaly_scores(spark, data_dir), "anomaly_score"
    ) == [(pytest.approx(0),)]


def test_inactivity_model_meets_auc_threshold(spark):
    test = (
        inactivity_model(spark, shared_data_dir("sf0.1"))
        .where("split = 'test'")
        .toArrow()
        .to_pandas()
    )
    num_inactive = test.went_inactive.sum()
    rank_sum = test.p_inactive.rank()[test.went_inactive].sum()
    assert (rank_sum - num_inactive * (num_inactive + 1) / 2) / (
        num_inactive * (len(test) - num_inactive)
    ) >= 0.75


def test_inactivity_windows_are_inclusive_and_features_exclude_future_data(
    spark, tmp_path
):
    dates_by_customer = {
        1: ["2024-08-31"],
        2: ["2024-09-01", "2026-03-01"],
        3: ["2025-08-31", "2026-02-28"],
        4: ["2025-09-01"],
        5: ["2025-05-05"],
        10: ["2025-05-05", "2025-09-01"],
    }
    activity = [
        (customer_id, date.fromisoformat(day))
        for customer_id in dates_by_customer
        for day in dates_by_customer[customer_id]
    ]
    transactions = [
        transaction(txn_id, customer_id=customer_id, txn_date=day)
        for txn_id, (customer_id, day) in enumerate(activity)
    ]
    data_dir = write_inputs(
        tmp_path,
        landing_customers=map(customer, dates_by_customer),
        landing_transactions=transactions,
    )
    scored = collect_sorted_tuples(inactivity_model(spark, data_dir))
    assert [row[:3] for row in scored] == [
        (2, "train", True),
        (3, "train", False),
        (5, "test", True),
        (10, "test", False),
    ]
    assert scored[2][3] == scored[3][3]


def test_segmentation_converges_to_compact_clusters(spark):
    customers = (
        behaviour_segments(spark, shared_data_dir("sf0.01")).toArrow().to_pandas()
    )
    features = customers[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), customers.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.55 * (scaled_features**2).to_numpy().sum()


def test_forecast_error_is_within_20_percent_of_actuals(spark):
    forecast = (
        daily_volume_forecast(spark, shared_data_dir("sf0.1")).toArrow().to_pandas()
    )
    assert (
        forecast.forecast_count - forecast.actual_count
    ).abs().sum() <= 0.2 * forecast.actual_count.sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outlier_and_post_cutoff_dates(
    spark, tmp_path
):
    history_dates = [CUTOFF - timedelta(days) for days in range(35)]
    txn_dates = (
        [day for day in history_dates for _ in range(day.weekday())]
        + [date(1970, 1, 1)]
        + [CUTOFF + timedelta(1)] * 50
    )
    transactions = [
        transaction(txn_id, txn_date=day) for txn_id, day in enumerate(txn_dates)
    ]
    data_dir = write_inputs(tmp_path, landing_transactions=transactions)
    forecast_dates = [CUTOFF + timedelta(days) for days in range(1, 29)]
    assert collect_sorted_tuples(daily_volume_forecast(spark, data_dir)) == [
        *(
            (
                "DIGITAL",
                day,
                50 * (day == forecast_dates[0]),
                pytest.approx(day.weekday()),
            )
            for day in forecast_dates
        ),
        *(("PHYSICAL", day, 0, 0.0) for day in forecast_dates),
    ]


def test_anomaly_scores_detect_per_customer_outliers(spark, tmp_path):
    def get_monday(week):
        return date(2025, 1, 6) + timedelta(weeks=week)

    normal_txns = [
        transaction(week, -20.0 - week % 3, txn_date=get_monday(week))
        for week in range(40)
    ]
    for week in range(40):
        saturday = get_monday(week) + timedelta(5)
        normal_txns.append(
            transaction(
                100 + week,
                -9000.0,
                customer_id=2,
                txn_channel="Branch",
                txn_date=saturday,
            )
        )
    anomalous_txns = [
        transaction(201, -9000.0, txn_date=get_monday(3)),
        transaction(202, -21.0, txn_date=get_monday(4), txn_channel="Branch"),
        transaction(203, -21.0, txn_date=get_monday(5) + timedelta(5)),
        transaction(204, -21.0, txn_date=get_monday(-2000)),
    ]
    data_dir = write_inputs(
        tmp_path,
        landing_customers=[customer(1)],
        landing_transactions=normal_txns + anomalous_txns,
    )
    ranked = collect_sorted_tuples(
        transaction_anomaly_scores(spark, data_dir),
        "anomaly_score",
        "txn_id",
        "main_reason",
    )
    assert dict(row[1:] for row in ranked[-4:]) == {
        201: "amount",
        202: "channel",
        203: "timing",
        204: "timing",
    }


def test_every_current_transaction_has_finite_anomaly_score(spark, odd_data):
    scored = collect_sorted_tuples(
        transaction_anomaly_scores(spark, odd_data), "txn_id", "anomaly_score"
    )
    assert [txn_id for txn_id, _ in scored] == sorted(
        run_sql_spec(odd_data, "scd2_current_rows")["txn_id"].to_pylist()
    )
    assert all(0 <= score < np.inf for _, score in scored)


def test_any_channel_can_be_anomalous(spark, tmp_path):
    channels_by_customer = {1: ("Pos", "Wire"), 2: ("Online", "Branch")}
    transactions = [
        transaction(
            100 * customer_id + index,
            customer_id=customer_id,
            txn_channel=channels[index == 60],
        )
        for customer_id, channels in channels_by_customer.items()
        for index in range(61)
    ]
    scored_df = transaction_anomaly_scores(
        spark, write_inputs(tmp_path, landing_transactions=transactions)
    )
    expected_score = pytest.approx(np.log((60 + 5 * 60 / 122) / (5 / 122)))
    anomalies_df = scored_df.where("channel_surprise > 0")
    assert collect_sorted_tuples(anomalies_df, "txn_id", "channel_surprise") == [
        (160, expected_score),
        (260, expected_score),
    ]


def test_forecast_uses_history_regardless_of_age(spark, tmp_path):
    transactions = [
        transaction(days, txn_date=CUTOFF - timedelta(days)) for days in range(700, 728)
    ]
    forecast_df = daily_volume_forecast(
        spark, write_inputs(tmp_path, landing_transactions=transactions)
    )
    assert (
        collect_sorted_tuples(
            forecast_df.where("channel_type = 'DIGITAL'"), "forecast_count"
        )
        == [(pytest.approx(1),)] * 28
    )
