"""Verify that ML models beat simple baselines on held-out data and handle very small datasets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests import support
from tests.support import (
    make_line_item,
    make_order,
    make_payment,
    run_query,
    collect_sorted_rows,
)
from tiffin.learning import forecasts, outliers, predictions, recommendations, segments

pytestmark = pytest.mark.concurrent

CUTOFF_DATE = "2024-03-01"


def read_closed_orders(source_dir):
    return run_query(
        source_dir, "FROM ({dim_orders}) WHERE order_status = 'CLOSED'"
    ).to_pandas()


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_delivery_time_model_beats_median_baseline(spark, folders, tables):
    source_dir = folders[tables]
    labeled_pdf = run_query(
        source_dir,
        """-- uses: fact_deliveries
        SELECT delivery_id, order_ts, epoch(delivery_ts - order_ts) / 60 AS minutes
        FROM fact_deliveries JOIN dim_orders USING (order_key)
        WHERE minutes > 0 AND minutes <= 240 ORDER BY delivery_id""",
    ).to_pandas()
    train_pdf = labeled_pdf[labeled_pdf.order_ts < CUTOFF_DATE]
    test_pdf = labeled_pdf[labeled_pdf.order_ts >= CUTOFF_DATE]
    scored_pdf = (
        predictions.predict_delivery_minutes(spark, source_dir)
        .sort("delivery_id")
        .toPandas()
    )
    assert list(scored_pdf.delivery_id) == list(test_pdf.delivery_id)
    assert np.allclose(scored_pdf.actual_minutes, test_pdf.minutes)
    mae = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().mean()
    assert mae <= 0.8 * (test_pdf.minutes - train_pdf.minutes.median()).abs().mean()


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, folders):
    scored_pdf = predictions.predict_order_cancellation(
        spark, folders["large"]
    ).toPandas()
    num_positives = scored_pdf.cancelled.sum()
    num_negatives = (~scored_pdf.cancelled).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.cancelled].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.62
    assert abs(scored_pdf.probability.mean() - scored_pdf.cancelled.mean()) <= 0.03
    assert scored_pdf.probability.between(0, 1).all() and scored_pdf.order_key.is_unique


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_scoring_handles_constant_features_and_unseen_categories(spark, family):
    examples_df = spark.range(400).selectExpr(
        "if(id = 399, 'unseen', 'usual') AS shop",
        "2 AS items",
        "if(id < 398, double(id % 2), NULL) AS label",
    )
    scored_df = predictions.predict_unlabelled(
        examples_df, ["shop"], family, prior_rows=5, default=0
    )
    assert (
        collect_sorted_rows(scored_df, "prediction")
        == [(pytest.approx(0.5, abs=0.1),)] * 2
    )


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_forecasts_beat_seasonal_naive_baseline(spark, folders, tables):
    source_dir = folders[tables]
    orders_pdf = read_closed_orders(source_dir)
    forecast_start = date(2024, 3, 18)
    daily_counts = Counter(zip(orders_pdf.restaurant_id, orders_pdf.order_ts.dt.date))
    rows = forecasts.forecast_restaurant_orders(spark, source_dir).collect()
    assert len(rows) == 14 * len(
        {restaurant for restaurant, day in daily_counts if day < forecast_start}
    )
    model_sse = naive_sse = 0
    for restaurant, day, actual, forecast in rows:
        assert actual == daily_counts[restaurant, day] and forecast >= 0
        baseline_day = forecast_start + timedelta(
            days=(day - forecast_start).days % 7 - 7
        )
        model_sse += (forecast - actual) ** 2
        naive_sse += (daily_counts[restaurant, baseline_day] - actual) ** 2
    assert model_sse <= 0.75 * naive_sse


def test_platform_forecast_extrapolates_trend_and_weekly_seasonality():
    def get_order_count(day):
        return (100 + 10 * (day // 7)) * (3 if day % 7 == 5 else 1)

    forecast = forecasts.forecast_platform_orders(
        {day: get_order_count(day) for day in range(-56, 0)}, 14
    )
    assert forecast == pytest.approx([get_order_count(day) for day in range(14)])


def test_platform_forecast_uses_full_history_of_any_length():
    assert forecasts.forecast_platform_orders({-1: 30}, 7) == pytest.approx([30] * 7)
    assert forecasts.forecast_platform_orders({-1: 0}, 7) == [0] * 7
    for num_days in (3, 10, 27, 30):
        history = dict.fromkeys(range(-num_days, 0), 100)
        baseline, perturbed = (
            forecasts.forecast_platform_orders(h, 14)
            for h in (history, history | {-num_days: 130})
        )
        assert baseline == pytest.approx([100] * 14) and perturbed != pytest.approx(
            baseline
        )
        assert all(70 < order_count < 140 for order_count in perturbed)


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_regression_fits_small_training_set(spark, family):
    examples_df = spark.range(14).selectExpr(
        "id % 2 AS k", "1 AS items", "if(id < 12, double(id % 2), NULL) AS label"
    )
    scored_df = predictions.predict_unlabelled(
        examples_df, ["k"], family, prior_rows=1, default=0
    )
    (_, low_score), (_, high_score) = collect_sorted_rows(scored_df, "k", "prediction")
    assert low_score < 0.4 < 0.6 < high_score


def test_payout_job_flags_outlier_injected_into_sources(spark, landed):
    rng, orders, payments = random.Random(5), [], []
    for n in range(8 * 28 * 5):
        restaurant, day = n % 8, 1 + n // 8 % 28
        orders.append(
            make_order(
                n, f"o{n}", f"2024-02-{day:02} 12:00", restaurant_id=f"r{restaurant}"
            )
        )
        cost = rng.randint(95, 105) * (20 if (restaurant, day) == (3, 9) else 1)
        payments.append(make_payment(n, f"o{n}", [make_line_item(cost=cost)]))
    sources = landed(
        user_docs=[support.make_user(1)],
        restaurant_docs=[support.make_restaurant(n, f"r{n}") for n in range(8)],
        order_docs=orders,
        bonus_outbox=payments,
    )
    flagged_df = outliers.flag_unusual_payouts(spark, sources.folder)
    assert collect_sorted_rows(flagged_df, "party_id", "period_start") == [
        ("r3", date(2024, 2, 9))
    ]


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, folders, tables
):
    source_dir = folders[tables]
    orders_pdf = read_closed_orders(source_dir)
    train_by_user = (
        orders_pdf[orders_pdf.order_ts < CUTOFF_DATE]
        .groupby("user_id")
        .restaurant_id.agg(set)
        .to_dict()
    )
    test_by_user = (
        orders_pdf[orders_pdf.order_ts >= CUTOFF_DATE]
        .groupby("user_id")
        .restaurant_id.agg(set)
        .to_dict()
    )
    user_counts = Counter(
        restaurant
        for restaurants in train_by_user.values()
        for restaurant in restaurants
    )
    popularity_ranking = sorted(
        user_counts, key=lambda restaurant: (-user_counts[restaurant], restaurant)
    )
    recs_by_user = defaultdict(dict)
    result_df = recommendations.recommend_restaurants(spark, source_dir)
    for user, rank, restaurant in result_df.collect():
        recs_by_user[user][rank] = restaurant

    model_hits = baseline_hits = 0
    for user, seen in train_by_user.items():
        unseen = [
            restaurant for restaurant in popularity_ranking if restaurant not in seen
        ]
        assert sorted(recs_by_user[user]) == list(range(1, len(unseen[:5]) + 1))
        assert len(set(recs_by_user[user].values()) & set(unseen)) == len(unseen[:5])
        model_hits += bool(
            test_by_user.get(user, set()) & set(recs_by_user[user].values())
        )
        baseline_hits += bool(test_by_user.get(user, set()) & set(unseen[:5]))
    assert recs_by_user.keys() == train_by_user.keys()
    assert len(popularity_ranking) < 100 or model_hits >= 1.5 * baseline_hits


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_segments_explain_most_of_the_variance(spark, folders, tables):
    source_dir = folders[tables]
    users_pdf = segments.segment_users(spark, source_dir).sort("user_id").toPandas()
    expected_pdf = run_query(
        source_dir,
        """SELECT user_id, count(DISTINCT order_key) AS orders, sum(total_sum) AS spent,
            max(max(order_ts::DATE)) OVER () - max(order_ts::DATE) AS recency_days
        FROM ({closed_sales}) GROUP BY user_id ORDER BY user_id""",
    ).to_pandas()
    assert (users_pdf[expected_pdf.columns] == expected_pdf).all(axis=None)
    features_pdf = users_pdf[["recency_days"]].assign(
        frequency=np.log(users_pdf.orders),
        spending=np.log1p(users_pdf.spent.astype(float)),
    )
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    inertia = (
        (
            (features_pdf - features_pdf.groupby(users_pdf.segment).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        set(users_pdf.segment) == set(range(5)) and inertia <= 0.3 * features_pdf.size
    )


def test_flags_injected_payout_outliers_but_not_high_volume_restaurant(spark):
    rng = random.Random(7)
    restaurant_rows = []
    for restaurant, avg_orders in enumerate([10] * 20 + [400]):
        for day in range(1, 29):
            order_count = round(avg_orders * rng.uniform(0.8, 1.2))
            sales = (
                order_count
                * rng.uniform(900, 1100)
                * (8 if (restaurant, day) == (3, 9) else 1)
            )
            restaurant_rows.append(
                (f"r{restaurant}", date(2024, 2, day), order_count, sales, 0.75 * sales)
            )
    courier_rows = []
    for courier in range(30):
        for month in range(1, 6):
            tips = rng.uniform(900, 1100) * (6 if (courier, month) == (4, 2) else 1)
            courier_rows.append(
                (f"c{courier}", 2024, month, 40, 7000.0, tips, 7000 + 0.95 * tips)
            )
    signals_df = outliers.build_payout_signals(
        spark.createDataFrame(
            restaurant_rows,
            "restaurant_id string, settlement_date date, orders_count int, "
            "orders_total_sum double, restaurant_reward_sum double",
        ),
        spark.createDataFrame(
            courier_rows,
            "courier_id string, settlement_year int, settlement_month int, orders_count int, "
            "courier_order_sum double, courier_tips_sum double, courier_reward_sum double",
        ),
    )
    flagged_df = outliers.find_payout_outliers(signals_df, threshold=3.5)
    assert collect_sorted_rows(flagged_df, "party_id", "period_start") == [
        ("c4", date(2024, 2, 1)),
        ("r3", date(2024, 2, 9)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_delivery_minutes,
        predictions.predict_order_cancellation,
        forecasts.forecast_restaurant_orders,
        recommendations.recommend_restaurants,
        segments.segment_users,
        outliers.flag_unusual_payouts,
    ],
)
def test_jobs_return_no_nulls_for_small_and_empty_sources(spark, folders, job):
    assert job(spark, folders["awkward"]).toPandas().notna().all(axis=None)
    assert job(spark, folders["empty"]).isEmpty()
