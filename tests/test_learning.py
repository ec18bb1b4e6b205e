"""Tests for model quality against simple baselines and for data leakage from held-out flights."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from airside.learning import flights, forecast, recommendations, segments
from tests.awkward import make_edge_case_tables
from tests.support import collect_rows, sql_rows

CUTOFF = datetime(2025, 2, 15)


def get_visited_destinations(data_dir, comparison):
    statement = f"""
    SELECT passport_no, citizenship, destination_airport FROM ({{{{trips}}}}) JOIN flights USING (flight_id)
    WHERE destination_airport IS NOT NULL AND departure_time {comparison} '{CUTOFF}'
    """
    visited = defaultdict(set)
    for passport, citizenship, airport in sql_rows(data_dir, statement):
        visited[passport, citizenship].add(airport)
    return visited


def get_recommendations_by_person(spark, data_dir):
    recommended = defaultdict(list)
    for passport, citizenship, *entry in sorted(
        collect_rows(recommendations.recommend_destinations(spark, data_dir))
    ):
        recommended[passport, citizenship].append(entry)
    return recommended


def test_disruption_model_meets_auc_threshold_and_is_calibrated(
    spark, large_dir, reports
):
    predictions = flights.predict_disruption(spark, large_dir).toArrow().to_pandas()
    positives = predictions.disrupted.sum()
    rank_sum = predictions.probability.rank()[predictions.disrupted].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )
    assert auc >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.disrupted.mean(), abs=0.04
    )
    assert reports("disruption model")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_passenger_model_beats_median_baseline(spark, large_dir):
    statement = f"""
    SELECT median(passengers) FROM (
        SELECT count(passport_no) AS passengers
        FROM (SELECT DISTINCT * FROM flights WHERE departure_time < '{CUTOFF}')
        LEFT JOIN ({{{{trips}}}}) USING (flight_id) GROUP BY flight_id)
    """
    ((median,),) = sql_rows(large_dir, statement)
    predictions = (
        flights.predict_flight_passengers(spark, large_dir).toArrow().to_pandas()
    )
    assert (predictions.predicted >= 0).all()
    assert (predictions.passengers - predictions.predicted).abs().mean() <= 0.6 * (
        predictions.passengers - median
    ).abs().mean()


def test_forecast_beats_per_airport_mean_baseline(spark, large_dir):
    statement = f"""
    SELECT departure_airport, count(DISTINCT flight_id) / 45 FROM flights
    WHERE departure_airport IS NOT NULL AND departure_time >= '2025-01-01' AND departure_time < '{CUTOFF}' GROUP BY 1
    """
    airport_means = dict(sql_rows(large_dir, statement))
    rows = collect_rows(forecast.forecast_departures(spark, large_dir))
    assert Counter(airport for airport, *_ in rows) == dict.fromkeys(airport_means, 14)
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert squared_error < sum(
        (actual - airport_means[airport]) ** 2 for airport, _, actual, _ in rows
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, dataset):
    tables = make_edge_case_tables(seed=1)
    holdout_ids = {row[0] for row in tables["flights"] if row[5] and row[5] >= CUTOFF}
    relabelled_flights = [
        (row[0], "Delayed", *row[2:]) if row[0] in holdout_ids and row[1] else row
        for row in tables["flights"]
    ]
    training_tickets = [row for row in tables["tickets"] if row[3] not in holdout_ids]
    extended_flights = [*tables["flights"], ("NEW", None, None, None, "SYD", CUTOFF)]
    cases = [
        (flights.predict_disruption, "disrupted", {"flights": relabelled_flights}),
        (
            flights.predict_flight_passengers,
            "passengers",
            {"tickets": training_tickets},
        ),
        (forecast.forecast_departures, "actual", {"flights": extended_flights}),
    ]
    for job, label_col, overrides in cases:
        before, after = (
            {
                row[:-1]: row[-1]
                for row in collect_rows(job(spark, data_dir).drop(label_col))
            }
            for data_dir in (awkward_dir, dataset(**tables | overrides))
        )
        assert before and all(value >= 0 for value in before.values())
        assert after == pytest.approx(before)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "large_dir"])
def test_five_segments_explain_most_of_the_variance(spark, request, reports, data):
    travellers = (
        segments.segment_travellers(spark, request.getfixturevalue(data))
        .toArrow()
        .to_pandas()
    )
    features = pd.concat(
        [
            np.log1p(travellers.flights),
            np.log1p(travellers.destinations),
            travellers.hub_share,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(travellers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.4 * (features**2).to_numpy().sum()
    assert travellers.groupby(segments.FEATURE_COLUMNS).segment.nunique().max() == 1
    segment_sizes = {
        metrics["segment"]: metrics["size"] for metrics in reports("traveller segment")
    }
    assert (sorted(segment_sizes), segment_sizes) == (
        [0, 1, 2, 3, 4],
        Counter(travellers.segment),
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_recommendations_are_unvisited_ranked_and_meet_hit_rate_threshold(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    training_visits = get_visited_destinations(data_dir, "<")
    holdout_visits = get_visited_destinations(data_dir, ">=")
    recommended = get_recommendations_by_person(spark, data_dir)
    popular = [
        airport
        for airport, _ in Counter(
            a for visited in training_visits.values() for a in visited
        ).most_common()
    ]
    assert set(recommended) <= set(training_visits)
    hits = baseline_hits = 0
    for person, visited in training_visits.items():
        candidates, entries = [
            airport for airport in popular if airport not in visited
        ], recommended[person]
        airports = {airport for _, airport, _ in entries}
        scores = [score for *_, score in entries]
        assert [rank for rank, *_ in entries] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (len(airports & set(candidates)), scores) == (
            len(entries),
            sorted(scores, reverse=True),
        )
        hits += bool(airports & holdout_visits[person])
        baseline_hits += bool(set(candidates[:5]) & holdout_visits[person])
    if len(training_visits) >= 5000:
        assert hits >= 0.9 * baseline_hits
