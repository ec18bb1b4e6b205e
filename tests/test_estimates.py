"""Check that approximate results are within their documented error bounds of the exact values."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from airside.analytics import estimates, network
from tests.support import collect_rows, sql_rows

DEPARTING_PASSENGERS_SQL = """
SELECT DISTINCT departure_airport, departure_time::DATE, passport_no, citizenship
FROM ({{trips}}) JOIN flights USING (flight_id) WHERE departure_airport IS NOT NULL
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_passengers(spark, data_dir):
    exact = defaultdict(set)
    for airport, day, *person_key in sql_rows(
        data_dir, DEPARTING_PASSENGERS_SQL + " AND departure_time IS NOT NULL"
    ):
        for group in itertools.product(
            [airport, None], [day - timedelta(day.weekday()), None]
        ):
            exact[group].add(tuple(person_key))
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_distinct_passengers(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {group: len(passengers) for group, passengers in exact.items()}, rel=0.05, abs=2
    )


def test_duration_quantiles(spark, data_dir):
    query = """
    SELECT departure_airport, destination_airport, list_sort(list(epoch_us(arrival_time - departure_time) / 6e7))
    FROM ({{flown_flights}}) WHERE departure_airport || destination_airport IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in sql_rows(data_dir, query)}
    rows = collect_rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        route: len(durations) for route, durations in exact.items()
    }
    for origin, destination, count, *values in rows:
        sorted_durations = exact[origin, destination]
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = [
                rank
                for rank, minutes in enumerate(sorted_durations, 1)
                if abs(minutes - value) < 1e-9
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_heavy_hitters(spark, data_dir):
    tickets = sql_rows(
        data_dir, f"SELECT {', '.join(estimates.HITTER_COLUMNS)} FROM tickets"
    )
    counts = Counter(
        pair
        for row in tickets
        for pair in zip(estimates.HITTER_COLUMNS, row)
        if pair[1] is not None
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count * 100 >= len(tickets)
    ]
    assert sorted(
        collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    ) == sorted(expected)


def test_passenger_overlap(spark, data_dir):
    query = """
    SELECT departure_airport FROM flights WHERE departure_airport IS NOT NULL
    GROUP BY 1 ORDER BY count(DISTINCT flight_id) DESC, 1 LIMIT 20
    """
    top_airports = sorted(airport for (airport,) in sql_rows(data_dir, query))
    passengers = defaultdict(set)
    for airport, _, *person_key in sql_rows(data_dir, DEPARTING_PASSENGERS_SQL):
        passengers[airport].add(tuple(person_key))
    rows = sorted(collect_rows(estimates.approx_passenger_overlap(spark, data_dir)))
    assert [row[:2] for row in rows] == list(itertools.combinations(top_airports, 2))
    for airport_a, airport_b, *estimated in rows:
        union_size = len(passengers[airport_a] | passengers[airport_b])
        intersection_size = len(passengers[airport_a] & passengers[airport_b])
        assert estimated == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.05 * union_size)
        )


def test_passenger_overlap_includes_airports_without_passengers(spark, dataset):
    flights = [(code, None, None, None, code, None, None) for code in ("A", "B", "C")]
    overlap_df = estimates.approx_passenger_overlap(
        spark, dataset(flights=flights, tickets=[("P1", "AUS", 1, "A")])
    )
    assert sorted(collect_rows(overlap_df)) == [
        ("A", "B", 1, 0),
        ("A", "C", 1, 0),
        ("B", "C", 0, 0),
    ]


def test_airport_rank_matches_exact_pagerank(spark, data_dir):
    query = """
    SELECT departure_airport, destination_airport, count(DISTINCT flight_id) FROM flights
    WHERE departure_airport <> destination_airport AND flight_status IS DISTINCT FROM 'Cancelled' GROUP BY ALL
    """
    routes = sql_rows(data_dir, query)
    index = {
        airport: i
        for i, airport in enumerate(
            {airport for route in routes for airport in route[:2]}
        )
    }
    transition_matrix = np.zeros((len(index), len(index)))
    for origin, destination, flight_count in routes:
        transition_matrix[index[origin], index[destination]] = flight_count
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T,
        np.full(len(index), 0.15 / len(index)),
    )
    assert dict(collect_rows(network.airport_rank(spark, data_dir))) == pytest.approx(
        dict(zip(index, exact)), rel=1e-3
    )
