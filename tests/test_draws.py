"""Test the rules and distributions of seeded jobs, and their determinism across row orders and partitionings."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from airside.plans import registers, scheduling
from tests.awkward import make_edge_case_tables
from tests.support import to_multiset, collect_rows, settings, sql_rows, write_dataset

BASE_TIME = datetime(2025, 3, 9, 2, 30)
STATUSES = ["Landed", "En Route", "Delayed", "Boarding", "landed", None]
SAMPLE_SIZE = 6000
HOUR_OFFSETS = {timedelta(hours=count) for count in range(1, 13)}
MINUTE_OFFSETS = {timedelta(minutes=count) for count in range(1, 31)}
SEEDED_JOBS = [
    scheduling.normalize_status_weights,
    scheduling.assign_weighted_status,
    scheduling.orient_routes,
    scheduling.derive_schedule,
    scheduling.scatter_schedule,
    scheduling.assign_aircraft,
    scheduling.assign_airport_pair,
    scheduling.fill_flights,
    registers.build_fleet,
    registers.assign_fleet_sizes,
    registers.assign_in_range,
    registers.assign_citizenships,
    registers.assign_pattern_keys,
    registers.sample_people,
]


def make_large_airport_rows(*codes):
    return [(None, "large_airport", None, None, code) for code in codes]


def assert_uniform(values, choices):
    counts = Counter(values)
    probability = 1 / len(choices)
    stddev = math.sqrt(counts.total() * probability * (1 - probability))
    assert set(counts) == set(choices)
    assert all(
        abs(count - counts.total() * probability) < 5 * stddev
        for count in counts.values()
    )


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    flights = [
        (f"F{n}", STATUSES[n % 6], None, None, None, BASE_TIME, None)
        for n in range(SAMPLE_SIZE)
    ]
    people = [
        (None, None, None, country, f"P{n}")
        for n in range(SAMPLE_SIZE // 2)
        for country in ("AUS", "NZL")
    ]
    return write_dataset(
        tmp_path_factory.mktemp("plain"),
        flights=flights + flights[:50],
        people=[*people, *people[:1] * 500, (None, None, None, None, "P1")],
        airport_codes=make_large_airport_rows(
            "SYD", "AAA", "AAA", "BBB", "CCC", "0", "", None
        ),
        country_codes=[(None, code, None) for code in ("FJI", "FJI", "TON", "", None)],
        aircraft=[
            ("A1", None, "M1", None),
            ("A2", None, "unknown", None),
            ("A3", None, None, None),
        ],
        airplane_models=[("M1", None, 5, None), ("M2", None, None, None)],
        airlines=[
            ("b", 100_000),
            ("É", 2),
            ("B", 3),
            ("none", 0),
            ("negative", -1),
            ("null", None),
        ],
    )


@pytest.fixture(scope="module")
def reversed_dir(tmp_path_factory):
    tables = {name: rows[::-1] for name, rows in make_edge_case_tables(seed=1).items()}
    return write_dataset(tmp_path_factory.mktemp("reversed"), **tables)


@pytest.mark.parametrize("job", SEEDED_JOBS)
def test_output_depends_on_seed_but_not_row_order_or_partitioning(
    spark, awkward_dir, reversed_dir, job
):
    baseline = to_multiset(collect_rows(job(spark, awkward_dir, seed=7)))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(collect_rows(job(spark, reversed_dir, seed=7))) == baseline
    assert to_multiset(collect_rows(job(spark, awkward_dir, seed=8))) != baseline


def test_weights_are_perturbed_and_normalized(spark, plain_dir):
    rows = collect_rows(scheduling.normalize_status_weights(spark, plain_dir))
    totals = Counter()
    for flight_id, _, base, noise, _ in rows:
        totals[flight_id] += base + noise
    assert len(rows) == 5 * SAMPLE_SIZE
    assert all(
        math.isclose(weight, (base + noise) / totals[flight_id])
        for flight_id, _, base, noise, weight in rows
    )
    assert_uniform([math.floor(noise * 100) for *_, noise, _ in rows], [-2, -1, 0, 1])


def test_status_distribution_matches_weights(spark, plain_dir):
    counts = Counter(
        status
        for _, status in collect_rows(
            scheduling.assign_weighted_status(spark, plain_dir)
        )
    )
    proportions = {status: count / SAMPLE_SIZE for status, count in counts.items()}
    assert proportions == pytest.approx(scheduling.STATUS_WEIGHTS, abs=0.02)


def test_route_direction_matches_status(spark, plain_dir):
    rows = collect_rows(scheduling.orient_routes(spark, plain_dir))
    fixed_directions = {
        (status, rule, origin == "SYD")
        for _, status, rule, origin, _ in rows
        if rule != "either"
    }
    assert fixed_directions == {
        ("Landed", "from_hub", True),
        ("Boarding", "from_hub", True),
        ("En Route", "to_hub", False),
    }
    routes = [
        route
        for spoke in ("AAA", "BBB", "CCC")
        for route in (("SYD", spoke), (spoke, "SYD"))
    ]
    assert_uniform([row[3:] for row in rows if row[2] == "either"], routes)


def test_pairs_of_distinct_airports_are_sampled_uniformly(spark, plain_dir):
    airports = ["SYD", "AAA", "BBB", "CCC"]
    pairs = [
        (origin, destination)
        for origin in airports
        for destination in airports
        if origin != destination
    ]
    assert_uniform(
        [
            row[1:]
            for row in collect_rows(scheduling.assign_airport_pair(spark, plain_dir))
        ],
        pairs,
    )


def test_insufficient_candidates_produce_nulls(spark, dataset):
    data_dir = dataset(
        flights=[("F1", "Landed", None, None, None, None, None)],
        airport_codes=make_large_airport_rows("SYD"),
    )
    assert collect_rows(scheduling.orient_routes(spark, data_dir)) == [
        ("F1", "Landed", "from_hub", "SYD", None)
    ]
    assert collect_rows(scheduling.assign_airport_pair(spark, data_dir)) == [
        ("F1", None, None)
    ]
    assert collect_rows(scheduling.assign_aircraft(spark, data_dir)) == [
        ("F1", None, None, None)
    ]
    assert collect_rows(scheduling.derive_schedule(spark, data_dir)) == [
        ("F1", "Landed", None, None, None)
    ]


def test_schedule_times_match_status(spark, plain_dir):
    departure_offsets = defaultdict(set)
    arrival_offsets = defaultdict(set)
    durations = defaultdict(set)
    for _, status, base_time, departure, arrival in collect_rows(
        scheduling.derive_schedule(spark, plain_dir)
    ):
        departure_offsets[status].add(departure - base_time)
        arrival_offsets[status].add(arrival - base_time)
        durations[status].add(arrival - departure)
    past_offsets = {-offset for offset in HOUR_OFFSETS}
    assert departure_offsets == {
        "Landed": past_offsets,
        "En Route": past_offsets,
        "Delayed": HOUR_OFFSETS,
    } | dict.fromkeys(STATUSES[3:], MINUTE_OFFSETS)
    assert (arrival_offsets["Landed"], arrival_offsets["En Route"]) == (
        {timedelta(0)},
        MINUTE_OFFSETS,
    )
    assert all(durations[status] == HOUR_OFFSETS for status in STATUSES[2:])
    assert len(arrival_offsets["Delayed"]) == 23


def test_random_departures_are_uniform_over_preceding_days(spark, plain_dir):
    rows = collect_rows(scheduling.scatter_schedule(spark, plain_dir, days=2))
    assert_uniform(
        [(base_time - departure).days for _, base_time, departure, _ in rows], [0, 1]
    )
    assert_uniform(
        [arrival - departure for *_, departure, arrival in rows], HOUR_OFFSETS
    )


def test_aircraft_are_sampled_from_fleet_with_seat_capacity(spark, plain_dir):
    fleet = [("A1", "M1", 5), ("A2", "unknown", None), ("A3", None, None)]
    assert_uniform(
        [row[1:] for row in collect_rows(scheduling.assign_aircraft(spark, plain_dir))],
        fleet,
    )


def test_passengers_are_sampled_uniformly_without_replacement_per_flight(
    spark, dataset
):
    capacities = {"few": 5, "many": 40, "none": 0, "unknown": None}
    passports = [f"P{n}" for n in range(12)]
    data_dir = dataset(
        flights=[
            (f"{model}{n}", None, model) for model in capacities for n in range(900)
        ],
        aircraft=[(model, None, model, None) for model in capacities],
        airplane_models=[
            (model, None, seats, None) for model, seats in capacities.items()
        ],
        people=[
            (None, None, None, "AUS", passport) for passport in [*passports, "P0", None]
        ],
    )
    seat_maps = defaultdict(dict)
    for flight_id, seat, passport, _ in collect_rows(
        scheduling.fill_flights(spark, data_dir)
    ):
        seat_maps[flight_id][seat] = passport
    assert len(seat_maps) == 1800
    for flight_id, seat_map in seat_maps.items():
        expected_count = 5 if flight_id.startswith("few") else len(passports)
        assert (sorted(seat_map), len(set(seat_map.values()))) == (
            list(range(1, expected_count + 1)),
            expected_count,
        )
    for seat in (1, 3, 5):
        assert_uniform([seat_map[seat] for seat_map in seat_maps.values()], passports)
    assert len({frozenset(seat_map.values()) for seat_map in seat_maps.values()}) > 200


def test_fleet_is_numbered_in_airline_order(spark, plain_dir):
    rows = collect_rows(registers.build_fleet(spark, plain_dir))
    airlines = ["B"] * 3 + ["b"] * 100_000 + ["É"] * 2
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (f"AC{n:05d}", airline) for n, airline in enumerate(airlines, 1)
    )
    assert_uniform([model for _, _, model, _ in rows], ["M1", "M2"])
    assert (min(row[3] for row in rows), max(row[3] for row in rows)) == (
        date(1995, 1, 1),
        date(2022, 12, 31),
    )


def test_fleet_sizes_are_uniform_over_range(spark, dataset):
    data_dir = dataset(airlines=[(str(n), None) for n in range(SAMPLE_SIZE)])
    assert_uniform(
        [
            size
            for _, size in collect_rows(registers.assign_fleet_sizes(spark, data_dir))
        ],
        range(50, 300),
    )


def test_birth_date_range_is_inclusive(spark, plain_dir):
    rows = collect_rows(
        registers.assign_in_range(
            spark, plain_dir, first_day="2024-02-28", last_day="2025-03-01"
        )
    )
    assert len(rows) == SAMPLE_SIZE
    assert_uniform(
        [birth_date for *_, birth_date, _ in rows],
        [date(2024, 2, 28) + timedelta(days) for days in range(368)],
    )
    assert all(age == (birth_date <= date(2024, 3, 1)) for *_, birth_date, age in rows)


def test_citizenships_are_sampled_from_distinct_country_codes(spark, plain_dir):
    assert_uniform(
        [
            row[2]
            for row in collect_rows(registers.assign_citizenships(spark, plain_dir))
        ],
        ["FJI", "TON"],
    )


def test_generated_passports_are_unique_and_cover_pattern_alphabet(spark, plain_dir):
    keys = {
        key for *_, key in collect_rows(registers.assign_pattern_keys(spark, plain_dir))
    }
    assert len(keys) == SAMPLE_SIZE
    assert all(re.fullmatch("[A-Z]{2}[0-9]{8}[A-Z]{4}", key) for key in keys)
    assert [len(set(position_chars)) for position_chars in zip(*keys)] == [26] * 2 + [
        10
    ] * 8 + [26] * 4
    with pytest.raises(ValueError, match="too few"):
        registers.assign_pattern_keys(spark, plain_dir, pattern="?##")


@pytest.mark.parametrize("size", [500, SAMPLE_SIZE + 1])
def test_sample_returns_requested_number_of_distinct_people_up_to_population_size(
    spark, plain_dir, size
):
    rows = collect_rows(registers.sample_people(spark, plain_dir, size=size))
    population = sql_rows(
        plain_dir,
        "SELECT passport_no, citizenship FROM people WHERE citizenship IS NOT NULL",
    )
    assert sorted(row_number for row_number, *_ in rows) == list(
        range(1, min(size, SAMPLE_SIZE) + 1)
    )
    assert len({row[1:] for row in rows} & set(population)) == len(rows)
    assert_uniform([country for *_, country in rows], ["AUS", "NZL"])
