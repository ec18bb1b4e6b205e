"""Boundary tests for each rule, with hand-computed expected results. All people and flights are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from airside.analytics import (
    fleet,
    identity,
    journeys,
    neighbours,
    network,
    passengers,
    seats,
    traffic,
)
from airside.plans import history, profiles
from airside.streaming import bookings, hygiene
from tests.support import to_multiset, collect_rows

START = datetime(2025, 2, 1)
MICROSECOND = timedelta(microseconds=1)
FLEET = {
    "aircraft": [("AC1", "Air", "M3", date(2021, 3, 1))],
    "airplane_models": [("M3", None, 3, 0)],
}


def time_at(hours=0, minutes=0):
    return START + timedelta(hours=hours, minutes=minutes)


def make_flight(
    flight_id, origin, destination, departure, arrival, status=None, aircraft="AC1"
):
    return flight_id, status, aircraft, destination, origin, departure, arrival


def make_tickets(flights, passport="P1"):
    return [(passport, "AUS", 1, flight[0]) for flight in flights]


def ticket(message_id, event_time, flight_id="F"):
    payload = {
        "Passport_No": "P",
        "Citizenship": "AUS",
        "Seat_No": 1,
        "Flight_ID": flight_id,
    }
    return message_id, event_time, json.dumps(payload)


def status(message_id, event_time, flight_status, flight_id="F"):
    null_fields = dict.fromkeys(
        [
            "Aircraft_ID",
            "Destination_airport",
            "Departure_airport",
            "Departure_Time",
            "Arrival_Time",
        ]
    )
    return (
        message_id,
        event_time,
        json.dumps(
            {"Flight_ID": flight_id, "Flight_Status": flight_status, **null_fields}
        ),
    )


@pytest.fixture
def result(spark, dataset):
    """Provide a function that runs a job on the given tables and collects the given columns (default: all) as a multiset."""
    return lambda job, *columns, **tables: to_multiset(
        collect_rows(job(spark, dataset(**tables)).select(*columns or "*"))
    )


def test_transfer_requires_thirty_minute_to_six_hour_layover_and_excludes_round_trips(
    result,
):
    departures = {
        "SOON": time_at(2, 30) - MICROSECOND,
        "FIRST": time_at(2, 30),
        "LAST": time_at(8),
        "LATE": time_at(8) + MICROSECOND,
        "HOME": time_at(4),
    }
    flights = [
        make_flight("IN", "HOME", "VIA", time_at(0), time_at(2)),
        make_flight("AT SIX", "VIA", "LAST", time_at(6), time_at(12)),
    ]
    flights += [
        make_flight(name, "VIA", name, departure, time_at(12))
        for name, departure in departures.items()
    ]
    actual = result(
        journeys.transfer_flows, flights=flights, tickets=make_tickets(flights) * 2
    )
    assert actual == to_multiset(
        [("HOME", "VIA", "FIRST", 1, 30.0), ("HOME", "VIA", "LAST", 2, 300.0)]
    )


def test_journey_allows_layovers_from_zero_to_six_hours_inclusive(result):
    flights = [
        make_flight("1", "A", "B", time_at(0), time_at(1)),
        make_flight("2", "B", "C", time_at(1), time_at(2)),
        make_flight("3", "C", "D", time_at(8), time_at(9)),
        make_flight("4", "D", "E", time_at(15) + MICROSECOND, time_at(16)),
        make_flight("5", "E", "F", time_at(16) - MICROSECOND, time_at(17)),
    ]
    columns = ["origin", "destination", "legs"]
    actual = result(
        journeys.passenger_journeys,
        *columns,
        flights=flights,
        tickets=make_tickets(flights),
    )
    assert actual == to_multiset([("A", "D", 3), ("D", "E", 1), ("E", "F", 1)])


def test_back_to_back_flights_do_not_overlap(result):
    flights = [
        make_flight("1", "A", "B", time_at(0), time_at(4)),
        make_flight("2", "A", "B", time_at(4), time_at(5)),
        make_flight("3", "A", "B", time_at(4), time_at(4, 1)),
    ]
    actual = result(
        journeys.passenger_clashes, flights=flights, tickets=make_tickets(flights)
    )
    assert actual == to_multiset([("P1", "AUS", "2", "3", 1.0)])


def test_minimum_connection_time_is_forty_five_minutes(result):
    flights = [
        make_flight("1", "SYD", "A", datetime(2025, 1, 15), time_at(1)),
        make_flight("2", "A", "B", time_at(1, 45), time_at(3)),
        make_flight("3", "A", "MISSED", time_at(1, 45) - MICROSECOND, time_at(3)),
        make_flight(
            "4", "SYD", "EARLY", datetime(2025, 1, 15) - MICROSECOND, time_at(1)
        ),
    ]
    assert result(network.earliest_arrival, flights=flights) == to_multiset(
        [("A", time_at(1), 1), ("B", time_at(3), 2)]
    )


def test_exposure_propagates_to_flight_departing_exactly_at_arrival_time(result):
    flights = [
        make_flight("1", "A", "B", time_at(0), time_at(1)),
        make_flight("2", "B", "C", time_at(1), time_at(2)),
    ]
    flights += [make_flight("3", "B", "C", time_at(1) - MICROSECOND, time_at(2))]
    seat_assignments = [("CREW", 1, "1"), ("P1", 2, "1"), ("FAR", 3, "1")]
    seat_assignments += [("P1", 1, "2"), ("P2", 1, "2"), ("P1", 1, "3"), ("P3", 2, "3")]
    tickets = [(passport, "AUS", *seat) for passport, *seat in seat_assignments]
    staff = [("CREW", "AUS", None, "Velmora Skyways")]
    actual = result(
        neighbours.contact_tracing, flights=flights, tickets=tickets, staff=staff
    )
    assert actual == to_multiset(
        [("P1", "AUS", time_at(1), "1"), ("P2", "AUS", time_at(2), "2")]
    )


def test_peak_hour_window_end_is_exclusive(result):
    flights = [
        make_flight(str(time), "A", None, time, None)
        for time in (
            time_at(0),
            time_at(0, 30),
            time_at(1),
            time_at(1, 30) - MICROSECOND,
        )
    ]
    actual = result(
        traffic.runway_pressure,
        flights=flights,
        airport_sites=[(1, "A")],
        runways=[(1, 1), (2, 1)],
    )
    assert actual == to_multiset([("A", 4, 3, time_at(0, 30), 2, 1.5)])


def test_rolling_ticket_count_spans_seven_calendar_days(result):
    flights = [
        make_flight(
            str(day), "A", "B", time_at(24 * day), None, "Delayed" if day else "delayed"
        )
        for day in (0, 6, 7)
    ]
    columns = ["flight_date", "disrupted", "tickets_7d"]
    actual = result(
        traffic.route_daily_traffic,
        *columns,
        flights=flights,
        tickets=make_tickets(flights),
    )
    assert actual == to_multiset(
        [(date(2025, 2, 1), 0, 1), (date(2025, 2, 7), 1, 2), (date(2025, 2, 8), 1, 2)]
    )


def test_utilisation_excludes_midnight_arrival_from_next_day_and_merges_overlaps(
    result,
):
    intervals = [
        (time_at(22), time_at(24)),
        (time_at(21), time_at(23)),
        (time_at(71), time_at(72, 1)),
    ]
    flights = [
        make_flight(str(start), "A", "B", start, end) for start, end in intervals
    ]
    assert result(fleet.aircraft_daily_utilisation, flights=flights) == to_multiset(
        [
            ("AC1", date(2025, 2, 1), 2, 180.0),
            ("AC1", date(2025, 2, 3), 1, 60.0),
            ("AC1", date(2025, 2, 4), 1, 1.0),
        ]
    )


def test_aircraft_is_double_booked_only_when_departing_before_a_prior_flight_arrives(
    result,
):
    intervals = [(0, 5), (1, 2), (3, 4), (5, 6)]
    flights = [
        make_flight(str(n), "B" if n == 1 else "A", "B", time_at(start), time_at(end))
        for n, (start, end) in enumerate(intervals)
    ]
    actual = result(
        fleet.aircraft_rotations,
        "ground_minutes",
        "out_of_place",
        "double_booked",
        flights=flights,
    )
    assert actual == to_multiset(
        [
            (None, False, False),
            (-240.0, False, True),
            (60.0, True, True),
            (60.0, True, False),
        ]
    )


def test_fleet_age_includes_aircraft_built_on_or_before_reference_date(result):
    aircraft = [
        *FLEET["aircraft"],
        ("AC2", "Air", None, date(2025, 3, 1)),
        ("AC3", "Air", "M3", date(2025, 3, 2)),
    ]
    tables = FLEET | {
        "aircraft": aircraft,
        "airlines": [("Air", 5)],
        "flights": [make_flight("1", "A", "B", None, None)],
    }
    assert result(fleet.fleet_reconciliation, **tables) == to_multiset(
        [("Air", True, 5, 3, -2, 2, 6, 2.0)]
    )


def test_seat_metrics_for_full_overbooked_and_empty_flights(result):
    tables = FLEET | {
        "flights": [
            make_flight(name, "A", "B", None, None)
            for name in ("FULL", "OVER", "EMPTY")
        ]
    }
    tables["tickets"] = [(f"P{seat}", "AUS", seat, "FULL") for seat in (1, 2, 3, 3)]
    tables["tickets"] += [
        (f"P{n}", "AUS", seat, "OVER") for n, seat in enumerate([0, 2, 2, 4])
    ]
    load_factors = result(
        seats.flight_load_factor, "flight_id", "load_factor", "overbooked", **tables
    )
    assert load_factors == to_multiset(
        [("FULL", 1.0, False), ("OVER", 4 / 3, True), ("EMPTY", 0.0, False)]
    )
    assert result(seats.free_seat_ranges, **tables) == to_multiset(
        [("OVER", 1, 1, 1), ("OVER", 3, 3, 1), ("EMPTY", 1, 3, 3)]
    )
    assert result(seats.seat_conflicts, **tables) == to_multiset(
        [("OVER", 2, 2, "P1", "AUS")]
    )


def test_minor_and_senior_age_boundaries(result):
    birth_dates = ["2007-03-01", "2007-03-02", "1960-03-01", "1960-03-02", "2007-02-30"]
    flights = [make_flight("1", "A", "B", None, None)]
    people = [("A", "B", dob, "AUS", dob) for dob in birth_dates]
    tickets = [(dob, "AUS", 1, "1") for dob in birth_dates]
    actual = result(
        passengers.arrivals_by_citizenship,
        flights=flights,
        people=people,
        tickets=tickets,
    )
    assert actual == to_multiset([("B", "AUS", 5, 1, 1, 1, 1.0)])


def test_cancelled_flights_count_for_staff_travel_but_not_top_flyers(result):
    flights = [
        make_flight("1", "A", "B", None, None),
        make_flight("2", "A", "B", None, None, "Cancelled"),
        ("3", None, "unknown"),
    ]
    tickets = [
        *((passport, "AUS", 1, "1") for passport in "ABCDEFGHIJK"),
        *make_tickets(flights, "K"),
    ]
    staff = [("K", "AUS", None, airline) for airline in ("Air", "Sea")]
    tables = FLEET | {"flights": flights, "tickets": tickets, "staff": staff}
    assert result(
        passengers.top_flyers, "place", "passport_no", **tables
    ) == to_multiset(enumerate("ABCDEFGHIJ", 1))
    assert result(passengers.staff_travel, **tables) == to_multiset(
        [("Air", 1, 1, 2, 0, 1), ("Sea", 1, 1, 0, 2, 1)]
    )


def test_final_sigma_adds_no_edit_distance_and_blank_names_are_not_clustered(result):
    names = [
        ("Νίκος", "Παππάς"),
        ("ΝΊΚΟΣ", "ΠΑΠΠΆΣ"),
        ("ΝΊΚΟΣ", "ΠΑΤΤΆΣ"),
        ("Μίκος", "Παττάς"),
    ]
    names += [(" ", " "), ("  ", " ")]
    people = [(*name, "1990-01-01", "GRC", f"P{n}") for n, name in enumerate(names)]
    pairs = result(
        identity.duplicate_people, "passport_a", "passport_b", "distance", people=people
    )
    assert pairs == to_multiset(
        [
            ("P0", "P1", 0),
            ("P0", "P2", 2),
            ("P1", "P2", 2),
            ("P2", "P3", 1),
            ("P4", "P5", 0),
        ]
    )
    clusters = result(identity.identity_clusters, "cluster_passport", people=people)
    assert clusters == to_multiset(
        (passport,) for passport in ["P0", "P0", "P2", "P3", "P4", "P5"]
    )


def test_reverting_to_earlier_status_starts_new_version(result):
    messages = [
        status(1, time_at(0), "A"),
        status(2, time_at(1), "A"),
        status(4, time_at(2), "A"),
        status(3, time_at(2), None),
    ] * 2
    assert result(history.flight_status_history, messages=messages) == to_multiset(
        [
            ("F", 1, "A", time_at(0), time_at(2), 2),
            ("F", 2, None, time_at(2), time_at(2), 1),
            ("F", 3, "A", time_at(2), None, 1),
        ]
    )


def test_message_lateness_thresholds_are_exclusive(result):
    times = [
        time_at(12),
        time_at(11, 59),
        time_at(11, 59) - MICROSECOND,
        time_at(11),
        time_at(11) - MICROSECOND,
    ]
    actual = result(
        profiles.message_lateness, messages=[(0, time_at(12)), *enumerate(times)]
    )
    assert actual == to_multiset([(START.date(), 5, 1, 3, 1, 0, 3600.000001)])


def test_json_injection_cannot_escape_decoder_wrapper(result):
    flight_json = '{"Flight_Status":"x"}'
    injection_payloads = [
        flight_json + ",null]} junk",
        '{}],"items":[' + flight_json,
        flight_json + ',null],"a":[1',
    ]
    messages = [(n, START, payload) for n, payload in enumerate(injection_payloads)]
    assert result(
        hygiene.stream_quarantine, "reason", messages=messages
    ) == to_multiset([("not_object",)] * 3)
    assert not result(profiles.payload_key_profile, messages=messages)


def test_window_includes_its_start_and_excludes_its_end(result):
    messages = [
        ticket(1, time_at(1)),
        ticket(1, time_at(1)),
        ticket(2, time_at(1) - MICROSECOND),
        ticket(3, time_at(1), None),
    ]
    actual = result(
        bookings.stream_ticket_windows,
        "window_start",
        "tickets",
        "flights",
        messages=messages,
    )
    assert actual == to_multiset(
        [
            (time_at(0), 1, 1),
            (time_at(0, 15), 3, 1),
            (time_at(0, 30), 3, 1),
            (time_at(0, 45), 3, 1),
            (time_at(1), 2, 1),
        ]
    )


def test_session_spans_midnight_and_gap_of_exactly_ten_minutes(result):
    times = [time_at(23, 55), time_at(24, 5), time_at(24, 15) + MICROSECOND]
    actual = result(
        bookings.stream_booking_sessions,
        messages=[ticket(n, time) for n, time in enumerate(times)],
    )
    assert actual == to_multiset(
        [("F", times[0], times[1], 2), ("F", times[2], times[2], 1)]
    )


def test_ticket_joins_status_with_lag_from_zero_to_six_hours_inclusive(result):
    times = [
        time_at(20) - MICROSECOND,
        time_at(20),
        time_at(26),
        time_at(26) + MICROSECOND,
    ]
    messages = [
        status(9, time_at(20), "A"),
        *(ticket(n, time) for n, time in enumerate(times)),
    ]
    actual = result(
        bookings.stream_ticket_flight_join,
        "message_id",
        "lag_seconds",
        messages=messages,
    )
    assert actual == to_multiset(enumerate([None, 0.0, 21600.0, None]))
