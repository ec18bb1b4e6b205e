"""A small synthetic dataset covering the edge cases that the tables allow.

Values are sampled from small pools, so keys collide, timestamps tie, and gaps fall exactly on the jobs' thresholds.
Timestamps include 02:00 on 9 March 2025, which falls in a DST gap in the test session's time zone.
"""

import json
import random
from datetime import date, datetime, timedelta

from airside.operators.messages import FLIGHT_KEYS, TICKET_KEYS

LONG_STRING = "x" * 256
AIRLINES = ["Velmora Skyways", "Aéro, Ltd.", "O'Air"]
MODELS = [
    ("M4", "026", 4, 1),
    ('M "8"', "7E2", 8, None),
    ("M0", None, 0, 1),
    ("MX", "4V80", None, 2),
]
AIRPORTS = ["SYD", "SYD", "AAA", "BBB", "CCC"]
STATUSES = ["Cancelled", "Delayed", "Boarding", "Landed", "En Route", "En Route"]
FLIGHT_IDS = ["ZZ000", *(f"QA{number:03d}" for number in range(110))]
PASSPORTS = [f"P{number}" for number in range(14)]
CITIZENSHIPS = ["AUS", "AUS", "NZL"]
NAMES = ["Ann", "Anna", " ANN ", "Anne", "Zoë", "Zoe", "𠮷田", "ΝΙΚΟΣ", "Νικος"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "None",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    LONG_STRING,
    LONG_STRING + "y",
]
BASE_TIMES = [
    datetime(2025, 1, 14, 18),
    datetime(2025, 1, 31, 16),
    datetime(2025, 2, 6, 20),
    datetime(2025, 3, 8, 20),
]
INVALID_PAYLOADS = [
    None,
    "",
    "{bad",
    "[1]",
    "null",
    '"ping"',
    "{}",
    '{"gate": "B4"}',
    '{"a": 1} x',
    "{'a': 1}",
]
NESTED_PAYLOAD = '{"audit": {"Passport_No": 1, "Flight_Status": null}, "note": "Flight_Status", "ok": true, "tags": []}'


class RandomValueGenerator(random.Random):
    def mostly(self, common_values, edge_cases):
        return self.choice(edge_cases if self.random() < 0.15 else common_values)

    def repeated(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5)
        self.shuffle(rows)
        return rows

    def person(self):
        return self.mostly(
            PASSPORTS, [None, "", "p1", "P1 ", LONG_STRING]
        ), self.mostly(CITIZENSHIPS, [None, "", "AUST"])

    def aircraft(self):
        return self.mostly(
            ["AC1", "AC2", "AC3", "AC4"],
            [None, "", "ac1", "AC2 ", "AC5", "AC6", "N0042"],
        )

    def airport(self):
        return self.mostly(AIRPORTS, [None, "", "syd", "SYD ", "YSSY", "0", "DDD"])

    def status(self):
        return self.mostly(
            STATUSES, [None, "", "cancelled", " Delayed ", "Diverted to alternate"]
        )


def make_edge_case_tables(seed):
    rng = RandomValueGenerator(seed)
    edge_case_airlines = [None, "", "Unlisted"]
    birth_dates = ["2000-02-29", "2007-03-01", "2007-03-02", "1960-03-01"]
    edge_case_dates = [
        None,
        "",
        "2023-02-30",
        "01/02/2003",
        "2030-01-01",
        "2000-2-29",
        "2000-02-29\n",
    ]
    people = [
        (
            *(rng.mostly(NAMES, EDGE_CASE_NAMES) for _ in range(2)),
            rng.mostly(birth_dates, edge_case_dates),
            *reversed(rng.person()),
        )
        for _ in range(45)
    ]
    tickets = [
        (
            *rng.person(),
            rng.mostly(range(1, 9), [None, 0, -1, 9999, 2**31 - 1]),
            flight_id,
        )
        for flight_id in [
            rng.mostly(FLIGHT_IDS, [None, "", "zz000 ", "XX999"]) for _ in range(330)
        ]
        + ["ZZ000"] * 90
    ]
    airport_codes = [
        (
            "id",
            rng.mostly(["large_airport"], [None, "heliport"]),
            rng.choice(NAMES + EDGE_CASE_NAMES),
            country,
            code,
        )
        for code in [*AIRPORTS, None, "", "0", "YSSY"] * 2
        for country in [rng.choice(["AU", "NA", None, "", "AUST"])]
    ]
    return {
        "airlines": [
            *zip(AIRLINES, [4, 0, None]),
            ("Grounded", -1),
            ("Zephyr", 3),
            (LONG_STRING, 1),
        ],
        "airplane_models": MODELS,
        "aircraft": [
            ("AC1", AIRLINES[0], "M4", date(1999, 5, 1)),
            ("AC2", AIRLINES[1], 'M "8"', date(2025, 3, 1)),
            ("AC3", rng.choice(AIRLINES), "M0", date(2030, 1, 1)),
            ("AC4", rng.choice(edge_case_airlines), "M4", None),
            ("AC5", "Unlisted", "MX", date(2010, 1, 1)),
            ("AC6", AIRLINES[0], None, None),
            ("Ac1", AIRLINES[0], "unknown", date(2001, 1, 1)),
        ],
        "airport_codes": rng.repeated(airport_codes),
        "airport_sites": [
            (site, code, None)
            for site, code in enumerate(["SYD", "SYD", "AAA", "BBB", None, "", "0"])
        ],
        "runways": [
            (runway, rng.choice([0, 0, 1, 2, 4, 5, 99, None]), 9000, "asphalt")
            for runway in range(14)
        ],
        "country_codes": rng.repeated(
            [
                ("NA", rng.mostly(CITIZENSHIPS, [None, ""]), name)
                for name in NAMES + EDGE_CASE_NAMES
            ]
        ),
        "people": rng.repeated(people),
        "staff": rng.repeated(
            [
                (
                    *rng.person(),
                    rng.choice(["7", "1042.0", "-3", "S-1", "99999999999", "", None]),
                    airline,
                )
                for airline in AIRLINES + AIRLINES[1:] * 6 + edge_case_airlines
            ]
        ),
        "flights": rng.repeated(
            [
                _make_flight(rng, flight_id)
                for flight_id in [*FLIGHT_IDS, "", "qa001", LONG_STRING]
            ]
        ),
        "tickets": rng.repeated(tickets),
        "messages": rng.repeated(_make_messages(rng)),
    }


def _make_flight(rng, flight_id):
    departure = rng.choice(BASE_TIMES) + timedelta(minutes=15 * rng.randrange(40))
    departure += timedelta(microseconds=rng.mostly([0], [1, 59_999_999]))
    arrival = departure + timedelta(
        minutes=rng.mostly([30, 45, 60, 120, 240], [0, -30, 3000])
    )
    times = (rng.choice([time] * 19 + [None]) for time in (departure, arrival))
    return flight_id, rng.status(), rng.aircraft(), rng.airport(), rng.airport(), *times


def _make_messages(rng):
    payloads = [_make_payload(rng) for _ in range(260)] + [
        *INVALID_PAYLOADS,
        NESTED_PAYLOAD,
    ]
    payloads += rng.choices(payloads[:4] + [None], k=110)
    rng.shuffle(payloads)
    start_times = [
        datetime(2025, 3, 7, 23),
        datetime(2025, 3, 8, 5),
        datetime(2025, 3, 9, 1, 30),
    ]

    def sample_publish_time():
        start = rng.mostly(start_times, [datetime(2025, 3, 4, 23)])
        return start + timedelta(
            minutes=5 * rng.randrange(24), microseconds=rng.mostly([0], [1])
        )

    return [
        (100 + 7 * index, sample_publish_time(), payload)
        for index, payload in enumerate(payloads)
    ]


def _make_payload(rng):
    times = [
        "2025-03-09 02:30",
        "2025-03-01 10:00:07",
        "2025-03-01T10:00:07.123456",
        "2025-03-01T10:00:07.120+10:00",
    ]
    edge_case_times = [
        None,
        "",
        "TBD",
        "2025-02-30 10:00",
        "2025-03-01 24:00",
        "2025-03-01",
        "2025-03-01T10:00:07.1234567",
    ]
    rare_id = f"NB{rng.randrange(3, 30):03d}"
    flight_id = rng.mostly(
        ["ZZ000", "ZZ000", "QA001", "NB001", "NB002", rare_id],
        [None, "", 42, LONG_STRING],
    )
    flight = [flight_id, rng.status(), rng.aircraft(), rng.airport(), rng.airport()]
    flight = list(
        zip(
            FLIGHT_KEYS,
            [*flight, rng.mostly(times, edge_case_times), rng.choice([*times, None])],
        )
    )
    seat = rng.mostly(
        [1, 2, "2", 2.9], [None, "12D", -1, 99999999999, 123456789.5, True, " 2"]
    )
    ticket = list(zip(TICKET_KEYS, [*rng.person(), seat, flight_id]))
    fields = rng.choice([flight, ticket, ticket, flight + ticket[:3]])
    key, value = rng.choice(fields)
    without_key = [field for field in fields if field[0] != key]
    with_wrong_case = [*without_key, (key.swapcase(), value)]
    with_duplicate_key = [(key, "overruled"), *fields]
    mutations = [
        without_key,
        with_wrong_case,
        with_duplicate_key,
        [*fields, ("Model_ID", "M4")],
    ]
    text = ", ".join(
        f"{json.dumps(key)}: {json.dumps(value)}"
        for key, value in rng.mostly([fields], mutations)
    )
    return rng.mostly(
        [f"{{{text}}}"], [f" {{\n{text}\n}} ", f"{{{text}}}".replace("_", "\\u005f")]
    )
